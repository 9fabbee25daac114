"""Ingest a raw delivery of both lists and run the entity and individual match jobs."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from listweave.execution import run_in_parallel, repartition_scan
from listweave.operators.frames import union_all
from listweave.operators.lines import accepted_records, validate_lines, rejects
from listweave.operators.linkage import Linkage
from listweave.operators.timeline import number_rows
from listweave.plans.jobs.match_job import (
    MatchFileReport,
    duplicates_path,
    match_file_path,
    read_matches,
    write_duplicates,
    write_matches,
)
from listweave.rules import DEFAULT_RULES, MatchRules
from listweave.schemas import MATCHED_TYPES, RECORD_DDL
from listweave.sources.deliveries import (
    FILE_KEY,
    delivery_fingerprint,
    read_delivery,
    write_delivery,
)
from listweave.sources.filesystem import glob_paths, touch
from listweave.sources.tables import read_table
from listweave.workspace import materialize, scratch_path, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadedTables:
    """The valid records and quarantined lines loaded from a delivery."""

    records: DataFrame
    quarantine: DataFrame


def _write_quarantine(validated: DataFrame, output: str) -> DataFrame:
    quarantine = write_table(rejects(validated), f"{output}/quarantine")
    counts = quarantine.groupBy(*FILE_KEY, "reason").count()
    totals = (
        write_table(counts, f"{output}/reject_counts").groupBy("reason").sum("count")
    )
    logger.info(
        "rejected lines: %s; per file in %s/reject_counts",
        dict(totals.collect()),
        output,
    )
    return quarantine


def load_lines(lines: DataFrame, output: str) -> LoadedTables:
    """Overwrite the ``records``, ``quarantine`` and ``reject_counts`` tables under ``output``."""
    validated = materialize(validate_lines(lines), "checked-lines")
    tables = run_in_parallel(
        lines.sparkSession,
        lambda: write_table(
            accepted_records(validated), f"{output}/records", "list_name"
        ),
        lambda: _write_quarantine(validated, output),
    )
    return LoadedTables(*tables)


def run_delivery(
    spark: SparkSession,
    delivery_dir: str,
    output: str,
    types: Sequence[str] = MATCHED_TYPES,
    rules: MatchRules = DEFAULT_RULES,
) -> dict[str, MatchFileReport]:
    """Load a delivery and write ``entity_matches`` and ``individual_matches`` under ``output``.

    Each step writes a completion marker to its folder, keyed by a hash of the delivery and rules.
    A restart skips completed steps and reruns the rest in full; changing the files or rules reruns
    every step. The jobs are independent, so ``types`` can be run in any order or in separate runs.
    """
    run_hash = hashlib.sha256(
        f"{delivery_fingerprint(spark, delivery_dir)} {rules}".encode()
    ).hexdigest()

    def run_once(folder: str, step: Callable[[], object]) -> None:
        marker = f"{folder}/_FINISHED_{run_hash}"
        if not glob_paths(spark, marker):
            step()
            touch(spark, marker)

    def run_job(record_type: str) -> MatchFileReport:
        path = match_file_path(output, record_type)
        linkage = Linkage(records, rules, [record_type])
        run_once(
            path, lambda: write_matches(linkage.matcher(record_type).matches(), path)
        )
        matches = read_matches(spark, path, record_type)
        run_once(duplicates_path(path), lambda: write_duplicates(matches, path))
        report = MatchFileReport.of(matches, spark.read.parquet(duplicates_path(path)))
        logger.info("%s %s", record_type, report)
        return report

    run_once(
        f"{output}/records",
        lambda: load_lines(read_delivery(spark, delivery_dir), output),
    )
    schema = f"list_name string, id bigint, {RECORD_DDL}"
    records = spark.read.schema(schema).parquet(f"{output}/records")
    reports = run_in_parallel(
        spark, *(partial(run_job, record_type) for record_type in types)
    )
    return dict(zip(types, reports, strict=True))


def restore_delivery(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> str:
    """Restore the delivery files from the ``list_lines`` archive and return their folder.

    The write is skipped if ``folder`` already has a ``_SUCCESS`` marker.
    """
    folder = folder or scratch_path(spark, "delivery")
    if not glob_paths(spark, f"{folder}/_SUCCESS"):
        write_delivery(read_table(spark, tables_dir, "list_lines"), folder)
    return folder


def archived_line_ids(archive: DataFrame) -> DataFrame:
    """Map each line's ``position`` in a restored file to its ``line_id`` in the archive."""
    return number_rows(archive.drop("line_text"), FILE_KEY, ["line_id"])


def ingest_list_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived delivery's files into a typed, nested table and quarantine invalid lines.

    Each record has the archive's ``line_id`` instead of its line number in the file.
    """
    raw_lines, archive_ids = run_in_parallel(
        spark,
        lambda: read_delivery(spark, restore_delivery(spark, tables_dir)),
        lambda: archived_line_ids(read_table(spark, tables_dir, "list_lines")),
    )
    lines = (
        raw_lines.withColumnRenamed("line_id", "position")
        .join(archive_ids, [*FILE_KEY, "position"])
        .select("line_id", *FILE_KEY, "line_text")
    )
    return load_lines(lines, output or scratch_path(spark, "loaded")).records.drop(
        "file_name"
    )


def rejected_lines(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid archived lines, with a rejection reason for the publisher."""
    lines = repartition_scan(read_table(spark, tables_dir, "list_lines"))
    validated = materialize(
        validate_lines(lines).select(*lines.columns, "outcome"), "checked-lines"
    )
    return _write_quarantine(validated, output or scratch_path(spark, "loaded"))


def match_delivered_files(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Run both match jobs on the archived delivery and return the union of their matches."""
    delivery_dir = restore_delivery(spark, tables_dir)
    reports = run_delivery(
        spark, delivery_dir, output or scratch_path(spark, "matched")
    )
    return union_all(
        report.matches.selectExpr(
            f"'{record_type}' AS type", "ofac_id", "uk_id", "name_distance"
        )
        for record_type, report in reports.items()
    )
