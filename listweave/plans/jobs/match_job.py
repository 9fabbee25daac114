"""Entity and individual match jobs. Each reads two list files and writes one match file."""

import logging
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel, repartition_scan
from listweave.operators.comparisons import COMPARISONS
from listweave.operators.duplicates import duplicate_partners
from listweave.operators.linkage import Linkage
from listweave.operators.records import flatten_entities, flatten_individuals
from listweave.rules import DEFAULT_RULES, MatchRules
from listweave.schemas import ENTITY, INDIVIDUAL, LIST_NAMES, OFAC, RECORD_FIELDS, UK
from listweave.sources.list_files import read_list_file, write_json_lines
from listweave.sources.lists import combine_lists
from listweave.sources.match_files import read_match_file, write_match_file
from listweave.sources.tables import read_lists, read_table
from listweave.workspace import materialize, scratch_path, write_table

logger = logging.getLogger(__name__)

PREVIEW_ROWS = 20
MATCH_FILE_ORDER = ["uk_id", "ofac_id", "uk_name"]
_ESCAPES = str.maketrans({"\t": r"\t", "\n": r"\n", "\r": r"\r"})


def format_as_tsv(rows: list[Row]) -> str:
    """Format a small list of rows as TSV with a header, for logging."""
    if not rows:
        return "(none)"
    lines = [rows[0].asDict().keys(), *rows]
    return "\n".join(
        "\t".join(str(value).translate(_ESCAPES) for value in line) for line in lines
    )


@dataclass(frozen=True)
class MatchFileReport:
    """Summary of a match file: the full DataFrames, counts and previews of the first rows."""

    matches: DataFrame
    duplicates: DataFrame
    match_count: int
    preview: list[Row]
    duplicate_counts: dict[str, int]
    duplicate_preview: list[Row]

    @classmethod
    def of(cls, matches: DataFrame, duplicates: DataFrame) -> Self:
        """Report on the rows read back from a match file and from its duplicate table."""
        aggs = (
            f"count(DISTINCT id) FILTER (WHERE list_name = '{n}') {n}"
            for n in LIST_NAMES
        )
        summary = run_in_parallel(
            matches.sparkSession,
            matches.count,
            lambda: matches.orderBy(MATCH_FILE_ORDER).take(PREVIEW_ROWS),
            lambda: duplicates.selectExpr(*aggs).first().asDict(),
            lambda: duplicates.orderBy(duplicates.columns).take(PREVIEW_ROWS),
        )
        return cls(matches, duplicates, *summary)

    def __str__(self) -> str:
        return (
            f"matches: {self.match_count}\n{format_as_tsv(self.preview)}\n"
            f"ids matched more than once: {self.duplicate_counts}\n"
            f"{format_as_tsv(self.duplicate_preview)}"
        )


@dataclass(frozen=True)
class MatchJobReport:
    """A job's input schemas and invalid row counts by list name, plus its output summary."""

    record_type: str
    schemas: dict[str, str]
    unreadable_lines: dict[str, int]
    unusable_ids: dict[str, int]
    output: MatchFileReport

    def __str__(self) -> str:
        schemas = "".join(
            f"{name} schema: {tree}" for name, tree in self.schemas.items()
        )
        return (
            f"{schemas}unreadable lines: {self.unreadable_lines}\n"
            f"{self.record_type} records rejected for their id: {self.unusable_ids}\n{self.output}"
        )


def match_file_path(output_dir: str, record_type: str) -> str:
    """Return the match file path for a record type under a run's output directory."""
    return f"{output_dir}/{record_type.lower()}_matches"


def write_matches(matches: DataFrame, path: str) -> None:
    """Sort the matches and overwrite the match file at ``path``."""
    write_match_file(matches.orderBy(MATCH_FILE_ORDER), path)


def read_matches(spark: SparkSession, path: str, record_type: str) -> DataFrame:
    """Read a match file and materialize it, since it is slow to parse and not splittable."""
    matches = read_match_file(spark, path, COMPARISONS[record_type].match_ddl())
    return materialize(matches, "written-matches")


def duplicates_path(match_file: str) -> str:
    """Return the path of the table of ids matched more than once, next to the match file."""
    return f"{match_file.rstrip('/')}_duplicates"


def write_duplicates(matches: DataFrame, match_file: str) -> DataFrame:
    """Replace a match file's duplicate table, which has a row for each id and partner."""
    return write_table(duplicate_partners(matches), duplicates_path(match_file))


def write_stages(linkage: Linkage, record_type: str, output_dir: str) -> None:
    """Overwrite the intermediate matching tables for one record type under ``output_dir``."""
    matcher = linkage.matcher(record_type)
    flatten = flatten_entities if record_type == ENTITY else flatten_individuals
    stages = {
        "records": linkage.lists,
        "exploded": flatten(linkage.lists),
        "name_pairs": linkage.name_pairs(),
        "scores": matcher.scores(),
    }
    if record_type == INDIVIDUAL:
        stages["birth_ranges"] = linkage.births.ranges
    write_tasks = (
        partial(write_table, df, f"{output_dir}/{name}") for name, df in stages.items()
    )
    run_in_parallel(linkage.lists.sparkSession, *write_tasks)


def _count_invalid_rows(records: DataFrame) -> list[dict[str, int]]:
    """Count malformed lines and records with an invalid id, each by list name."""
    counts = [
        F.struct(
            *(
                F.expr(f"count_if(list_name = '{n}' AND {cond}) AS {n}")
                for n in LIST_NAMES
            )
        )
        for cond in ("NOT readable", "readable AND id IS NULL")
    ]
    return [
        counts_by_list.asDict() for counts_by_list in records.select(counts).first()
    ]


def run_match_job(
    spark: SparkSession,
    record_type: str,
    uk_path: str,
    ofac_path: str,
    output_path: str,
    rules: MatchRules = DEFAULT_RULES,
    stages_path: str | None = None,
) -> MatchJobReport:
    """Match the records of one type in two JSON Lines lists.

    Writes the match file, its duplicates table and, if ``stages_path`` is set, intermediate tables.
    """
    match_cols = ("type", "name", "aliases", *COMPARISONS[record_type].source_fields)
    sources = {
        UK: read_list_file(spark, uk_path),
        OFAC: read_list_file(spark, ofac_path),
    }
    # Materialize for repeated scans: gzip JSON supports neither splitting nor column pruning.
    records = materialize(
        combine_lists(sources[UK], sources[OFAC])
        .withColumn("readable", F.isnull("corrupt_text"))
        .where((F.col("type") == record_type) | ~F.col("readable"))
        .select(
            "list_name",
            "id",
            *(RECORD_FIELDS if stages_path else match_cols),
            "readable",
        ),
        "records",
    )

    def run_matching() -> MatchFileReport:
        linkage = Linkage(
            records.where("readable").drop("readable"), rules, [record_type]
        )
        write_matches(linkage.matcher(record_type).matches(), output_path)
        if stages_path:
            write_stages(linkage, record_type, stages_path)
        matches = read_matches(spark, output_path, record_type)
        return MatchFileReport.of(matches, write_duplicates(matches, output_path))

    (malformed, invalid_ids), output = run_in_parallel(
        spark, lambda: _count_invalid_rows(records), run_matching
    )
    schemas = {
        name: df.drop("corrupt_text").schema.treeString()
        for name, df in sources.items()
    }
    report = MatchJobReport(record_type, schemas, malformed, invalid_ids, output)
    logger.info("%s", report)
    return report


def _run_on_stored_lists(
    spark: SparkSession, tables_dir: str, record_type: str
) -> DataFrame:
    job_dir = scratch_path(spark, "match-job")

    def export_list(name: str) -> None:
        write_json_lines(
            repartition_scan(read_table(spark, tables_dir, f"{name}_list")),
            f"{job_dir}/{name}",
        )

    run_in_parallel(spark, *(partial(export_list, name) for name in LIST_NAMES))
    paths = (f"{job_dir}/{name}" for name in (UK, OFAC, "matches"))
    return run_match_job(spark, record_type, *paths).output.matches


def entity_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored lists as files, run the entity job and return its matches."""
    return _run_on_stored_lists(spark, tables_dir, ENTITY)


def individual_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored lists as files, run the individual job and return its matches."""
    return _run_on_stored_lists(spark, tables_dir, INDIVIDUAL)


def match_file_round_trip(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Export all scored entity candidates for a spreadsheet and read the file back losslessly."""
    path = output or scratch_path(spark, "entity-candidates")
    scores = Linkage(read_lists(spark, tables_dir), types=[ENTITY]).entities.scores()
    write_match_file(scores, path)
    return read_match_file(spark, path, scores.schema)
