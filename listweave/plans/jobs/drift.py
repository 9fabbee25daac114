"""Detect schema drift in deliveries: renamed, dropped or retyped fields that ingestion hides."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from listweave.execution import run_in_parallel
from listweave.operators.file_schemas import observed_paths, detect_schema_drift
from listweave.plans.jobs.delivery import archived_line_ids, restore_delivery
from listweave.plans.jobs.match_job import format_as_tsv
from listweave.sources.deliveries import FILE_KEY, Delivery, read_delivery
from listweave.sources.tables import read_table
from listweave.workspace import scratch_path, scratch_scope, write_table

logger = logging.getLogger(__name__)

_LOGGED_PATHS = 200


@dataclass(frozen=True)
class SchemaCheck:
    """The observed field paths and types per list, and the schema drift per file."""

    schemas: DataFrame
    drift: DataFrame


def check_schemas(spark: SparkSession, delivery: Delivery, output: str) -> SchemaCheck:
    """Overwrite the ``schemas`` and ``drift`` tables under ``output``; log the most common paths."""
    with scratch_scope(spark):
        lines = read_delivery(spark, delivery)
        schemas, drift = run_in_parallel(
            spark,
            lambda: write_table(observed_paths(lines), f"{output}/schemas"),
            lambda: write_table(detect_schema_drift(lines), f"{output}/drift"),
        )
    top_paths = schemas.orderBy(schemas.line_count.desc(), *schemas.columns).take(
        _LOGGED_PATHS
    )
    top_paths.sort(key=str)
    logger.info(
        "most common paths (all are in %s/schemas):\n%s",
        output,
        format_as_tsv(top_paths),
    )
    return SchemaCheck(schemas, drift)


def file_schema_drift(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Check each file of the archived delivery for unknown or missing fields and type mismatches.

    ``first_line_id`` refers to the archive's ``line_id``, not the line number in the file.
    """
    output_dir = output or scratch_path(spark, "schema-check")
    drift, archive_ids = run_in_parallel(
        spark,
        lambda: check_schemas(
            spark, restore_delivery(spark, tables_dir), output_dir
        ).drift,
        lambda: archived_line_ids(read_table(spark, tables_dir, "list_lines")),
    )
    return (
        drift.withColumnRenamed("first_line_id", "position")
        .join(
            archive_ids.withColumnRenamed("line_id", "first_line_id"),
            [*FILE_KEY, "position"],
        )
        .select(drift.columns)
    )
