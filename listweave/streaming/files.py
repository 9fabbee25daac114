"""Streaming ingestion of watchlist files from a delivery directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel, repartition_scan
from listweave.operators.lines import (
    OUTCOMES,
    accepted_records,
    validate_lines,
    outcome_counts,
    rejects,
)
from listweave.plans.jobs.delivery import restore_delivery
from listweave.schemas import RECORD_DDL
from listweave.sources.deliveries import FILE_KEY, stream_delivery
from listweave.sources.versioned import AppendTable
from listweave.streaming.job import AVAILABLE_NOW, TriggerConfig, StreamJob
from listweave.workspace import materialize, scratch_path

_FILE_DDL = "list_name string, file_name string"
_COUNT_COLUMNS = [f"{name}_count" for name in ("line", *OUTCOMES)]


class FileIngest(StreamJob):
    """Appends valid lines to ``records`` and invalid ones to ``quarantine``, with a load report."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)

        def make_table(name: str, columns_ddl: str) -> AppendTable:
            return AppendTable(spark, f"{output}/{name}", f"{_FILE_DDL}, {columns_ddl}")

        self.records = make_table("records", f"id bigint, {RECORD_DDL}")
        self.quarantine = make_table("quarantine", "reason string, line_text string")
        self._counts = make_table(
            "line_counts", ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        )

    def process(self, batch_df: DataFrame, version: int) -> None:
        validated_df = materialize(
            validate_lines(repartition_scan(batch_df)), "checked-lines"
        )
        run_in_parallel(
            self.spark,
            lambda: self.records.append(accepted_records(validated_df), version),
            lambda: self.quarantine.append(rejects(validated_df), version),
            lambda: self._counts.append(outcome_counts(validated_df), version),
        )

    def result(self) -> DataFrame:
        return (
            self._counts.read()
            .groupBy(FILE_KEY)
            .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
        )


def follow_delivery(
    spark: SparkSession,
    delivery_dir: str,
    output: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest files as they arrive in a delivery directory and return the per-file load report."""
    stream_df = stream_delivery(spark, delivery_dir, pace.files_per_batch)
    return FileIngest(spark, output).run(stream_df, pace.every)


def stream_ingest_files(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the archived delivery as a file stream and return the per-file load report.

    The files are restored to ``delivery`` under ``output``, where more files may arrive later.
    """
    output_dir = output or scratch_path(spark, "file-ingest")
    delivery_dir = restore_delivery(spark, tables_dir, f"{output_dir}/delivery")
    return follow_delivery(spark, delivery_dir, output_dir, pace)
