"""Readers for Parquet tables stored as ``<table>.parquet``, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from listweave.schemas import TABLE_SCHEMAS
from listweave.sources.lists import combine_lists


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up new files as they are added."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file but accepts a glob matching it.
    return reader.parquet(f"{tables_dir}/{{{name}.parquet}}")


def read_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read both watchlists in full and union them with ``combine_lists``."""
    return combine_lists(
        read_table(spark, tables_dir, "uk_list"),
        read_table(spark, tables_dir, "ofac_list"),
    )


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read both change feeds in full and union them with ``combine_lists``."""
    return combine_lists(
        read_table(spark, tables_dir, "uk_changes"),
        read_table(spark, tables_dir, "ofac_changes"),
    )


def stream_changes(
    spark: SparkSession, tables_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read both change feeds as streams and union them with ``combine_lists``."""
    return combine_lists(
        stream_table(spark, tables_dir, "uk_changes", files_per_batch),
        stream_table(spark, tables_dir, "ofac_changes", files_per_batch),
    )
