"""Line-level I/O for deliveries: the raw JSON Lines files (plain or gzip) of both watchlists.

A delivery directory uses the layout ``list_name=<uk or ofac>/<file>``. A file too large for one
task may be split into ``list_name=<uk or ofac>/file_name=<file>/<part>``. A ``Delivery`` argument
is either such a directory or a mapping from list name to a file, directory or glob pattern.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listweave.execution import repartition_scan
from listweave.workspace import materialize

_LINE_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
FILE_KEY = ["list_name", "file_name"]

Delivery = str | Mapping[str, str]


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _line_columns() -> list[Column]:
    """Build the list, file and line text columns. Partition values are double-encoded in URIs."""

    def extract_partition_value(key: str) -> Column:
        encoded = F.regexp_extract("_metadata.file_path", f"/{key}=([^/]+)/", 1)
        decoded = F.nullif(_url_decode(_url_decode(encoded)), F.lit(""))
        return F.replace(decoded, F.lit(_HIVE_DEFAULT_PARTITION))

    base_name = _url_decode(F.col("_metadata.file_name"))
    return [
        extract_partition_value("list_name").alias("list_name"),
        F.coalesce(extract_partition_value("file_name"), base_name).alias("file_name"),
        F.col("value").alias("line_text"),
    ]


def _lines_by_split(spark: SparkSession, delivery: Delivery) -> DataFrame:
    if isinstance(delivery, str):
        split = F.expr(
            "struct(_metadata.file_path, _metadata.file_block_start) AS split"
        )
        return (
            spark.read.options(**_LINE_OPTIONS)
            .text(delivery)
            .select(*_line_columns(), split)
        )
    list_dfs = (
        _lines_by_split(spark, path).withColumn("list_name", F.lit(list_name))
        for list_name, path in delivery.items()
    )
    return reduce(DataFrame.union, list_dfs)


def read_delivery(spark: SparkSession, delivery: Delivery) -> DataFrame:
    """Read each line with its ``line_id`` (per-file line number), list name and file name."""
    read_order = F.monotonically_increasing_id().alias("read_order")
    lines = materialize(
        _lines_by_split(spark, delivery).select("*", read_order), "delivered-lines"
    )

    # Each input split is read sequentially, so numbering only needs earlier splits' line counts.
    split_window = Window.partitionBy(FILE_KEY).orderBy(
        F.length("split.file_path"), "split"
    )
    offsets = (
        lines.groupBy(*FILE_KEY, "split")
        .agg(F.expr("count(*) AS lines"), F.expr("max(read_order) AS last_read"))
        .withColumn("offset", F.sum("lines").over(split_window) - F.col("last_read"))
        .select("list_name", "split", "offset")
    )
    lines_with_offsets = repartition_scan(lines).join(offsets, ["list_name", "split"])
    return lines_with_offsets.selectExpr(
        "read_order + offset AS line_id", *FILE_KEY, "line_text"
    )


def stream_delivery(
    spark: SparkSession, delivery_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a delivery directory as a stream of ``list_name``, ``file_name`` and ``line_text``."""
    reader = spark.readStream.options(**_LINE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(delivery_dir).select(_line_columns())


def write_delivery(lines: DataFrame, delivery_dir: str) -> None:
    """Write archived lines to a delivery directory as gzip files, preserving line order."""
    # Replace LF with CR to keep each record on one line; JSON treats both characters alike.
    single_line = F.translate("line_text", "\n", "\r").alias("line_text")
    sorted_df = lines.orderBy(*FILE_KEY, "line_id").select(*FILE_KEY, single_line)
    writer = sorted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.mode("append").partitionBy(FILE_KEY).text(
        delivery_dir, compression="gzip", lineSep="\n"
    )


def delivery_fingerprint(spark: SparkSession, delivery_dir: str) -> int:
    """Return a hash of file metadata that changes when a file is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(delivery_dir)
    )
    return (
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
        or 0
    )
