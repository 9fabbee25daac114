"""Read and write watchlists as JSON Lines files (plain or gzip)."""

from pyspark.sql import DataFrame, SparkSession

from listweave.schemas import RECORD_DDL

# Read IDs as strings regardless of their source type, so a malformed ID is reported as an
# invalid ID instead of marking the whole record as corrupt.
FILE_RECORD_DDL = f"id string, {RECORD_DDL}"

# Disable the non-standard JSON syntax that Spark's reader accepts by default.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt_text",
}


def read_list_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist, capturing lines that do not match the schema in ``corrupt_text``."""
    schema = f"{FILE_RECORD_DDL}, corrupt_text string"
    return spark.read.schema(schema).options(**STRICT_JSON_OPTIONS).json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as gzip-compressed JSON Lines files, overwriting ``path``."""
    df.write.mode("overwrite").json(path, compression="gzip")
