"""Read and write match files: directories of spreadsheet-compatible UTF-8 TSV with a header.

Nulls are written as empty fields and empty strings as two double quotes. Values containing a tab,
line break or double quote are quoted, with embedded quotes doubled, as spreadsheets expect.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "sep": "\t",
    "lineSep": "\n",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_match_file(df: DataFrame, path: str) -> None:
    """Overwrite the match file at ``path``. Part files sorted by name preserve the row order."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(
        path, nullValue="", emptyValue='""'
    )


def read_match_file(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a match file, distinguishing nulls from empty strings."""
    # The reader substitutes nullValue for empty fields, then converts all values equal to it to
    # null. Use a unique sentinel, because the default ("") would also null quoted empty strings.
    null_sentinel = f"null-{uuid.uuid4().hex}"
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path, nullValue=null_sentinel, emptyValue="", multiLine=True, mode="FAILFAST"
    )
