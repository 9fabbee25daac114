"""Normalize the two watchlists, which use different ID formats, to a common schema."""

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from listweave.functions.text import parse_id
from listweave.schemas import OFAC, UK


def normalize_list(df: DataFrame, list_name: str) -> DataFrame:
    """Normalize a watchlist or its change feed to the schema that all operators expect.

    Adds ``list_name``, preserves the raw ID in ``written_id``, and parses ``id`` as a number
    (null if invalid). No rows are dropped.
    """
    tagged_df = df.selectExpr(
        f"'{list_name}' AS list_name", "*", "string(id) AS written_id"
    )
    has_numeric_id = isinstance(df.schema["id"].dataType, LongType)
    return (
        tagged_df
        if has_numeric_id
        else tagged_df.withColumn("id", parse_id("written_id"))
    )


def combine_lists(uk_df: DataFrame, ofac_df: DataFrame) -> DataFrame:
    """Union both watchlists, or both change feeds, after applying ``normalize_list``."""
    return normalize_list(uk_df, UK).unionByName(normalize_list(ofac_df, OFAC))
