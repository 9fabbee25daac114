"""Helpers for adding columns to a caller's DataFrame without temporary column name collisions."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from listweave.limits import Limit

MAX_BROADCAST_ROWS = Limit("spark.listweave.broadcastRows", 1_000_000)
"""Maximum row count for broadcasting a narrow table, which avoids shuffling full texts."""


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct passes through a generator, so later filters and projections cannot inline its
    expression and recompute it.
    """
    struct_col = get_unused_column_name(df, "fields")
    return _flatten_struct(
        df.select("*", F.explode_outer(F.array(struct_expr)).alias(struct_col)),
        struct_col,
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is within the row limit."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS.of(df) else df


def join_lookup_table(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join ``join_key`` to the first column of ``lookup_df`` and add its other columns.

    ``lookup_df`` should be materialized. Spark then broadcasts it if its measured size allows, and
    otherwise splits skewed partitions.
    """
    key_col = get_unused_column_name(df, "key")
    struct_col = get_unused_column_name(df, "found")
    lookup_key, *value_cols = lookup_df.columns
    packed_df = lookup_df.select(
        F.col(lookup_key).alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    return _flatten_struct(
        df.withColumn(key_col, join_key).join(packed_df, key_col, "left").drop(key_col),
        struct_col,
    )


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without requiring Python on the executors."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` distinct rows."""
    normalized_hash = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.where(normalized_hash <= fraction)
        .distinct()
        .orderBy(normalized_hash)
        .limit(max_rows)
    )
