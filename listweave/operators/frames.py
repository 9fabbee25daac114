"""Helpers to union, filter and rename the two DataFrame layouts used by the operators.

In long format, rows from both lists are distinguished by ``list_name``. In wide format, each row is
a pair whose columns are prefixed with the list name, such as ``uk_id`` and ``ofac_id``.
"""

from collections.abc import Iterable
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.schemas import LIST_NAMES, OFAC, UK


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_missing_keys(counts: DataFrame, **keys: Iterable[str | int]) -> DataFrame:
    """Return one row for every combination of the key values, filling missing counts with 0."""
    rows_sql = ", ".join(
        f"({', '.join(map(repr, values))})" for values in product(*keys.values())
    )
    expected = counts.sparkSession.sql(
        f"VALUES {rows_sql} AS expected({', '.join(keys)})"
    )
    return expected.join(counts, list(keys), "left").fillna(0)


def filter_by_list(df: DataFrame, list_name: str) -> DataFrame:
    """Return the rows that belong to the given list."""
    return df.where(f"list_name = '{list_name}'")


def filter_by_type(df: DataFrame, *types: str) -> DataFrame:
    """Return the rows whose type exactly matches one of ``types``."""
    return df.where(F.col("type").isin(*types))


def prefix_columns(df: DataFrame, prefix: str, *shared_cols: str) -> DataFrame:
    """Rename every column except ``shared_cols`` to ``<prefix>_<column>``."""
    return df.toDF(
        *(name if name in shared_cols else f"{prefix}_{name}" for name in df.columns)
    )


def as_join_side(df: DataFrame, list_name: str, *shared_cols: str) -> DataFrame:
    """Filter to one list and prefix its columns for a join, e.g. ``id`` becomes ``uk_id``."""
    return prefix_columns(
        filter_by_list(df, list_name).drop("list_name"), list_name, *shared_cols
    )


def pair_column_names(*fields: str) -> list[str]:
    """Return the pair columns for ``fields``, e.g. ``uk_id`` and ``ofac_id`` for ``id``."""
    return [f"{side}_{field}" for field in fields for side in LIST_NAMES]


def unpivot_pairs(pairs: DataFrame, column: str, *keep_cols: str) -> DataFrame:
    """Unpivot each pair into two rows with ``list_name`` and that list's value of ``column``."""
    stack_sql = f"stack(2, '{UK}', {UK}_{column}, '{OFAC}', {OFAC}_{column}) AS (list_name, {column})"
    return pairs.selectExpr(stack_sql, *keep_cols)
