"""Helpers for comparing a DataFrame with a brute-force reference result."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from listweave.schemas import TABLE_SCHEMAS
from listweave.sql_statements import build_statement


def edit_distance(left: str, right: str) -> int:
    """Compute the character-level Levenshtein distance."""
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def run_sql(tables_dir: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def expected_sql_rows(tables_dir: Path | str, query_name: str) -> list[dict[str, Any]]:
    """Run the named SQL file and return its rows as dicts."""
    return run_sql(tables_dir, build_statement(query_name)).to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Return the rows as sorted (repr of non-float values, float values) pairs."""
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(
        (
            repr([value for value in row if not isinstance(value, float)]),
            [value for value in row if isinstance(value, float)],
        )
        for row in zip(*columns, strict=True)
    )


def assert_same_rows(actual_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert that column names, numeric types and rows match, ignoring row order."""
    actual_table = actual_df.toArrow()
    assert actual_table.column_names == expected_table.column_names
    for actual, expected in zip(
        actual_table.schema, expected_table.schema, strict=True
    ):
        if pa.types.is_integer(actual.type) or pa.types.is_floating(actual.type):
            assert (
                actual.type == expected.type
            ), f"{actual.name}: {actual.type}, not {expected.type}"

    actual_rows, expected = _sorted_rows(actual_table), _sorted_rows(expected_table)
    actual_keys, expected_keys = (
        [key for key, _ in rows] for rows in (actual_rows, expected)
    )
    if actual_keys != expected_keys:
        raise AssertionError(
            f"{len(actual_keys)} rows, not {len(expected_keys)};"
            f" unexpected {sorted(set(actual_keys) - set(expected_keys))[:3]},"
            f" missing {sorted(set(expected_keys) - set(actual_keys))[:3]}"
        )
    for (key, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected, strict=True
    ):
        for pair in zip(actual_floats, expected_floats, strict=True):
            assert math.isclose(*pair, abs_tol=1e-9), f"{key}: {pair}"


def assert_matches_sql(
    actual_df: DataFrame, tables_dir: Path | str, query_name: str
) -> None:
    """Assert that ``actual_df`` matches the result of the named SQL file on the same tables."""
    assert_same_rows(actual_df, run_sql(tables_dir, build_statement(query_name)))
