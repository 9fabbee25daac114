"""Helpers for building test input. All names, places and numbers in the tests are synthetic."""

from collections.abc import Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listweave import limits
from listweave.limits import Limit
from listweave.schemas import LIST_SCHEMAS, TABLE_SCHEMAS
from listweave.sources.lists import combine_lists

Row = dict[str, Any]

# Limits low enough that a few rows exercise the code paths for skewed keys and large inputs.
TINY_LIMITS = {
    limits.MAX_BUCKET_TEXTS: 12,
    limits.MAX_BROADCAST_BYTES: 0,
    limits.PARTY_SKEW_THRESHOLD: 2,
    limits.FACT_SKEW_THRESHOLD: 3,
    limits.TILE_ROWS: 5,
    limits.ROWS_PER_TASK: 20,
}


def session_with_limits(
    spark: SparkSession, overrides: Mapping[Limit, int]
) -> SparkSession:
    """Create a separate session with the given limits overridden."""
    session = spark.newSession()
    for limit, value in overrides.items():
        session.conf.set(limit.setting, value)
    return session


def arrow_table(rows: list[Row], schema: str) -> pa.Table:
    """Build an Arrow table with the given schema; missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: list[Any], schema: str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    columns = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(arrow_table(records, schema))


def write_tables(tables_dir: Path, **tables: list[Row]) -> str:
    """Write all tables to ``tables_dir`` and return its path; omitted tables are written empty."""
    tables_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def make_lists(
    spark: SparkSession, uk_rows: list[Row], ofac_rows: list[Row]
) -> DataFrame:
    """Build the combined UK and OFAC DataFrame that the operators expect."""
    return combine_lists(
        make_df(spark, uk_rows, LIST_SCHEMAS["uk"]),
        make_df(spark, ofac_rows, LIST_SCHEMAS["ofac"]),
    )


def entity(
    record_id: int | str | None, name: str | None, *addresses: Row, **fields: Any
) -> Row:
    """Build a record for an organisation."""
    return {
        "id": record_id,
        "type": "Entity",
        "name": name,
        "addresses": list(addresses),
        **fields,
    }


def make_person(
    record_id: int | str | None, name: str | None, *birth_dates: str, **fields: Any
) -> Row:
    """Build a record for a person."""
    date_fields = {"reported_dates_of_birth": list(birth_dates)}
    return {
        "id": record_id,
        "type": "Individual",
        "name": name,
        **date_fields,
        **fields,
    }


def address(
    country: str | None, value: str | None = None, postal_code: str | None = None
) -> Row:
    """Build an address struct for a record."""
    return {"country": country, "value": value, "postal_code": postal_code}


def aliases(*names: str | None) -> list[Row]:
    """Build the alias list for a record."""
    return [{"type": "alias", "value": name} for name in names]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
