"""Infer the schema of delivered lines and detect drift from the declared schema.

Only lines consisting of a single JSON object are considered. A value's path is its keys joined by
dots, with ``[]`` for an array element. Spark's JSON functions cannot traverse values of unknown
depth, so lines are traversed in Python and each batch emits only its aggregates.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from listweave.execution import ships_with_tasks
from listweave.functions.json_text import (
    JSON_TYPES,
    JsonInteger,
    JsonObject,
    parse_json,
)
from listweave.schemas import LIST_SCHEMAS, OFAC
from listweave.sources.deliveries import FILE_KEY
from listweave.workspace import materialize

_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_PARSED_TYPES = {
    StructType: JsonObject,
    ArrayType: list,
    StringType: str,
    LongType: JsonInteger,
}
_FINDING_KEY = [*FILE_KEY, "path", "finding"]
_USED_LINE = "used"


def _parse_json_object(text: str | None) -> JsonObject | None:
    try:
        root = parse_json(text or "")
    except (ValueError, RecursionError):
        return None
    return root if isinstance(root, JsonObject) else None


def _replace_lone_surrogates(path: str) -> str:
    return _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", path)


def _typed_paths(text: str | None) -> set[tuple[str, str]]:
    """Return the path and JSON type of every non-null value in a line."""
    paths = set()
    stack = list(_parse_json_object(text) or ())
    while stack:
        path, value = stack.pop()
        if isinstance(value, JsonObject):
            stack += [(f"{path}.{key}", child) for key, child in value]
        elif isinstance(value, list):
            stack += [(f"{path}[]", child) for child in value]
        if value is not None:
            paths.add((_replace_lone_surrogates(path), JSON_TYPES[type(value)]))
    return paths


@ships_with_tasks
def _count_paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter(
            (list_name, *typed_path)
            for list_name, text in batch.itertuples(index=False)
            for typed_path in _typed_paths(text)
        )
        totals = [(*key, count) for key, count in counts.items()]
        yield pd.DataFrame(totals, columns=["list_name", "path", "json_type", "lines"])


def observed_paths(lines: DataFrame) -> DataFrame:
    """Count lines by list, path and JSON type."""
    return (
        lines.select("list_name", "line_text")
        .mapInPandas(
            _count_paths,
            "list_name string, path string, json_type string, lines bigint",
        )
        .groupBy("list_name", "path", "json_type")
        .agg(F.sum("lines").alias("line_count"))
    )


def _find_schema_mismatches(
    value: Any, expected_type: DataType, path: str = ""
) -> Iterator[tuple[str, str]]:
    """Yield the path and finding of every mismatch between a value and its declared type."""
    if value is None:
        return
    if type(value) is not _PARSED_TYPES[type(expected_type)]:
        yield path, "wrong_type"
    elif isinstance(expected_type, ArrayType):
        for element in value:
            yield from _find_schema_mismatches(
                element, expected_type.elementType, f"{path}[]"
            )
    elif isinstance(expected_type, StructType):
        prefix = f"{path}." if path else ""
        fields = {field.name: field.dataType for field in expected_type.fields}
        for key in fields.keys() - dict(value).keys():
            yield prefix + key, "missing"
        for key, child in value:
            if key in fields:
                yield from _find_schema_mismatches(child, fields[key], prefix + key)
            else:
                yield prefix + _replace_lone_surrogates(key), "unknown"


@ships_with_tasks
def _count_findings(
    schemas: dict[str, StructType], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        totals = {}
        for list_name, file_name, line_id, text in batch.itertuples(index=False):
            if (record := _parse_json_object(text)) is None:
                continue
            schema = schemas.get(list_name, schemas[OFAC])
            for finding in {("", _USED_LINE), *_find_schema_mismatches(record, schema)}:
                key = (list_name, file_name, *finding)
                count, first_line_id = totals.get(key, (0, line_id))
                totals[key] = (count + 1, min(first_line_id, line_id))
        rows = [(*key, *stats) for key, stats in totals.items()]
        yield pd.DataFrame(rows, columns=[*_FINDING_KEY, "lines", "first_line"])


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report the line count, first line id and share of lines per file, ``path`` and ``finding``.

    Findings are ``unknown`` for a key that is not declared at its path, ``missing`` for a declared
    key that is absent, and ``wrong_type``. Null is valid for every type. All values of a duplicate
    key are checked, but the contents of unknown or wrongly typed values are not.
    """
    schemas = {name: StructType.fromDDL(ddl) for name, ddl in LIST_SCHEMAS.items()}
    key_ddl = ", ".join(f"{column} string" for column in _FINDING_KEY)
    totals = materialize(
        lines.select(*FILE_KEY, "line_id", "line_text")
        .mapInPandas(
            partial(_count_findings, schemas),
            f"{key_ddl}, lines bigint, first_line bigint",
        )
        .groupBy(_FINDING_KEY)
        .agg(
            F.expr("sum(lines) AS line_count"),
            F.expr("min(first_line) AS first_line_id"),
        ),
        "findings",
    )
    # A struct key makes the join null-safe: files outside both lists' folders have a null key field.
    keyed = totals.withColumn("file", F.struct(*FILE_KEY))
    is_file_total = F.col("finding") == _USED_LINE
    file_totals = keyed.where(is_file_total).selectExpr(
        "file", "line_count AS used_lines"
    )
    findings = keyed.where(~is_file_total).join(file_totals, "file")
    return findings.selectExpr(*totals.columns, "line_count / used_lines AS line_share")
