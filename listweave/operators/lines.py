"""Validate and parse the raw lines of a delivery."""

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from listweave.execution import ships_with_tasks
from listweave.functions.json_text import JsonObject, JsonNumber, parse_json
from listweave.functions.text import parse_id
from listweave.schemas import RECORD_FIELDS
from listweave.sources.list_files import FILE_RECORD_DDL, STRICT_JSON_OPTIONS

BLANK = "blank"
ACCEPTED = "accepted"
REJECT_REASONS = ("malformed", "wrong_shape", "bad_id")
OUTCOMES = (BLANK, ACCEPTED, *REJECT_REASONS)

_REWRITTEN_NUMBER = r"[:,\[]\s*(?:-?[0-9]+[.eE]|-0)"


def _as_json(value: Any, expected_type: DataType | None = None) -> str:
    """Serialize to compact JSON, preserving number literals and quoting values of string fields."""
    if (
        isinstance(expected_type, StringType)
        and value is not None
        and type(value) is not str
    ):
        return json.dumps(_as_json(value))
    if isinstance(value, JsonObject):
        fields = {f.name: f.dataType for f in getattr(expected_type, "fields", ())}
        members = (
            f"{_as_json(key)}:{_as_json(child, fields.get(key))}"
            for key, child in value
        )
        return f"{{{','.join(members)}}}"
    if isinstance(value, list):
        element_type = getattr(expected_type, "elementType", None)
        return f"[{','.join(_as_json(child, element_type) for child in value)}]"
    if isinstance(value, JsonNumber):
        return str(value)
    serialized = json.dumps(value, ensure_ascii=False)
    return serialized.encode("utf-8", "backslashreplace").decode()


@ships_with_tasks
def _quote_numbers(text: str | None, record_type: StructType) -> str | None:
    try:
        return text and _as_json(parse_json(text), record_type)
    except (ValueError, RecursionError):
        return None


def _preserve_number_literals(text: Column) -> Column:
    """Quote numbers in the few lines where Spark would reformat them, e.g. 1.50 as "1.5"."""
    record_type = StructType.fromDDL(FILE_RECORD_DDL)

    @F.arrow_udf("string")
    def quote_numbers_udf(lines: pa.Array) -> pa.Array:
        return pa.array(
            [_quote_numbers(line, record_type) for line in lines.to_pylist()], "string"
        )

    return F.coalesce(
        quote_numbers_udf(F.when(text.rlike(_REWRITTEN_NUMBER), text)), text
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``line_text``, adding its ``outcome`` and, if accepted, its id and fields.

    Materialize the result before filtering it, or Spark will parse each line once per predicate.
    """
    # Spark's parser stops after the first JSON value. To detect trailing content, wrap the line
    # in an envelope that ends with the line's own checksum, which the line cannot forge.
    text = F.col("line_text")
    checksum = F.xxhash64(text).cast("string")
    with_checksum = lines.withColumns(
        {"content": _preserve_number_literals(text), "seal": checksum}
    )
    envelope = F.concat(
        F.lit('{"record":'), "content", F.lit(',"seal":"'), "seal", F.lit('"}')
    )
    checksum_ddl = "seal string, corrupt_text string"
    envelope_ddl = f"record struct<{FILE_RECORD_DDL}>, {checksum_ddl}"
    parsed = with_checksum.withColumn(
        "parsed", F.from_json(envelope, envelope_ddl, STRICT_JSON_OPTIONS)
    ).withColumn("id", parse_id("parsed.record.id"))

    # Trailing content could also be parsed as extra envelope keys.
    has_extra_keys = text.rlike(r'\}\s*,\s*"') & (
        F.array_size(F.json_object_keys(envelope)) != 2
    )
    matches_schema = F.expr("parsed.seal = seal AND parsed.corrupt_text IS NULL")
    is_json = F.from_json(envelope, checksum_ddl, STRICT_JSON_OPTIONS)["seal"] == F.col(
        "seal"
    )
    outcome = (
        F.when(text.rlike(r"(?U)\A\s*\z"), BLANK)
        .when(~text.rlike(r"\A\s*\{") | has_extra_keys, "malformed")
        .when(matches_schema, F.expr(f"if(id IS NULL, 'bad_id', '{ACCEPTED}')"))
        .when(is_json, "wrong_shape")
        .otherwise("malformed")
    )
    fields = [f"parsed.record.{field}" for field in RECORD_FIELDS]
    return parsed.select(*lines.columns, outcome.alias("outcome"), "id", *fields)


def accepted_records(validated: DataFrame) -> DataFrame:
    """Return the records parsed from accepted lines."""
    return validated.where(f"outcome = '{ACCEPTED}'").drop("outcome", "line_text")


def rejects(validated: DataFrame) -> DataFrame:
    """Return the rejected lines, each with its ``reason``."""
    source_cols = validated.drop("outcome", "line_text", "id", *RECORD_FIELDS).columns
    rejected = validated.where(F.col("outcome").isin(*REJECT_REASONS))
    return rejected.selectExpr(*source_cols, "outcome AS reason", "line_text")


def outcome_counts(validated: DataFrame) -> DataFrame:
    """Count each file's lines, in total and by outcome."""
    counts = [
        F.expr(f"count_if(outcome = '{name}') AS {name}_count") for name in OUTCOMES
    ]
    return validated.groupBy("list_name", "file_name").agg(
        F.expr("count(*) AS line_count"), *counts
    )
