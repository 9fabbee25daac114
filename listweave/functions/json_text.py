"""Parse JSON, preserving the duplicate keys and number formatting that Spark's parser drops."""

import json
from typing import Any

from listweave.execution import ships_with_tasks


class JsonObject(tuple):
    """The ordered key-value pairs of a JSON object, including duplicate keys."""


class JsonNumber(str):
    """A JSON number stored as its source text."""


class JsonInteger(JsonNumber):
    """A JSON number without a fraction or exponent."""


JSON_TYPES = {
    JsonObject: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    JsonInteger: "integer",
    JsonNumber: "decimal",
}


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


@ships_with_tasks
def parse_json(text: str) -> Any:
    """Parse a JSON string into the types in ``JSON_TYPES``, with None for null."""
    return json.loads(
        text,
        object_pairs_hook=JsonObject,
        parse_int=JsonInteger,
        parse_float=JsonNumber,
        parse_constant=_reject_constant,
    )
