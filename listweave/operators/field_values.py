"""Compare the field values of matched parties across the two lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.functions.text import clean
from listweave.operators.frames import as_join_side, unpivot_pairs, union_all
from listweave.operators.skew import tiled_join
from listweave.schemas import LIST_NAMES, OFAC, PARTY_KEY, UK
from listweave.workspace import materialize

_FIELD_TEXTS = {
    "name": "array_append(coalesce(aliases.value, array()), name)",
    "address": "addresses.value",
    "country": "addresses.country",
    "postal_code": "addresses.postal_code",
    "id_number": "id_numbers.value",
    "nationality": "nationality",
    "date_of_birth": "reported_dates_of_birth",
    "place_of_birth": "array(place_of_birth)",
    "position": "array(position)",
}
_VALUE_KEY = ["field_name", "field_value"]


def field_values(records: DataFrame) -> DataFrame:
    """Return each party's distinct, cleaned, non-empty ``field_value`` rows per ``field_name``."""
    stack_args = ", ".join(
        f"'{name}', {values_sql}" for name, values_sql in _FIELD_TEXTS.items()
    )
    stack_sql = f"stack({len(_FIELD_TEXTS)}, {stack_args}) AS (field_name, texts)"
    return (
        records.selectExpr(*PARTY_KEY, stack_sql)
        .selectExpr(*PARTY_KEY, "field_name", "explode(texts) AS field_value")
        .withColumn("field_value", clean("field_value"))
        .where("field_value <> ''")
        .distinct()
    )


def compare_fields(matches: DataFrame, lists: DataFrame) -> DataFrame:
    """Return one row per match and field value of either id, with its source list in ``found_in``.

    ``found_in`` is ``both`` if the cleaned values match exactly. ``matches`` is a table with
    ``type``, ``uk_id`` and ``ofac_id``, in which only the UK ids may repeat within a type.
    """
    matched = lists.join(unpivot_pairs(matches, "id", "type"), PARTY_KEY, "semi")
    values = materialize(field_values(matched), "field-values")
    uk, ofac = (as_join_side(values, side, "type", *_VALUE_KEY) for side in LIST_NAMES)
    values_by_list = {
        UK: tiled_join(matches, uk, ["type", "uk_id"]),
        OFAC: matches.join(ofac, ["type", "ofac_id"]),
    }
    found_in = f"CASE WHEN count(*) > 1 THEN 'both' WHEN any(in_uk) THEN '{UK}' ELSE '{OFAC}' END"
    return (
        union_all(
            df.withColumn("in_uk", F.lit(side == UK))
            for side, df in values_by_list.items()
        )
        .groupBy(*matches.columns, *_VALUE_KEY)
        .agg(F.expr(f"{found_in} AS found_in"))
    )
