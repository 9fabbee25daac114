"""Extract normalized values from secondary record fields and count those shared by two ids."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.functions.text import clean, list_pieces, real_number, street_address
from listweave.operators.frames import as_join_side
from listweave.operators.skew import SharedAttributeJoin
from listweave.schemas import LIST_NAMES, PAIR_KEY, PARTY_KEY
from listweave.workspace import materialize


@dataclass(frozen=True)
class Attribute:
    """Extraction and normalization rules for one record attribute.

    Attributes:
        written: Returns the array of a record's raw values.
        standard: Normalizes one raw value, returning null or empty if it is uninformative.
    """

    written: Callable[[], Column]
    standard: Callable[[str], Column] = clean


PRIMARY_NAME = Attribute(lambda: F.array("name"))
ID_NUMBER = Attribute(lambda: F.col("id_numbers.value"), real_number)
STREET_ADDRESS = Attribute(lambda: F.col("addresses.value"), street_address)
POSTAL_CODE = Attribute(lambda: F.col("addresses.postal_code"))
COUNTRY = Attribute(lambda: F.col("addresses.country"))
BIRTH_PLACE = Attribute(lambda: list_pieces("place_of_birth"))
NATIONALITY = Attribute(lambda: list_pieces(F.array_join("nationality", ",")))


def extract_attribute_values(records: DataFrame, **attributes: Attribute) -> DataFrame:
    """Extract rows of party key, ``attribute`` name and normalized ``value`` in a single scan.

    The result may contain duplicates.
    """
    raw_arrays = (
        F.struct(F.lit(name).alias("attribute"), attribute.written().alias("texts"))
        for name, attribute in attributes.items()
    )
    normalized = (
        F.when(F.col("attribute") == name, attribute.standard("text"))
        for name, attribute in attributes.items()
    )
    return (
        records.select(*PARTY_KEY, F.inline(F.array(*raw_arrays)))
        .selectExpr(*PARTY_KEY, "attribute", "explode(texts) AS text")
        .select(*PARTY_KEY, "attribute", F.coalesce(*normalized).alias("value"))
        .where("value <> ''")
    )


def extract_distinct_values(
    records: DataFrame, attribute: Attribute, column: str = "value"
) -> DataFrame:
    """Return one row per party and distinct value of ``attribute``."""
    values = extract_attribute_values(records, only=attribute)
    return values.selectExpr(*PARTY_KEY, f"value AS {column}").distinct()


def unpivot_attributes(parties: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Unpivot named SQL ``expressions`` into the output schema of ``extract_attribute_values``."""
    stack_args = ", ".join(
        f"'{name}', string({sql})" for name, sql in expressions.items()
    )
    stacked = parties.selectExpr(
        *PARTY_KEY, f"stack({len(expressions)}, {stack_args}) AS (attribute, value)"
    )
    return stacked.where("value IS NOT NULL")


class SharedAttributes:
    """Materialized ``extract_attribute_values`` output for counting shared values per id pair."""

    def __init__(self, values: DataFrame, names: Sequence[str]) -> None:
        self.names = list(names)
        self._values = materialize(values.distinct(), "attributes")
        join_keys = ["attribute", "value"]
        sides = (
            as_join_side(self._values, side, "type", *join_keys) for side in LIST_NAMES
        )
        self._agreeing = SharedAttributeJoin(
            *sides, ["type", "uk_id"], ["type", "ofac_id"], join_keys
        )

    def count(self, pairs: DataFrame) -> DataFrame:
        """Add a count column named after each attribute to a DataFrame of distinct id pairs.

        The column counts the distinct values shared by both ids. It is -1 if either has none, so
        that 0 means a mismatch rather than missing data.
        """
        count_exprs = [
            F.expr(f"int(count_if(attribute = '{name}')) AS {name}")
            for name in self.names
        ]
        shared_counts = (
            self._agreeing.attach(pairs.select(PAIR_KEY))
            .groupBy(PAIR_KEY)
            .agg(*count_exprs)
        )
        pair_counts = pairs.join(shared_counts, PAIR_KEY, "left")
        for side in LIST_NAMES:
            party_key = ["type", f"{side}_id"]
            values = as_join_side(self._values, side, "type", "attribute").join(
                pairs, party_key, "semi"
            )
            party_counts = values.groupBy(party_key).agg(*count_exprs)
            pair_counts = pair_counts.join(
                party_counts.toDF(
                    *party_key, *(f"{side}_{name}" for name in self.names)
                ),
                party_key,
                "left",
            )
        output_exprs = (
            f"if(uk_{name} > 0 AND ofac_{name} > 0, coalesce({name}, 0), -1) AS {name}"
            for name in self.names
        )
        return pair_counts.selectExpr(*pairs.columns, *output_exprs)
