"""Find near-duplicates by matching each list against itself."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.functions.dates import share_a_day, years_covered
from listweave.functions.text import clean, within_edit_distance
from listweave.operators.edit_join import EditIndex
from listweave.operators.frames import filter_by_type, prefix_columns, union_all
from listweave.operators.name_links import NameLinks
from listweave.operators.records import birth_ranges, explode_names
from listweave.operators.skew import SharedAttributeJoin
from listweave.rules import DEFAULT_RULES, MatchRules
from listweave.schemas import ENTITY, PARTY_KEY
from listweave.workspace import materialize

_SCOPE = ("list_name", "type")
_PAIR_SIDES = ("low", "high")
_PAIR_KEY = [*_SCOPE, "low_id", "high_id"]


def _self_join_names(names: DataFrame, max_edits: int) -> NameLinks:
    """Link similar names within a list, keeping links that can yield ``low_id < high_id``."""
    aggregations = ("min(id) AS first", "max(id) AS last", "count(*) AS bearers")
    name_stats = materialize(
        names.groupBy(*_SCOPE, "name").agg(*map(F.expr, aggregations)), "names"
    )
    low = prefix_columns(name_stats.drop("last"), "low", *_SCOPE)
    high = prefix_columns(name_stats.drop("first"), "high", *_SCOPE)
    links = EditIndex(high, "high_name", max_edits, _SCOPE).lookup(low, "low_name")
    ascending_links = links.where("low_first < high_last").drop(
        "low_first", "high_last"
    )
    return NameLinks.store(ascending_links, _PAIR_SIDES, _SCOPE)


def _match_attributes(records: DataFrame, rules: MatchRules) -> DataFrame:
    """Return distinct countries per organisation (as year 0) and birth ranges per person and year."""
    countries = (
        filter_by_type(records, ENTITY)
        .selectExpr(
            *PARTY_KEY, "explode_outer(addresses.country) AS country", "0 AS year"
        )
        .withColumn("country", clean("country"))
    )
    dob_ranges = birth_ranges(records, rules.circa, PARTY_KEY).select(
        *PARTY_KEY, "min_dob", "max_dob", F.explode(years_covered()).alias("year")
    )
    return union_all([countries, dob_ranges]).distinct()


def _as_pair_sides(df: DataFrame, *shared_columns: str) -> list[DataFrame]:
    """Return ``df`` prefixed as the low and high sides of a self-join."""
    return [prefix_columns(df, side, *_SCOPE, *shared_columns) for side in _PAIR_SIDES]


def find_near_duplicates(
    records: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find id pairs of the same list and type with similar names, across all records of each id.

    Organisations must also have similar countries, and people overlapping date-of-birth ranges.
    This is checked once per id pair to avoid cross joining an id's names with its other attributes.
    The result has ``low_id < high_id`` and the minimum ``name_distance`` of each pair.
    """

    def materialize_attributes() -> tuple[DataFrame, SharedAttributeJoin]:
        attributes = materialize(_match_attributes(records, rules), "facts")
        join_keys = ([*_SCOPE, f"{side}_id"] for side in _PAIR_SIDES)
        return attributes, SharedAttributeJoin(
            *_as_pair_sides(attributes, "year"), *join_keys, on=["year"]
        )

    names = explode_names(records, *PARTY_KEY)
    links, (attributes, attribute_join) = run_in_parallel(
        records.sparkSession,
        lambda: _self_join_names(names, rules.max_name_edits),
        materialize_attributes,
    )
    name_matches = [links.join_ordinary(*_as_pair_sides(names))]
    if links.crowded_types:
        # Add birth year to the join key to limit the pairs generated for high-frequency names.
        names_by_year = names.join(
            attributes.select(*PARTY_KEY, "year").distinct(), PARTY_KEY
        )
        name_matches.append(
            links.join_crowded(*_as_pair_sides(names_by_year, "year"), on=["year"])
        )
    pairs = (
        union_all(name_matches)
        .where("low_id < high_id")
        .groupBy(_PAIR_KEY)
        .agg(F.min("name_distance").alias("name_distance"))
    )
    distance_args = (rules.max_country_edits, rules.missing_distance)
    countries_match = within_edit_distance(
        "low_country", "high_country", *distance_args
    )
    attributes_match = F.when(F.col("type") == ENTITY, countries_match).otherwise(
        share_a_day("low_", "high_")
    )
    return (
        attribute_join.attach(pairs, attributes_match).select(pairs.columns).distinct()
    )
