"""Matching and lookups on attributes that name matching ignores or compares only coarsely."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.functions.text import clean
from listweave.operators.attributes import (
    BIRTH_PLACE,
    COUNTRY,
    ID_NUMBER,
    NATIONALITY,
    STREET_ADDRESS,
    SharedAttributes,
    unpivot_attributes,
    extract_attribute_values,
    extract_distinct_values,
)
from listweave.operators.edit_join import EditIndex
from listweave.operators.frames import as_join_side
from listweave.operators.linkage import Linkage
from listweave.operators.mentions import find_mentions
from listweave.operators.ranking import best_per_key
from listweave.operators.records import explode_names, usable_records
from listweave.operators.skew import tiled_join
from listweave.schemas import ENTITY, INDIVIDUAL, LIST_NAMES, PAIR_KEY, PARTY_KEY
from listweave.sources.tables import read_lists, read_table
from listweave.workspace import materialize


def id_number_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids across the lists on passport, registration or other number, regardless of name."""
    linkage = Linkage(read_lists(spark, tables_dir))

    def join_on_id_number() -> DataFrame:
        id_numbers = materialize(
            extract_distinct_values(linkage.records, ID_NUMBER), "id-numbers"
        )
        join_keys = ["type", "value"]
        return (
            tiled_join(
                *(as_join_side(id_numbers, side, *join_keys) for side in LIST_NAMES),
                join_keys,
            )
            .groupBy(PAIR_KEY)
            .agg(F.sort_array(F.collect_list("value")).alias("shared_numbers"))
        )

    pairs, matches = run_in_parallel(spark, join_on_id_number, linkage.matches)
    joined = pairs.join(matches, PAIR_KEY, "left")
    return joined.selectExpr(
        *pairs.columns, "name_distance IS NOT NULL AS already_matched"
    )


def resolve_nationalities(people: DataFrame, country_names: DataFrame) -> DataFrame:
    """Map each ``spelling`` of a person's nationalities to a ``country_code``, null if unknown."""
    return extract_distinct_values(people, NATIONALITY, "spelling").join(
        country_names, "spelling", "left"
    )


def nationality_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve demonyms, country names and numbered nationality lists to country codes."""
    people = usable_records(read_lists(spark, tables_dir), [INDIVIDUAL])
    resolved = resolve_nationalities(
        people, read_table(spark, tables_dir, "country_names")
    )
    return resolved.select("list_name", "id", "spelling", "country_code")


def repaired_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the birth places and countries that matched people share.

    Multi-valued fields are split and demonyms are resolved before comparing.
    """
    linkage = Linkage(read_lists(spark, tables_dir), types=[INDIVIDUAL])
    country_names = read_table(spark, tables_dir, "country_names")
    resolved = resolve_nationalities(linkage.records, country_names)
    places = extract_attribute_values(linkage.records, shared_places=BIRTH_PLACE)
    values = places.union(
        unpivot_attributes(resolved, {"shared_countries": "country_code"})
    )
    shared_attributes, matches = run_in_parallel(
        spark,
        lambda: SharedAttributes(values, ["shared_places", "shared_countries"]),
        lambda: materialize(linkage.matches(), "matches"),
    )
    return shared_attributes.count(matches).select(
        "ofac_id", "uk_id", *shared_attributes.names
    )


def shared_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find street addresses, in either format, shared by several organisations of one list."""
    entities = usable_records(read_lists(spark, tables_dir), [ENTITY])
    counts = [
        F.expr(f"count_if(list_name = '{name}') AS {name}_id_count")
        for name in LIST_NAMES
    ]
    by_address = extract_distinct_values(entities, STREET_ADDRESS, "address").groupBy(
        "address"
    )
    return by_address.agg(*counts).where("greatest(uk_id_count, ofac_id_count) > 1")


def mined_nationality_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each UK nationality spelling to the most frequent OFAC spelling among matched people."""
    linkage = Linkage(read_lists(spark, tables_dir), types=[INDIVIDUAL])
    nationalities = extract_distinct_values(
        linkage.records, NATIONALITY, "spelling"
    ).drop("type")
    spellings, matches = run_in_parallel(
        spark,
        lambda: materialize(nationalities, "spellings"),
        lambda: materialize(linkage.matches(), "matches"),
    )
    uk, ofac = (as_join_side(spellings, side) for side in LIST_NAMES)
    comparable_matches = matches.join(ofac, "ofac_id", "semi").join(uk, "uk_id")
    cooccurrences = (
        comparable_matches.join(ofac, "ofac_id")
        .groupBy("uk_spelling", "ofac_spelling")
        .agg(F.count("*").alias("support"))
    )
    top_spellings = best_per_key(
        cooccurrences, ["uk_spelling"], [F.desc("support"), "ofac_spelling"]
    )
    totals = comparable_matches.groupBy("uk_spelling").agg(
        F.count("*").alias("match_count")
    )
    return top_spellings.join(totals, "uk_spelling")


def contradicted_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find matches that conflict on id number, street address or birth place and agree on none.

    These are the likeliest false positives. ``conflicts`` lists the attributes that both ids have,
    but with no value in common.
    """
    linkage = Linkage(read_lists(spark, tables_dir))
    attributes = {"address": STREET_ADDRESS, "number": ID_NUMBER, "place": BIRTH_PLACE}
    shared_attributes, matches = run_in_parallel(
        spark,
        lambda: SharedAttributes(
            extract_attribute_values(linkage.records, **attributes), list(attributes)
        ),
        lambda: materialize(linkage.matches(), "matches"),
    )
    conflicts = F.array_compact(
        F.array(*(F.when(F.col(name) == 0, name) for name in attributes))
    )
    conflicting_matches = shared_attributes.count(matches).where(
        F.greatest(*attributes) == 0
    )
    return conflicting_matches.select(*matches.columns, conflicts.alias("conflicts"))


def unknown_country_spellings(
    spark: SparkSession, tables_dir: str, max_edits: int = 2
) -> DataFrame:
    """List address countries and nationalities missing from the lookup table, to help extend it.

    Each row has the number of parties that use the spelling and, if one is within ``max_edits``,
    the closest known spelling with its code.
    """
    known = read_table(spark, tables_dir, "country_names").selectExpr(
        "spelling AS closest_spelling", "country_code"
    )
    records = usable_records(read_lists(spark, tables_dir))
    unknown = materialize(
        extract_attribute_values(records, country=COUNTRY, nationality=NATIONALITY)
        .selectExpr(*PARTY_KEY, "value AS spelling")
        .join(known, F.expr("spelling = closest_spelling"), "anti")
        .groupBy("spelling")
        .agg(F.count_distinct(*PARTY_KEY).alias("party_count")),
        "unknown-spellings",
    )
    candidates = EditIndex(known, "closest_spelling", max_edits).lookup(
        unknown, "spelling", "edit_count"
    )
    closest = best_per_key(candidates, ["spelling"], ["edit_count", "closest_spelling"])
    return unknown.join(closest, unknown.columns, "left")


def position_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link people to the organisations, from either list, mentioned in their ``position``.

    A name matches if its words appear consecutively in the position, ignoring separators. Of an
    organisation's matching names, the one with the most words is returned, with ties broken by
    ascending name.
    """
    lists = read_lists(spark, tables_dir)
    person_key = ["person_list", "person_id"]
    entity_key = ["entity_list", "entity_id"]
    positions = usable_records(lists, [INDIVIDUAL]).select(
        "list_name", "id", clean("position")
    )
    names = explode_names(usable_records(lists, [ENTITY]), "list_name", "id").toDF(
        *entity_key, "name"
    )
    mentions = find_mentions(
        positions.toDF(*person_key, "text"), person_key, names, entity_key
    )
    longest_mentions = best_per_key(
        mentions, [*person_key, *entity_key], [F.desc("word_count"), "name"]
    )
    return longest_mentions.selectExpr(*person_key, *entity_key, "name AS entity_name")
