"""Standalone queries for each stage of the two matching jobs."""

from pyspark.sql import DataFrame, SparkSession

from listweave.operators.frames import filter_by_list
from listweave.operators.linkage import Linkage
from listweave.operators.records import (
    birth_ranges,
    flatten_entities,
    flatten_individuals,
    name_index,
    usable_records,
)
from listweave.rules import DEFAULT_RULES, CircaPadding
from listweave.schemas import ENTITY, INDIVIDUAL, OFAC, UK
from listweave.sources.tables import read_lists


def record_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cleaned primary name and aliases of every entity and individual."""
    return name_index(usable_records(read_lists(spark, tables_dir)))


def explode_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten entities into cleaned rows, one per id number, alias and address."""
    return flatten_entities(read_lists(spark, tables_dir))


def explode_individuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten individuals into cleaned rows, one per id number, alias and nationality."""
    return flatten_individuals(read_lists(spark, tables_dir))


def uk_dob_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the UK list's full and partial numeric birth dates into inclusive ranges."""
    records = filter_by_list(usable_records(read_lists(spark, tables_dir)), UK)
    return birth_ranges(records, keep=["id"]).drop("circa")


def ofac_dob_ranges(
    spark: SparkSession, tables_dir: str, padding: CircaPadding = DEFAULT_RULES.circa
) -> DataFrame:
    """Parse the OFAC list's textual, approximate and interval birth dates into inclusive ranges."""
    records = filter_by_list(usable_records(read_lists(spark, tables_dir)), OFAC)
    return birth_ranges(records, padding, keep=["id"])


def name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all UK/OFAC name pairs of the same record type within two edits, with their ids."""
    return Linkage(read_lists(spark, tables_dir)).name_pairs()


def entity_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all entity pairs with similar names and countries, before scoring."""
    linkage = Linkage(read_lists(spark, tables_dir), types=[ENTITY])
    return linkage.entities.candidates().drop("name_distance")


def entity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all entity candidates that pass the name and country checks, with their distances."""
    return Linkage(read_lists(spark, tables_dir), types=[ENTITY]).entities.scores()


def individual_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all pairs of individuals with similar names, before birth dates are compared."""
    return Linkage(
        read_lists(spark, tables_dir), types=[INDIVIDUAL]
    ).individual_candidates()


def individual_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all individual candidates whose birth dates agree, with distances and overlaps."""
    return Linkage(
        read_lists(spark, tables_dir), types=[INDIVIDUAL]
    ).individuals.scores()
