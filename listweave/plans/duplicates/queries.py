"""Report, classify and remove duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.copies import group_logical_duplicates
from listweave.operators.duplicates import (
    duplicate_report,
    lookup_source_records,
    with_uk_match_count,
)
from listweave.operators.frames import as_join_side
from listweave.operators.linkage import Linkage
from listweave.operators.near_duplicates import find_near_duplicates
from listweave.operators.records import usable_records
from listweave.schemas import ENTITY, INDIVIDUAL, OFAC, PAIR_KEY, UK
from listweave.sources.tables import read_lists
from listweave.workspace import materialize, scratch_path, write_table

SHORT_NAME_LENGTH = 7


def entity_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report organisation ids that match more than one id in the other list."""
    return duplicate_report(
        Linkage(read_lists(spark, tables_dir), types=[ENTITY]).matches()
    )


def individual_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report person ids that match more than one id in the other list."""
    return duplicate_report(
        Linkage(read_lists(spark, tables_dir), types=[INDIVIDUAL]).matches()
    )


def _duplicate_matches(linkage: Linkage) -> DataFrame:
    matches = materialize(linkage.matches(), "matches")
    return with_uk_match_count(matches).where("uk_match_count > 1")


def duplicate_source_lookup(
    spark: SparkSession,
    tables_dir: str,
    uk_id: int | None = None,
    ofac_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return duplicate matches with their raw OFAC records for side-by-side comparison.

    If ``uk_id`` or ``ofac_ids`` is given, look up those ids instead, even if not duplicates.
    """
    linkage = Linkage(read_lists(spark, tables_dir))
    has_id_filter = uk_id is not None or ofac_ids is not None
    matches = linkage.matches() if has_id_filter else _duplicate_matches(linkage)
    return lookup_source_records(matches, linkage.lists, uk_id, ofac_ids)


def duplicate_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each duplicate: OFAC duplicates, short-name collision or possible false positive."""
    linkage = Linkage(read_lists(spark, tables_dir))
    duplicate_matches, duplicate_groups = run_in_parallel(
        spark,
        lambda: _duplicate_matches(linkage),
        lambda: group_logical_duplicates(linkage.records),
    )
    short_name_match_sql = f"name_distance > 0 AND greatest(length(uk_name), length(ofac_name)) <= {SHORT_NAME_LENGTH}"
    cause_sql = """CASE
        WHEN min(copy_group) = max(copy_group) THEN 'source_duplicates'
        WHEN bool_or(by_chance) THEN 'short_name'
        ELSE 'possible_false_positive' END AS cause"""
    # Each OFAC id has one match, so joining its names first avoids a cross product of two ids' names.
    return (
        duplicate_matches.select(PAIR_KEY)
        .join(as_join_side(linkage.names, OFAC, "type").distinct(), ["type", "ofac_id"])
        .join(linkage.links.table, ["type", "ofac_name"])
        .join(
            as_join_side(linkage.names, UK, "type"),
            ["type", "uk_id", "uk_name"],
            "semi",
        )
        .groupBy(PAIR_KEY)
        .agg(F.expr(f"bool_and({short_name_match_sql}) AS by_chance"))
        .join(
            as_join_side(duplicate_groups.members, OFAC, "type"),
            ["type", "ofac_id"],
            "left",
        )
        .withColumn("copy_group", F.coalesce("ofac_keep_id", "ofac_id"))
        .groupBy("type", "uk_id")
        .agg(F.expr("count(*) AS dup_count"), F.expr(cause_sql))
    )


def source_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ids within a list that have the same names, addresses and birth dates."""
    return group_logical_duplicates(
        usable_records(read_lists(spark, tables_dir))
    ).members


def near_duplicates_within_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ids within a list that probably describe the same party with different spellings."""
    return find_near_duplicates(usable_records(read_lists(spark, tables_dir)))


def matches_after_source_dedup(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Remove each list's logical duplicates, then match the remaining records.

    Writes two tables under ``output``: the deduplicated ``lists``, and ``dropped_ids``, which maps
    each dropped id to the retained one.
    """
    output_dir = output or scratch_path(spark, "deduplicated")
    linkage = Linkage(read_lists(spark, tables_dir))

    def write_deduplicated() -> DataFrame:
        duplicate_groups = group_logical_duplicates(linkage.records)
        write_table(
            duplicate_groups.dropped.drop("group_size"), f"{output_dir}/dropped_ids"
        )
        return write_table(
            duplicate_groups.leads_only(linkage.lists),
            f"{output_dir}/lists",
            "list_name",
        )

    deduplicated, _ = run_in_parallel(spark, write_deduplicated, linkage.prepare)
    return with_uk_match_count(
        materialize(linkage.restricted_to(deduplicated).matches(), "matches")
    )
