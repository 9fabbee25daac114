"""Apply published changes to the lists and report their effect on the matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.changes import (
    LISTING_KEY,
    get_latest_per_listing,
    get_valid_changes,
    build_version_history,
)
from listweave.operators.editions import match_before_and_after
from listweave.operators.frames import as_join_side
from listweave.operators.linkage import Linkage
from listweave.operators.skew import join_summary
from listweave.plans.editions.store import ListStore, MatchStore
from listweave.schemas import LIST_NAMES, OFAC, PAIR_KEY, UK
from listweave.sources.tables import read_changes, read_lists
from listweave.workspace import materialize, scratch_path, write_table


def apply_list_changes(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Merge additions, amendments and removals into the lists stored under ``output``."""
    store = ListStore(spark, output or scratch_path(spark, "list-store"))
    store.initialize(read_lists(spark, tables_dir))
    store.apply(read_changes(spark, tables_dir))
    return store.current()


def listing_history(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Write each listing's version history, showing who was listed under which names and when."""
    history = build_version_history(
        read_lists(spark, tables_dir), read_changes(spark, tables_dir)
    )
    return write_table(history, output or scratch_path(spark, "history"))


def incremental_rematch(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored matches, rematching only the records that the changes can affect."""
    output_dir = output or scratch_path(spark, "list-store")
    list_store = ListStore(spark, output_dir)
    match_store = MatchStore(spark, f"{output_dir}/matches", list_store)
    list_store.initialize(read_lists(spark, tables_dir))
    run_in_parallel(
        spark,
        lambda: match_store.refresh(before=1),
        lambda: list_store.apply(read_changes(spark, tables_dir)),
    )
    match_store.refresh()
    return match_store.current()


def compare_matches(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the OFAC ids whose match is ``new``, ``lost`` or ``moved`` to another UK id."""
    old = before.selectExpr("type", "ofac_id", "uk_id AS old_uk_id")
    new = after.selectExpr("type", "ofac_id", "uk_id AS new_uk_id")
    difference_sql = """CASE
        WHEN old_uk_id IS NULL THEN 'new'
        WHEN new_uk_id IS NULL THEN 'lost'
        ELSE 'moved' END AS difference"""
    joined = old.join(new, ["type", "ofac_id"], "full")
    return joined.where("old_uk_id IS DISTINCT FROM new_uk_id").selectExpr(
        "*", difference_sql
    )


def match_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the matches that the changes add, remove or move to another UK record."""
    lists = read_lists(spark, tables_dir)
    changes = read_changes(spark, tables_dir)
    return compare_matches(*match_before_and_after(lists, changes))


def one_sided_delistings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find matched parties that the changes remove from one list but not the other.

    Screening against only the ``removed_from`` list would clear them prematurely. A party is a UK
    id with all its OFAC ids, so it counts as delisted by OFAC only once all of those are removed.
    The result has a row for each of the party's matches in which exactly one id is removed.
    """
    latest_changes = get_latest_per_listing(
        get_valid_changes(read_changes(spark, tables_dir))
    )
    removals = latest_changes.where("NOT listed").select(
        *LISTING_KEY, "change_id", "published_at"
    )
    matches = Linkage(read_lists(spark, tables_dir)).matches()
    for side in LIST_NAMES:
        matches = matches.join(as_join_side(removals, side), f"{side}_id", "left")
    matches = materialize(matches, "matches")
    party_key = ["type", "uk_id"]
    one_sided = matches.where("isnull(uk_change_id) <> isnull(ofac_change_id)")
    # Materialize so Spark knows this side is small and can drop other parties before aggregating.
    one_sided = materialize(one_sided, "one-sided")
    affected_matches = matches.join(one_sided, party_key, "semi")
    party_status = affected_matches.groupBy(party_key).agg(
        F.expr("bool_or(ofac_change_id IS NULL) AS on_ofac")
    )
    delisted = join_summary(one_sided, party_status, party_key).where(
        "on_ofac = isnotnull(uk_change_id)"
    )
    return delisted.selectExpr(
        *PAIR_KEY,
        f"nvl2(uk_change_id, '{UK}', '{OFAC}') AS removed_from",
        "coalesce(uk_change_id, ofac_change_id) AS change_id",
        "coalesce(uk_published_at, ofac_published_at) AS removed_at",
    )
