"""Apply change feeds of published additions, amendments and removals to the lists.

Lists and feeds use the output format of ``combine_lists``. Changes are applied in
``CHANGE_ORDER``, so out-of-order arrival and duplicate delivery do not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.operators.frames import union_all
from listweave.operators.ranking import best_per_key
from listweave.operators.records import cleaned_record_names
from listweave.operators.timeline import number_rows
from listweave.schemas import RECORD_DDL, RECORD_FIELDS, TABLE_SCHEMAS

LISTING_KEY = ["list_name", "id"]
CHANGE_KEY = ["list_name", "change_id"]
CHANGE_ORDER = ["published_at", "change_id"]

LISTING_DDL = (
    "list_name string, id bigint, change_id bigint, published_at timestamp, listed boolean,"
    f" {RECORD_DDL}"
)
QUARANTINED_CHANGE_DDL = f"list_name string, {TABLE_SCHEMAS['uk_changes']}"


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return changes with a valid id; ``listed`` flags whether the id is on its list afterwards."""
    return changes.where("id IS NOT NULL").withColumn(
        "listed", F.expr("change_kind <> 'remove'")
    )


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return changes without a valid id, with ``id`` restored to its raw value."""
    return (
        changes.where("id IS NULL")
        .withColumn("id", F.col("written_id"))
        .drop("written_id")
    )


def get_latest_per_listing(changes: DataFrame) -> DataFrame:
    """Return the latest change for each listing."""
    return best_per_key(
        changes, LISTING_KEY, [F.desc(column) for column in CHANGE_ORDER]
    )


def apply_list_changes(lists: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all upserts and deletes to both lists; ``change_id`` is null for unchanged rows."""
    latest_changes = get_latest_per_listing(get_valid_changes(changes))
    unchanged = lists.where("id IS NOT NULL").join(latest_changes, LISTING_KEY, "anti")
    merged = union_all([unchanged, latest_changes.where("listed")])
    return merged.select(*LISTING_KEY, "change_id", *RECORD_FIELDS)


def build_version_history(lists: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per listing version, with its validity period and names.

    Version 0 is the initial snapshot; ``valid_to`` is exclusive and null for the latest version.
    """
    versions = (
        get_valid_changes(changes)
        .withColumn("names", F.sort_array(cleaned_record_names()))
        .selectExpr(
            *LISTING_KEY, *CHANGE_ORDER, "listed", "if(listed, names, array()) AS names"
        )
        .distinct()
    )
    change_versions = number_rows(
        versions, LISTING_KEY, CHANGE_ORDER, ["published_at"]
    ).selectExpr(
        *LISTING_KEY,
        "int(position) AS version_no",
        "change_id",
        "published_at AS valid_from",
        "next_published_at AS valid_to",
        "listed",
        "names",
    )
    first_change = changes.groupBy(LISTING_KEY).agg(
        F.min("published_at").alias("valid_to")
    )
    initial_versions = (
        lists.where("id IS NOT NULL")
        .select(*LISTING_KEY, F.explode_outer(cleaned_record_names()).alias("name"))
        .groupBy(LISTING_KEY)
        .agg(F.sort_array(F.collect_set("name")).alias("names"))
        .join(first_change, LISTING_KEY, "left")
        .selectExpr("*", "0 AS version_no", "true AS listed")
    )
    return union_all([change_versions, initial_versions])
