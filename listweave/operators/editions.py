"""Compute matches before and after published changes, generating candidate pairs only once.

Most records appear in both snapshots. The original and changed versions of an id are therefore
linked, paired and scored together as if they were separate parties, and each snapshot then ranks
the scores of its own versions. Skewed links keep only their best candidates, which depend on the
snapshot, so records with those names are matched separately for each snapshot.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.changes import (
    LISTING_KEY,
    apply_list_changes,
    get_latest_per_listing,
    get_valid_changes,
)
from listweave.operators.frames import as_join_side, pair_column_names, union_all
from listweave.operators.linkage import Linkage
from listweave.schemas import LIST_NAMES, UNMATCHED_FIELDS
from listweave.workspace import materialize


def _with_versioned_id(df: DataFrame, is_changed: bool) -> DataFrame:
    versioned_id = F.struct(
        F.col("id").alias("number"), F.lit(is_changed).alias("is_changed")
    )
    return df.where("id IS NOT NULL").withColumn("id", versioned_id)


def _with_plain_ids(scores: DataFrame) -> DataFrame:
    return scores.withColumns(
        {column: F.col(f"{column}.number") for column in pair_column_names("id")}
    )


def _scores_before(scores: DataFrame) -> DataFrame:
    return _with_plain_ids(
        scores.where("NOT uk_id.is_changed AND NOT ofac_id.is_changed")
    )


def _scores_after(deciding: DataFrame, scores: DataFrame) -> DataFrame:
    superseded_ids = _with_versioned_id(deciding.select(LISTING_KEY), is_changed=False)
    for side in LIST_NAMES:
        scores = scores.join(as_join_side(superseded_ids, side), f"{side}_id", "anti")
    return _with_plain_ids(scores)


def match_before_and_after(lists: DataFrame, changes: DataFrame) -> list[DataFrame]:
    """Return ``Linkage.matches`` for ``lists`` before and after ``apply_list_changes``."""
    latest = get_latest_per_listing(get_valid_changes(changes))
    net_changes = materialize(latest.drop(*UNMATCHED_FIELDS), "deciding-changes")
    versions = [
        _with_versioned_id(lists, False),
        _with_versioned_id(net_changes.where("listed"), True),
    ]
    combined = Linkage(union_all(versions)).store_scores()
    skewed_records = materialize(
        Linkage(lists, links=combined.links).crowded_records(), "crowded-records"
    )

    before = Linkage(skewed_records, links=combined.links)
    after = Linkage(
        apply_list_changes(skewed_records, net_changes), links=combined.links
    )
    for snapshot, select_scores in (
        (before, _scores_before),
        (after, partial(_scores_after, net_changes)),
    ):
        for record_type in combined.types:
            combined.matcher(record_type).share_edition_scores(
                snapshot.matcher(record_type), select_scores
            )
    return run_in_parallel(lists.sparkSession, before.matches, after.matches)
