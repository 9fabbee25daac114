"""Derive verdicts on id pairs from analyst reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.functions.text import parse_id
from listweave.operators.copies import DuplicateGroups
from listweave.operators.frames import as_join_side, unpivot_pairs
from listweave.schemas import OFAC, PAIR_KEY, PARTY_KEY, UK
from listweave.workspace import materialize


def _decided_pairs(reviews: DataFrame) -> DataFrame:
    return (
        reviews.withColumn("uk_id", parse_id("uk_id"))
        .where("uk_id IS NOT NULL AND confirmed IS NOT NULL")
        .groupBy("uk_id", "ofac_id")
        .agg(
            F.expr("max_by(confirmed, struct(reviewed_at, review_id)) AS verdict"),
            F.expr("min(reviewed_at) AS first_decided_at"),
            F.expr("max(struct(reviewed_at, review_id)) AS deciding_review"),
        )
    )


def verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``uk_id``, ``ofac_id``, latest ``verdict`` and ``first_decided_at`` per decided pair."""
    return _decided_pairs(reviews).drop("deciding_review")


def typed_verdicts(reviews: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per decided pair and ``type`` for which both ids exist in ``records``.

    Each row has the latest ``verdict``, and that review's timestamp and id as ``deciding_review``.
    """
    reviewed_ids = unpivot_pairs(
        reviews.withColumn("uk_id", parse_id("uk_id")), "id"
    ).distinct()
    reviewed_keys = records.select(PARTY_KEY).join(
        reviewed_ids, reviewed_ids.columns, "semi"
    )
    parties = materialize(reviewed_keys.distinct(), "parties")
    return (
        _decided_pairs(reviews)
        .join(as_join_side(parties, UK, "type"), "uk_id")
        .join(as_join_side(parties, OFAC, "type"), ["type", "ofac_id"], "semi")
        .select(*PAIR_KEY, "verdict", "deciding_review")
    )


def map_reviews_to_representatives(
    reviews: DataFrame, copies: DuplicateGroups
) -> DataFrame:
    """Replace each review's ids with the representative ids of their duplicate groups."""
    mapped_reviews = copies.lead_pairs(reviews.withColumn("uk_id", parse_id("uk_id")))
    return mapped_reviews.withColumn("uk_id", F.col("uk_id").cast("string"))
