"""Report ids that matched more than one id in the other list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.operators.frames import filter_by_list
from listweave.operators.skew import join_summary
from listweave.schemas import OFAC, RECORD_FIELDS, UK

_LISTING_KEY = ["list_name", "id"]


def _explode_partners(matches: DataFrame) -> DataFrame:
    stack_expr = f"stack(2, '{UK}', uk_id, ofac_id, '{OFAC}', ofac_id, uk_id)"
    return matches.selectExpr(f"{stack_expr} AS (list_name, id, partner)")


def duplicate_report(matches: DataFrame) -> DataFrame:
    """Return each id in either list that matched multiple ids, with an array of those ids."""
    return (
        _explode_partners(matches)
        .groupBy(_LISTING_KEY)
        .agg(F.sort_array(F.collect_set("partner")).alias("dup_ids"))
        .selectExpr(*_LISTING_KEY, "bigint(size(dup_ids)) AS dup_count", "dup_ids")
        .where("dup_count > 1")
    )


def partner_counts(matches: DataFrame) -> DataFrame:
    """Return the ids and ``dup_count`` of ``duplicate_report``; input pairs must be distinct."""
    counts = (
        _explode_partners(matches)
        .groupBy(_LISTING_KEY)
        .agg(F.count("*").alias("dup_count"))
    )
    return counts.where("dup_count > 1")


def duplicate_partners(matches: DataFrame) -> DataFrame:
    """Return ``duplicate_report`` as one row per id and ``partner``, without collecting groups."""
    with_counts = join_summary(
        _explode_partners(matches), partner_counts(matches), _LISTING_KEY
    )
    return with_counts.select(*_LISTING_KEY, "dup_count", "partner")


def with_uk_match_count(matches: DataFrame) -> DataFrame:
    """Add ``uk_match_count``, the number of matches with the same type and UK id."""
    counts = matches.groupBy("type", "uk_id").agg(F.expr("count(*) AS uk_match_count"))
    with_counts = join_summary(matches, counts, ["type", "uk_id"])
    return with_counts.select(*matches.columns, "uk_match_count")


def lookup_source_records(
    matches: DataFrame,
    records: DataFrame,
    uk_id: int | None = None,
    ofac_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the raw OFAC records joined to their matches.

    ``uk_id`` filters the result to the matches of one UK id. ``ofac_ids`` filters it to those
    OFAC ids, which are included even if they have no match.
    """
    ofac_records = filter_by_list(records, OFAC).withColumnRenamed("id", "ofac_id")
    if ofac_ids is None:
        joined = ofac_records.join(matches, ["type", "ofac_id"])
    else:
        requested = ofac_records.where(F.col("ofac_id").isin(list(ofac_ids)))
        joined = requested.join(matches, ["type", "ofac_id"], "left")
    if uk_id is not None:
        joined = joined.where(F.col("uk_id") == uk_id)
    return joined.select("uk_id", "ofac_id", "name_distance", *RECORD_FIELDS)
