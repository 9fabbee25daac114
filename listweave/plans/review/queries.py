"""Queries that support manual review and evaluate matches against analyst verdicts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.functions.text import clean
from listweave.operators.copies import ids_with_equal_heads
from listweave.operators.crosswalk import build_reviewed_crosswalk
from listweave.operators.frames import unpivot_pairs, union_all, fill_missing_keys
from listweave.operators.linkage import Linkage
from listweave.operators.matchers import Matcher
from listweave.operators.ranking import top_per_key
from listweave.operators.reviews import typed_verdicts
from listweave.schemas import (
    ENTITY,
    INDIVIDUAL,
    MATCHED_TYPES,
    OFAC,
    PAIR_KEY,
    PARTY_KEY,
    UK,
)
from listweave.sources.tables import read_lists, read_table
from listweave.workspace import materialize, scratch_path, scratch_scope, write_table


def review_shortlist(
    spark: SparkSession, tables_dir: str, length: int = 3
) -> DataFrame:
    """Return the top ``length`` UK candidates for each OFAC id, flagging tied scores.

    Only the top candidates are scored, plus one extra to detect ties. The rest are only counted,
    once per group of ids that differ only in the fields used for ranking.
    """
    linkage = Linkage(read_lists(spark, tables_dir)).store_scores()
    ofac_key = ["type", "ofac_id"]

    def count_candidates() -> DataFrame:
        deduplicated, id_groups = linkage.without_copies(ids_with_equal_heads)
        pairs = id_groups.with_size(deduplicated.per_type(Matcher.passing_pairs), UK)
        totals = pairs.groupBy(ofac_key).agg(
            F.expr("sum(uk_group_size) AS candidate_count")
        )
        return id_groups.expand(totals, OFAC)

    totals, top_pairs = run_in_parallel(
        spark,
        count_candidates,
        lambda: linkage.per_type(lambda m: m.leading_pairs(length + 1)),
    )
    is_tied = F.count("*").over(Window.partitionBy(*ofac_key, "closeness")) > 1
    shortlist = top_pairs.withColumn("tied", is_tied).where(f"place <= {length}")
    return shortlist.join(totals, ofac_key).selectExpr(
        *ofac_key,
        "place",
        "uk_id",
        "closeness[0] AS name_distance",
        "candidate_count",
        "tied",
    )


def review_sample(
    spark: SparkSession, tables_dir: str, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a sample of matches stratified by type and name distance, with sampling weights.

    Each stratum contributes up to ``per_stratum`` matches with the lowest hashes, so the sample
    is deterministic for the same lists and seed.
    """
    matches = materialize(Linkage(read_lists(spark, tables_dir)).matches(), "matches")
    strata = ["type", "name_distance"]
    sizes = matches.groupBy(strata).agg(F.count("*").alias("stratum_size"))
    sample = top_per_key(
        matches, strata, [F.xxhash64(F.lit(seed), "type", "ofac_id")], per_stratum
    )
    weight_expr = f"stratum_size / least(stratum_size, {per_stratum}) AS weight"
    return sample.join(sizes, strata).selectExpr(
        *matches.columns, "stratum_size", weight_expr
    )


def match_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute both jobs' precision and recall against verdicts, excluding unreviewed matches."""
    linkage = Linkage(read_lists(spark, tables_dir))
    confusion_counts = (
        typed_verdicts(read_table(spark, tables_dir, "match_reviews"), linkage.records)
        .join(linkage.matches(), PAIR_KEY, "left")
        .withColumn("predicted", F.isnotnull("name_distance"))
        .groupBy("type")
        .agg(
            F.expr("count_if(predicted AND verdict) AS true_positives"),
            F.expr("count_if(predicted AND NOT verdict) AS false_positives"),
            F.expr("count_if(NOT predicted AND verdict) AS false_negatives"),
            F.expr("count_if(NOT predicted AND NOT verdict) AS true_negatives"),
        )
    )
    return fill_missing_keys(confusion_counts, type=MATCHED_TYPES).selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS match_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS match_recall",
    )


def apply_review_verdicts(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the final id crosswalk, in which analyst verdicts override the jobs' matches.

    Overwrites the table at ``output``. See ``build_reviewed_crosswalk`` for the row format.
    """
    path = output or scratch_path(spark, "crosswalk")
    reviews = read_table(spark, tables_dir, "match_reviews")
    with scratch_scope(spark):
        linkage = Linkage(read_lists(spark, tables_dir))
        return write_table(build_reviewed_crosswalk(linkage, reviews), path)


def unmatched_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the unmatched parties, with the stage at which each was filtered out."""
    linkage = Linkage(read_lists(spark, tables_dir)).store_scores()
    linked_names = unpivot_pairs(linkage.links.table, "name", "type")
    stages = {
        "listed": linkage.records,
        "named": linkage.names,
        "linked": linkage.names.join(linked_names, linked_names.columns, "semi"),
        "dated": linkage.births.ranges.dropna().withColumn("type", F.lit(INDIVIDUAL)),
        "scored": unpivot_pairs(linkage.per_type(Matcher.spanning_pairs), "id", "type"),
        "matched": unpivot_pairs(linkage.matches(), "id", "type"),
    }
    stage_dfs = (
        df.selectExpr(*PARTY_KEY, f"'{name}' AS stage") for name, df in stages.items()
    )
    reason_expr = f"""CASE
        WHEN NOT named THEN 'no_name'
        WHEN NOT linked THEN 'no_similar_name'
        WHEN scored THEN 'outranked'
        WHEN type = '{ENTITY}' THEN 'country_differs'
        WHEN NOT dated THEN 'no_birth_date'
        ELSE 'birth_date_differs' END AS reason"""
    return (
        union_all(stage_dfs)
        .groupBy(PARTY_KEY)
        .agg(*(F.expr(f"bool_or(stage = '{name}') AS {name}") for name in stages))
        .where("NOT matched")
        .selectExpr(*PARTY_KEY, reason_expr)
    )


def coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the fraction of entities that are also on the other list, per list and country."""
    linkage = Linkage(read_lists(spark, tables_dir), types=[ENTITY])
    matched = (
        unpivot_pairs(linkage.matches(), "id")
        .distinct()
        .withColumn("matched", F.lit(True))
    )
    # The collect_set result for each id is bounded by the size of the country lookup table.
    return (
        linkage.records.withColumn("spelling", F.explode_outer("addresses.country"))
        .withColumn("spelling", clean("spelling"))
        .join(read_table(spark, tables_dir, "country_names"), "spelling", "left")
        .groupBy("list_name", "id")
        .agg(F.collect_set("country_code").alias("codes"))
        .join(matched, ["list_name", "id"], "left")
        .withColumn("country_code", F.explode_outer("codes"))
        .groupBy("list_name", "country_code")
        .agg(F.expr("count(*) AS listed_ids"), F.expr("count(matched) AS matched_ids"))
        .withColumn("matched_share", F.expr("matched_ids / listed_ids"))
    )
