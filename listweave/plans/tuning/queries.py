"""Reports on alternative match rules, parameter sweeps and score distributions."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.copies import ids_with_equal_heads
from listweave.operators.frames import union_all, fill_missing_keys
from listweave.operators.linkage import Linkage
from listweave.operators.matchers import Matcher
from listweave.rules import BirthTest, CircaPadding, MatchRules
from listweave.schemas import ENTITY, INDIVIDUAL, MATCHED_TYPES
from listweave.sources.tables import read_lists

PADDINGS = {
    "none": CircaPadding(0, 0, 0),
    "standard": CircaPadding(),
    "wide": CircaPadding(months_around_year=12),
}
PERCENTILES = (10, 25, 50, 75, 90, 99)


def strict_alias_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each match with the result when records with a null alias list have no names."""
    linkage = Linkage(read_lists(spark, tables_dir)).store_scores()
    strict_matches = linkage.with_strict_aliases().matches()
    renamed_df = strict_matches.toDF(
        "type", "ofac_id", "strict_uk_id", "strict_name_distance"
    )
    return linkage.matches().join(renamed_df, ["type", "ofac_id"], "left")


def individual_matches_full_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match individuals on any birth date range overlap and compare with the default matches."""
    linkage = Linkage(read_lists(spark, tables_dir), types=[INDIVIDUAL])
    overlap_matches = linkage.with_rules(
        birth_test=BirthTest.OVERLAP
    ).individuals.best_pairs()
    standard_matches = linkage.matches().selectExpr(
        "ofac_id", "uk_id AS standard_uk_id"
    )
    return overlap_matches.drop("closeness").join(standard_matches, "ofac_id", "left")


def circa_padding_sweep(
    spark: SparkSession,
    tables_dir: str,
    paddings: Mapping[str, CircaPadding] = PADDINGS,
) -> DataFrame:
    """Match individuals under each approximate-date padding, computing name links only once."""
    linkage = Linkage(read_lists(spark, tables_dir), types=[INDIVIDUAL]).prepare()

    def match_with_padding(label: str, padding: CircaPadding) -> DataFrame:
        best_pairs = linkage.with_rules(circa=padding).individuals.best_pairs()
        label_col = F.lit(label).alias("padding")
        return best_pairs.select(
            label_col, "ofac_id", "uk_id", "name_distance", "dob_distance"
        )

    return union_all(
        run_in_parallel(
            spark, *(partial(match_with_padding, *p) for p in paddings.items())
        )
    )


def name_threshold_sweep(
    spark: SparkSession, tables_dir: str, max_threshold: int = 3
) -> DataFrame:
    """Count candidates, matches and duplicates at name thresholds from 0 to ``max_threshold``.

    Candidates are ranked by name distance first, so matching runs once at the highest threshold
    and the results are filtered for the lower ones. Candidate counts are computed once per group
    of IDs that differ only in their ranking fields.
    """
    rules = MatchRules(max_name_edits=max_threshold)
    linkage = Linkage(read_lists(spark, tables_dir), rules).store_scores()
    deduped_linkage, duplicates = linkage.without_copies(ids_with_equal_heads)
    thresholds = F.expr(f"explode(sequence(name_distance, {max_threshold}))")

    pairs = deduped_linkage.per_type(Matcher.passing_pairs)
    pair_counts = (
        duplicates.with_pair_count(pairs)
        .withColumn("max_distance", thresholds)
        .groupBy("type", "max_distance")
        .agg(F.expr("sum(pair_count) AS id_pairs"))
    )
    match_counts = (
        linkage.matches()
        .withColumn("max_distance", thresholds)
        .groupBy("type", "max_distance", "uk_id")
        .agg(F.expr("count(*) AS wins"))
        .groupBy("type", "max_distance")
        .agg(
            F.expr("sum(wins) AS match_count"),
            F.expr("count_if(wins > 1) AS duplicate_uk_ids"),
        )
    )
    counts = pair_counts.join(match_counts, ["type", "max_distance"])
    return fill_missing_keys(
        counts, type=MATCHED_TYPES, max_distance=range(max_threshold + 1)
    )


def entity_matches_relative_distance(
    spark: SparkSession, tables_dir: str, characters_per_edit: int = 5
) -> DataFrame:
    """Match entities using an edit distance threshold that is lower for short names."""
    rules = MatchRules(characters_per_edit=characters_per_edit)
    linkage = Linkage(read_lists(spark, tables_dir), rules, [ENTITY])
    return linkage.entities.best_pairs().drop("closeness")


def match_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the distribution of each score across accepted matches, by record type."""

    def unpivot_scores(matcher: Matcher) -> DataFrame:
        score_cols = matcher.comparison.score_columns
        return matcher.best_pairs().unpivot([], score_cols, "measure", "score")

    counts = (
        Linkage(read_lists(spark, tables_dir))
        .per_type(unpivot_scores)
        .groupBy("type", "measure", "score")
        .agg(F.count("*").alias("match_count"))
    )
    total = F.sum("match_count").over(Window.partitionBy("type", "measure"))
    return counts.withColumn("share", F.col("match_count") / total)


def address_distance_quantiles(
    spark: SparkSession, tables_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute address distance percentiles for entity candidates, grouped by name distance.

    Distances are small integers, so the candidates aggregate to a compact histogram that gives
    exact percentiles.
    """
    entity_matcher = Linkage(read_lists(spark, tables_dir), types=[ENTITY]).entities
    columns = ("name_distance", "address_value_distance", "rows")
    histogram = entity_matcher.detail_distances("address_value").toDF(*columns)
    window = Window.partitionBy("name_distance")
    return (
        histogram.withColumn("row_count", F.sum("rows").over(window))
        .withColumn(
            "rows_so_far", F.sum("rows").over(window.orderBy("address_value_distance"))
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .where("100 * rows_so_far >= pct * row_count")
        .groupBy("name_distance", "pct")
        .agg(
            F.min("address_value_distance").alias("address_value_distance"),
            F.max("row_count").alias("row_count"),
        )
    )
