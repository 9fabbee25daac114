"""Match records with skewed (high-frequency) names without generating every record pair.

Distinct match keys (the ``head`` columns) are compared first. The first two ranking metrics depend
only on those keys, so details are compared only for the closest keys. Record variants (``offers``)
that differ only by id are compared once.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel
from listweave.operators.comparisons import Comparison
from listweave.operators.frames import pair_column_names, union_all
from listweave.operators.nearest import distance_histogram
from listweave.operators.ranking import best_per_key, best_with_ties, top_per_key
from listweave.operators.skew import join_summary, tiled_join
from listweave.schemas import LIST_NAMES, OFAC, OTHER_LIST, UK
from listweave.workspace import materialize


def _flatten_pair_structs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "*", *(f"{column}.*" for column in pair_column_names("head", "detail"))
    )


class SkewedCandidates:
    """Candidate generation for the skewed name links of one record type.

    Args:
        records: Each list's rows, with an id, a name and the comparison's record fields.
        links: ``uk_name``, ``ofac_name`` and ``name_distance`` of the skewed name links.
        comparison: The match condition and ranking scores.
    """

    def __init__(
        self, records: Mapping[str, DataFrame], links: DataFrame, comparison: Comparison
    ) -> None:
        self._comparison = comparison
        steps = (
            partial(self._store_offers, records[side], links, side)
            for side in LIST_NAMES
        )
        self._offers = dict(
            zip(LIST_NAMES, run_in_parallel(links.sparkSession, *steps), strict=True)
        )
        self._head_pairs = self._store_passing_heads(links)

    def all_pairs(self) -> DataFrame:
        """Return every variant pair that satisfies the match condition."""
        uk_joined = self._head_pairs.join(self._offers[UK], "uk_head")
        return _flatten_pair_structs(
            tiled_join(uk_joined, self._offers[OFAC], ["ofac_head"])
        )

    def spanning_pairs(self) -> DataFrame:
        """Return a subset of matching id pairs that preserves all ids and connected components.

        Each match key pair links its lowest ids, and each variant links to its lowest matching id.
        """
        key_pairs = self._head_pairs
        for side, variants in self._offers.items():
            min_ids = variants.groupBy(f"{side}_head").agg(
                F.min(f"{side}_id").alias(f"{side}_id")
            )
            key_pairs = key_pairs.join(min_ids, f"{side}_head")
        pairs = [key_pairs]
        for side, other in OTHER_LIST.items():
            min_match_ids = key_pairs.groupBy(f"{side}_head").agg(
                F.min(f"{other}_id").alias(f"{other}_id")
            )
            pairs.append(
                join_summary(self._offers[side], min_match_ids, f"{side}_head")
            )
        return union_all(df.select(pair_column_names("id")) for df in pairs)

    def best_candidates(self, query_side: str, count: int = 1) -> DataFrame:
        """Return scored candidates for the top ``count`` ids per variant in ``query_side``."""
        other = OTHER_LIST[query_side]
        query_key = f"{query_side}_head"
        other_id = f"{other}_id"
        query_cols, other_cols = (
            [f"{side}_head", f"{side}_detail"] for side in (query_side, other)
        )
        order_by = ["closeness", other_id, *self._comparison.text_columns]

        def build_queries() -> DataFrame:
            variants = self._offers[query_side].select(query_cols).distinct()
            closest_keys = self._closest_heads(query_side, count)
            return materialize(
                join_summary(variants, closest_keys, query_key), "closest-heads"
            )

        def build_candidates() -> DataFrame:
            lowest_ids = top_per_key(self._offers[other], other_cols, [other_id], count)
            return materialize(lowest_ids.drop("place"), "choices")

        sides = run_in_parallel(
            self._head_pairs.sparkSession, build_queries, build_candidates
        )
        candidate_pairs = self._comparison.contenders(*sides, query_side, count)
        scored = self._comparison.scored(_flatten_pair_structs(candidate_pairs))
        best_per_id = (
            scored
            if count == 1
            else best_per_key(scored, [*query_cols, other_id], order_by)
        )
        best = top_per_key(best_per_id, query_cols, order_by, count).drop("place")
        return join_summary(self._offers[query_side], best, query_cols)

    def detail_distances(self, field: str) -> DataFrame:
        """Count ``pairs`` by ``name_distance`` and ``distance`` in ``field``, ignoring nulls."""
        key_pairs = self._head_pairs.selectExpr(
            "*", "struct(uk_head, ofac_head) AS group"
        )

        def count_texts(side: str) -> DataFrame:
            text = F.col(f"{side}_detail.{side}_{field}").alias("text")
            counts = (
                self._offers[side]
                .groupBy(f"{side}_head", text)
                .count()
                .dropna(subset="text")
            )
            columns = ("group", "text", "count AS weight", "name_distance AS label")
            return materialize(
                counts.join(key_pairs, f"{side}_head").selectExpr(*columns), "texts"
            )

        sides = run_in_parallel(
            key_pairs.sparkSession, *(partial(count_texts, side) for side in LIST_NAMES)
        )
        return distance_histogram(*sides).toDF("name_distance", "distance", "pairs")

    def _closest_heads(self, query_side: str, count: int) -> DataFrame:
        """Keep each key's matches up to the closest with at least ``count`` ids, including ties."""
        other = OTHER_LIST[query_side]
        metrics = ["name_distance", "head_distance"]
        query_key = f"{query_side}_head"
        other_key = f"{other}_head"
        if count == 1:
            return best_with_ties(self._head_pairs, [query_key], metrics)
        ids = self._offers[other].select(other_key, f"{other}_id").distinct()
        eligible_keys = ids.groupBy(other_key).count().where(f"count >= {count}")
        eligible_pairs = join_summary(
            self._head_pairs, eligible_keys, other_key, "semi"
        )
        bounds = eligible_pairs.groupBy(query_key).agg(
            F.min(F.struct(*metrics)).alias("bound")
        )
        within_bound = F.isnull("bound") | (F.struct(*metrics) <= F.col("bound"))
        return (
            join_summary(self._head_pairs, bounds, query_key, "left")
            .where(within_bound)
            .drop("bound")
        )

    def _store_offers(
        self, records: DataFrame, links: DataFrame, side: str
    ) -> DataFrame:
        struct_fields = {
            "head": self._comparison.head_fields,
            "detail": self._comparison.detail_fields,
        }
        structs = [
            F.struct(*(f"{side}_{field}" for field in fields)).alias(
                f"{side}_{struct_name}"
            )
            for struct_name, fields in struct_fields.items()
        ]
        variants = self._comparison.offers(
            records.join(links, f"{side}_name", "semi"), side
        )
        return materialize(
            variants.select(f"{side}_id", *structs).distinct(), "crowded-offers"
        )

    def _store_passing_heads(self, links: DataFrame) -> DataFrame:
        uk_keys, ofac_keys = (
            variants.select(f"{side}_head")
            .distinct()
            .selectExpr("*", f"{side}_head.*")
            .withColumn("block", F.explode(self._comparison.head_blocks(side)))
            for side, variants in self._offers.items()
        )
        key_distance = next(iter(self._comparison.scores().values()))
        key_pairs = (
            tiled_join(
                links.join(uk_keys, "uk_name"), ofac_keys, ["ofac_name", "block"]
            )
            .where(self._comparison.head_test())
            .select(
                "uk_head",
                "ofac_head",
                "name_distance",
                key_distance.alias("head_distance"),
            )
        )
        return materialize(key_pairs, "head-pairs")
