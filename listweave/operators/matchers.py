"""Build scored candidates and best matches from name links, one record type at a time.

For a non-skewed link, the records with its names are joined first and only then exploded into
comparison rows ("offers"). The names two records share do not affect their other scores, so when
only the best candidate is needed, each record pair keeps its closest names and is scored once
instead of once per alias pair. Skewed links are handled by ``SkewedCandidates``.

The number of same-name pairs grows faster than the lists do. For large lists, each record therefore
includes all fields needed by the match condition, and a pair is scored in the task that joins it,
unless it has many comparison rows.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import get_partition_count
from listweave.limits import OFFER_COUNT_THRESHOLD
from listweave.operators.comparisons import Comparison
from listweave.operators.copies import DuplicateGroups
from listweave.operators.crowds import SkewedCandidates
from listweave.operators.frames import as_join_side, pair_column_names, filter_by_type
from listweave.operators.name_links import NameLinks
from listweave.operators.ranking import best_per_key, top_per_key
from listweave.operators.records import explode_names
from listweave.schemas import LIST_NAMES, OFAC, OTHER_LIST, PARTY_KEY, UK
from listweave.workspace import materialize

_ID_COLUMNS = pair_column_names("id")


def _union_shared_columns(non_skewed: DataFrame, skewed: DataFrame) -> DataFrame:
    shared_columns = [name for name in non_skewed.columns if name in skewed.columns]
    return non_skewed.select(shared_columns).union(skewed.select(shared_columns))


def _min_distance_per_pair(
    record_pairs: DataFrame, fields: tuple[str, ...]
) -> DataFrame:
    """Deduplicate record pairs, dropping the names and keeping the minimum ``name_distance``."""
    grouped = record_pairs.groupBy(pair_column_names("id", *fields))
    return grouped.agg(F.min("name_distance").alias("name_distance"))


class Matcher:
    """Finds candidates and best matches among the records of one type.

    Args:
        records: Usable records from both lists.
        links: The links between their names.
        comparison: The record type, with its match condition and scores.
    """

    def __init__(
        self, records: DataFrame, links: NameLinks, comparison: Comparison
    ) -> None:
        self.comparison = comparison
        self._links = links.where(F.col("type") == comparison.record_type)
        typed_records = filter_by_type(records, comparison.record_type)
        self._flagged = typed_records.withColumn(
            "has_alias_list", F.isnotnull("aliases")
        )
        self._fields = (*comparison.record_fields, "has_alias_list")
        name_rows = explode_names(self._flagged, *PARTY_KEY, *self._fields)
        self._records = {
            side: as_join_side(name_rows, side, "type") for side in LIST_NAMES
        }
        self._has_stored_pairs = False
        self._stored_scores: DataFrame | None = None

    def store_pairs(self) -> None:
        """Materialize the record pairs of non-skewed links for reuse by later results."""
        self._record_pairs = materialize(self._record_pairs, "record-pairs")
        self._has_stored_pairs = True

    def store_scores(self) -> None:
        """Materialize the scores of non-skewed links for reuse by results without text columns."""
        columns = [
            *_ID_COLUMNS,
            *pair_column_names("has_alias_list"),
            *self.comparison.score_columns,
            "closeness",
        ]
        if self._stored_scores is None:
            self._stored_scores = self.comparison.scored(
                self._ranked_offers("has_alias_list")
            )
        self._stored_scores = materialize(self._stored_scores.select(columns), "scores")

    def share_scores(
        self, target: "Matcher", duplicate_groups: DuplicateGroups
    ) -> None:
        """Share any stored scores with the matcher for the duplicate groups' representative ids."""
        if self._stored_scores is not None:
            typed_scores = self._stored_scores.withColumn(
                "type", F.lit(self.comparison.record_type)
            )
            target._stored_scores = duplicate_groups.between_leads(typed_scores).drop(
                "type"
            )

    def share_strict_scores(self, target: "Matcher") -> None:
        """Share any stored scores with the matcher that treats a null alias list as no names."""
        if self._stored_scores is not None:
            both_have_alias_lists = " AND ".join(pair_column_names("has_alias_list"))
            target._stored_scores = self._stored_scores.where(both_have_alias_lists)

    def share_scores_of(self, ofac_ids: DataFrame, target: "Matcher") -> None:
        """Share any stored scores with the matcher whose OFAC list is limited to ``ofac_ids``."""
        if self._stored_scores is not None:
            typed_ids = filter_by_type(
                ofac_ids, self.comparison.record_type
            ).selectExpr("id AS ofac_id")
            target._stored_scores = self._stored_scores.join(
                typed_ids, "ofac_id", "semi"
            )

    def share_edition_scores(
        self, target: "Matcher", select_pairs: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Share the stored scores selected by ``select_pairs`` with an edition's matcher."""
        target._stored_scores = select_pairs(self._stored_scores)

    def named_alike(self) -> DataFrame:
        """Return record pairs with linked names, before other filters; may contain duplicates."""
        if self.comparison.record_type not in self._links.crowded_types:
            return self._record_pairs
        skewed_pairs = self._links.join_crowded(self._records[UK], self._records[OFAC])
        return _union_shared_columns(self._record_pairs, skewed_pairs)

    def candidates(self) -> DataFrame:
        """Return the distinct pairs of comparison rows that satisfy the match condition."""
        return self._distinct(self._with_crowd(self._every_offer()))

    def scores(self) -> DataFrame:
        """Return the ``candidates`` with all their scores."""
        comparison = self.comparison
        output_columns = [
            *comparison.text_columns,
            *comparison.score_columns,
            *comparison.derived_columns,
        ]
        return comparison.scored(self.candidates()).select(
            *_ID_COLUMNS, *output_columns
        )

    def matches(self) -> DataFrame:
        """Return the best candidate for each OFAC id, in the match file schema.

        Ties are broken by the lowest UK id and then the lowest texts, for deterministic output.
        """
        text_columns = self.comparison.text_columns
        score_columns = self.comparison.score_columns
        candidates = self._contenders(OFAC, with_texts=True)
        best = best_per_key(
            candidates, ["ofac_id"], ["closeness", "uk_id", *text_columns]
        )
        return best.selectExpr(*_ID_COLUMNS, *text_columns, *score_columns, "1 AS rank")

    def best_pairs(self, query_side: str = OFAC) -> DataFrame:
        """Return the ids, scores and ``closeness`` of the best candidate per ``query_side`` id."""
        order_by = ["closeness", f"{OTHER_LIST[query_side]}_id"]
        best = best_per_key(
            self._contenders(query_side), [f"{query_side}_id"], order_by
        )
        return best.select(
            "ofac_id", "uk_id", *self.comparison.score_columns, "closeness"
        )

    def passing_pairs(self) -> DataFrame:
        """Return each candidate id pair with its minimum ``name_distance``."""
        pairs = self._with_crowd(self._ordinary_passes()).groupBy(_ID_COLUMNS)
        return pairs.agg(F.min("name_distance").alias("name_distance"))

    def scored_pairs(self) -> DataFrame:
        """Return each candidate id pair with its best (lowest) ``closeness``."""
        candidates = self._with_crowd(self._ranked_offers())
        pairs = self.comparison.scored(candidates).groupBy(_ID_COLUMNS)
        return pairs.agg(F.min("closeness").alias("closeness"))

    def leading_pairs(self, count: int) -> DataFrame:
        """Return the top ``count`` ``scored_pairs`` per OFAC id, ranked from 1 in ``place``."""
        pairs = self._contenders(OFAC, count).groupBy(_ID_COLUMNS)
        best = pairs.agg(F.min("closeness").alias("closeness"))
        return top_per_key(best, ["ofac_id"], ["closeness", "uk_id"], count)

    def detail_distances(self, field: str) -> DataFrame:
        """Count ``candidates`` by ``name_distance`` and the edit ``distance`` of a detail field.

        The count is in ``pairs``. Candidates whose field is null on either side are excluded.
        """
        text_columns = pair_column_names(field)
        non_skewed = self._distinct(self._every_offer()).dropna(subset=text_columns)
        distance = F.levenshtein(*text_columns).alias("distance")
        counts = non_skewed.select("name_distance", distance, F.lit(1).alias("pairs"))
        if self._crowd is not None:
            counts = counts.union(self._crowd.detail_distances(field))
        return counts.groupBy("name_distance", "distance").agg(
            F.sum("pairs").alias("pairs")
        )

    def spanning_pairs(self) -> DataFrame:
        """Return a subset of the candidate id pairs that preserves their connected components."""
        pairs = self._ordinary_passes().select(_ID_COLUMNS)
        return (
            pairs
            if self._crowd is None
            else pairs.unionByName(self._crowd.spanning_pairs())
        )

    @cached_property
    def _record_pairs(self) -> DataFrame:
        return self._paired(self._records[UK], self._records[OFAC])

    @cached_property
    def _closest_offers(self) -> DataFrame:
        """Candidates from non-skewed links, including the best one for each record pair."""
        record_columns = pair_column_names("id", *self._fields)
        closest_names = F.expr(
            "min(struct(name_distance, uk_name, ofac_name)) AS names"
        )
        pairs = (
            self._record_pairs.groupBy(record_columns)
            .agg(closest_names)
            .select(*record_columns, "names.*")
        )
        return self.comparison.passing_offers(pairs, every=False)

    @cached_property
    def _crowd(self) -> SkewedCandidates | None:
        if self.comparison.record_type not in self._links.crowded_types:
            return None
        return SkewedCandidates(
            self._records, self._links.crowded.drop("type"), self.comparison
        )

    def _paired(self, uk: DataFrame, ofac: DataFrame) -> DataFrame:
        return self._links.join_ordinary(uk, self._links.narrowed(ofac, OFAC)).drop(
            "type"
        )

    def _nameless_offers(self, record_pairs: DataFrame) -> DataFrame:
        """Like ``_closest_offers``, but drop the names to keep them out of later shuffles."""
        closest_pairs = _min_distance_per_pair(record_pairs, self._fields)
        return self.comparison.passing_offers(closest_pairs, every=False)

    def _ranked_offers(self, *flag_columns: str) -> DataFrame:
        """Return ``_nameless_offers`` for all records, with detail fields and ``flag_columns``."""
        if self._has_stored_pairs or not self._links.are_many:
            return self._nameless_offers(self._record_pairs)
        comparison = self.comparison
        # The branches below reuse the join's shuffles only if each reads all of these fields.
        fields = (*comparison.carried_fields, *flag_columns)

        def build_join_side(side: str) -> DataFrame:
            records = comparison.self_contained(self._flagged, side)
            return as_join_side(
                explode_names(records, *PARTY_KEY, *fields), side, "type"
            )

        pairs = self._paired(build_join_side(UK), build_join_side(OFAC)).drop(
            *pair_column_names("name")
        )
        within_threshold = comparison.offer_count(UK) * comparison.offer_count(
            OFAC
        ) <= OFFER_COUNT_THRESHOLD.of(pairs)
        high_fanout_pairs = _min_distance_per_pair(
            pairs.where(~within_threshold), fields
        )
        candidates = comparison.carried_offers(
            pairs.where(within_threshold).unionByName(high_fanout_pairs)
        )
        lacks_fields = comparison.lacks_fields()
        if lacks_fields is None:
            return candidates
        incomplete_pairs = _min_distance_per_pair(pairs.where(lacks_fields), fields)
        return _union_shared_columns(
            candidates, comparison.passing_offers(incomplete_pairs, every=False)
        )

    def _every_offer(self) -> DataFrame:
        """Return all candidates from non-skewed links."""
        pairs = self._record_pairs
        # This partitioning is reused by a later distinct and spreads out pairs with many aliases.
        repartitioned = pairs.repartition(
            get_partition_count(pairs), *pair_column_names("id", "name")
        ).distinct()
        return self.comparison.passing_offers(repartitioned, every=True)

    def _distinct(self, candidates: DataFrame) -> DataFrame:
        output_columns = [
            *self.comparison.text_columns,
            "name_distance",
            *self.comparison.derived_columns,
        ]
        return candidates.select(*_ID_COLUMNS, *output_columns).distinct()

    def _with_crowd(self, non_skewed: DataFrame) -> DataFrame:
        return (
            non_skewed
            if self._crowd is None
            else _union_shared_columns(non_skewed, self._crowd.all_pairs())
        )

    def _ordinary_scores(self, with_texts: bool = False) -> DataFrame:
        if with_texts:
            return self.comparison.scored(self._closest_offers)
        if self._stored_scores is None:
            return self.comparison.scored(self._ranked_offers())
        return self._stored_scores

    def _ordinary_passes(self) -> DataFrame:
        """Return ids and ``name_distance`` of non-skewed candidates, skipping detail fields."""
        candidates = self._stored_scores
        if candidates is None:
            pruned_sides = (
                self.comparison.without_details(self._records[side], side)
                for side in LIST_NAMES
            )
            candidates = self._nameless_offers(self._paired(*pruned_sides))
        return candidates.select(*_ID_COLUMNS, "name_distance")

    def _contenders(
        self, query_side: str, count: int = 1, with_texts: bool = False
    ) -> DataFrame:
        """Return scored candidates that include the top ``count`` ids per ``query_side`` id."""
        non_skewed = self._ordinary_scores(with_texts)
        if self._crowd is None:
            return non_skewed
        return _union_shared_columns(
            non_skewed, self._crowd.best_candidates(query_side, count)
        )
