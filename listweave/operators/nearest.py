"""Nearest-neighbour search by edit distance over several text fields, in priority order.

Each query (``asker``) starts with all candidates (``choice``) in its group as its *pool*. Field by
field, equi-joins narrow the pool to the candidates whose text is equal, similar or null. Only a
query with no close match falls back to a brute-force comparison with its whole pool. That runs
once, in tiles distributed across all tasks, and is vectorized over the texts of each tile.
"""

from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel, ships_with_tasks, get_partition_count
from listweave.limits import TILE_ROWS
from listweave.operators.edit_join import EditIndex
from listweave.operators.frames import union_all
from listweave.operators.ranking import best_with_ties
from listweave.operators.skew import join_summary, tiled_join
from listweave.workspace import materialize, materialize_if_any

Record = dict[str, Any]

_POOL_KEY_EXPR = "unhex(md5(to_json(struct(group)))) AS pool"
_QUERY_KEY = ["pool", "asked"]
# Vectorized comparison is much faster than row by row, so its tiles are wider by this factor.
_TILE_FACTOR = 5


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


class EditDistances:
    """Computes edit distances to a fixed set of texts; ``missing`` where either side is null.

    The fixed texts are packed into one bit vector, with a bit per character and a zero bit after
    each text, so that every step of Myers' algorithm (JACM 1999) processes them all at once.
    """

    def __init__(self, texts: Sequence[str | None], missing: int) -> None:
        self._missing = missing
        self._is_null = np.array([text is None for text in texts])
        self._codes = np.array(
            [code for text in texts for code in (*map(ord, text or ""), -1)]
        )
        is_start = np.roll(self._codes < 0, 1)
        self._starts = np.flatnonzero(is_start)
        self._first = _to_bitmask(is_start)
        self._used = _to_bitmask(self._codes >= 0)
        self._places = cache(
            lambda character: _to_bitmask(self._codes == ord(character))
        )

    def _count_per_text(self, bits: int) -> np.ndarray:
        packed = np.frombuffer(
            bits.to_bytes(len(self._codes) // 8 + 1, "little"), np.uint8
        )
        flags = np.unpackbits(packed, bitorder="little")
        return np.add.reduceat(flags, self._starts, dtype=np.int32)

    def to(self, text: str | None) -> np.ndarray:
        """Return the edit distance from each fixed text to ``text``."""
        if text is None:
            return np.full(len(self._starts), self._missing)
        mask = self._used
        vert_pos = self._used
        vert_neg = 0
        for match_bits in map(self._places, text):
            diag_zero = (
                (((match_bits & vert_pos) + vert_pos) ^ vert_pos)
                | match_bits
                | vert_neg
            ) & mask
            horiz_pos = (
                ((vert_neg | (mask ^ (diag_zero | vert_pos))) << 1) | self._first
            ) & mask
            horiz_neg = ((vert_pos & diag_zero) << 1) & mask
            vert_pos = horiz_neg | (mask ^ (diag_zero | horiz_pos))
            vert_neg = horiz_pos & diag_zero
        distances = (
            len(text) + self._count_per_text(vert_pos) - self._count_per_text(vert_neg)
        )
        return np.where(self._is_null, self._missing, distances)


@ships_with_tasks
def _nearest_indices(
    askers: list[Record], choices: list[Record], missing: int, count: int
) -> list:
    """Return [query, candidate] indices for the best row of each query's ``count`` nearest ids."""
    columns = zip(*(candidate["texts"] for candidate in choices), strict=True)
    scorers = [EditDistances(texts, missing) for texts in columns]
    index_pairs = []
    for query_index, query in enumerate(askers):
        distances = [
            scorer.to(text)
            for scorer, text in zip(scorers, query["texts"], strict=True)
        ]
        index_by_id: dict[int, int] = {}
        for candidate_index in np.lexsort(distances[::-1]):
            index_by_id.setdefault(choices[candidate_index]["id"], candidate_index)
            if len(index_by_id) == count:
                break
        index_pairs += [
            [query_index, candidate_index] for candidate_index in index_by_id.values()
        ]
    return index_pairs


def _weight_per_distance(left: list[Record], right: list[Record]) -> list:
    """Return [distance, weight] rows, summing the weight products of the pairs at each distance."""
    scorer = EditDistances([row["text"] for row in right], missing=0)
    weights = np.array([row["weight"] for row in right])
    totals = np.zeros(1 + max(len(row["text"]) for row in left + right), np.int64)
    for row in left:
        np.add.at(totals, scorer.to(row["text"]), row["weight"] * weights)
    return [[distance, totals[distance]] for distance in np.flatnonzero(totals)]


def _chunk_values(rows: DataFrame, column: str) -> DataFrame:
    """Split each pool's values into sorted arrays of bounded size."""
    chunk_size = _TILE_FACTOR * TILE_ROWS.of(rows)
    chunk_id = F.expr(f"pmod(hash({column}), ceil(count / {chunk_size})) AS band")
    with_counts = join_summary(rows, rows.groupBy("pool").count(), "pool")
    chunks = with_counts.groupBy("pool", chunk_id).agg(
        F.sort_array(F.collect_list(column)).alias(column)
    )
    return materialize(chunks.drop("band"), "bands")


def _compare_in_tiles(
    askers: DataFrame, choices: DataFrame, compare: Callable[..., list]
) -> DataFrame:
    """Compare each query chunk with every candidate chunk in its pool; results go in ``found``."""

    @F.arrow_udf("array<array<bigint>>")
    def compare_chunks(query_chunks: pa.Array, candidate_chunks: pa.Array) -> pa.Array:
        tiles = zip(query_chunks, candidate_chunks, strict=True)
        results = [compare(left.as_py(), right.as_py()) for left, right in tiles]
        return pa.array(results, pa.list_(pa.list_(pa.int64())))

    sides = run_in_parallel(
        askers.sparkSession,
        lambda: _chunk_values(askers, "asker"),
        lambda: _chunk_values(choices.join(askers, "pool", "semi"), "choice"),
    )
    tiles = tiled_join(*sides, ["pool"]).repartition(get_partition_count(askers))
    return tiles.withColumn("found", compare_chunks("asker", "choice"))


def _compare_with_pool(
    askers: DataFrame, choices: DataFrame, missing: int, count: int
) -> DataFrame:
    """Pair each query with the ``count`` nearest ids from every chunk of its pool."""
    tiles = _compare_in_tiles(
        askers, choices, partial(_nearest_indices, missing=missing, count=count)
    )
    pair_sql = "struct(asker[int(at[0])] AS asker, choice[int(at[1])] AS choice)"
    return tiles.selectExpr(f"inline_outer(transform(found, at -> {pair_sql}))")


def _find_similar_texts(
    query_texts: DataFrame, candidate_texts: DataFrame, missing: int, near_edits: int
) -> DataFrame:
    """Return a superset of the nearest texts for each query text that equi-joins can resolve."""
    null_texts = candidate_texts.where("offered IS NULL")
    exact_matches = query_texts.join(
        candidate_texts.withColumn("asked", F.col("offered")), _QUERY_KEY
    )
    unmatched = materialize_if_any(
        query_texts.join(exact_matches, _QUERY_KEY, "anti"), "unequal"
    )
    matches = (
        [exact_matches]
        if missing > 0
        else [exact_matches, exact_matches.select(_QUERY_KEY).join(null_texts, "pool")]
    )
    if unmatched is not None:
        fuzzy_matches = EditIndex(
            candidate_texts, "offered", near_edits, ["pool"]
        ).lookup(unmatched, "asked", "edits")
        fuzzy_matches = materialize(
            best_with_ties(fuzzy_matches, _QUERY_KEY, ["edits"]).drop("edits"), "near"
        )
        # If the null distance is within the threshold, a null is nearer than any text that the
        # index did not return.
        resolved = (
            unmatched
            if missing <= near_edits
            else fuzzy_matches.select(_QUERY_KEY).distinct()
        )
        matches += [fuzzy_matches, resolved.join(null_texts, "pool")]
    return materialize(union_all(matches), "close-texts")


def _narrow_candidates(
    askers: DataFrame,
    choices: DataFrame,
    field_index: int,
    missing: int,
    near_edits: int,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Narrow pools by one more field; return their queries, candidates and unresolved queries."""
    askers = askers.withColumn("asked", F.col("asker.texts")[field_index])
    choices = choices.withColumn("offered", F.col("choice.texts")[field_index])
    non_null_queries = askers.where("asked IS NOT NULL")
    distinct_texts = run_in_parallel(
        askers.sparkSession,
        lambda: materialize(non_null_queries.select(_QUERY_KEY).distinct(), "asked"),
        lambda: materialize(choices.select("pool", "offered").distinct(), "offered"),
    )
    similar_texts = _find_similar_texts(*distinct_texts, missing, near_edits)
    # A query with a null in this field is equidistant from all candidates, so it keeps its pool.
    subpool_key_sql = f"unhex(md5(to_json(struct(pool, {field_index}, offered))))"
    reassigned_queries = non_null_queries.join(similar_texts, _QUERY_KEY).selectExpr(
        f"{subpool_key_sql} AS pool", "asker"
    )
    narrowed_queries, unresolved_queries = run_in_parallel(
        askers.sparkSession,
        lambda: materialize(
            reassigned_queries.union(askers.where("asked IS NULL").drop("asked")),
            "askers",
        ),
        lambda: materialize_if_any(
            non_null_queries.join(similar_texts, _QUERY_KEY, "anti"), "far-askers"
        ),
    )
    pooled_candidates = choices.selectExpr(
        f"explode(array(pool, {subpool_key_sql})) AS pool", "choice"
    )
    return (
        narrowed_queries,
        pooled_candidates.join(narrowed_queries, "pool", "semi"),
        unresolved_queries,
    )


def find_nearest_candidates(
    askers: DataFrame,
    choices: DataFrame,
    missing: int,
    near_edits: Sequence[int],
    count: int = 1,
) -> DataFrame:
    """Shortlist candidates per query, including the nearest; break ties by lowest id and texts.

    The result has the query's ``group`` and ``texts``, and a ``choice`` of ``id`` and ``texts``.

    Args:
        askers: The queries, as distinct rows of ``group`` and a ``texts`` array.
        choices: The candidates, with ``group``, ``id`` and a ``texts`` array of the same length.
        missing: The distance between two texts if either is null.
        near_edits: The maximum edit distance of the index lookup for each text field.
        count: The number of distinct ids to find. Above one, a single close candidate does not
            resolve a query, so each query is compared with its whole group.
    """
    askers = askers.selectExpr(_POOL_KEY_EXPR, "struct(group, texts) AS asker")
    choices = choices.selectExpr(_POOL_KEY_EXPR, "struct(id, texts) AS choice")
    results = []
    if count > 1:
        return _compare_with_pool(askers, choices, missing, count).select(
            "asker.*", "choice"
        )
    for field_index, max_edits in enumerate(near_edits):
        askers, narrowed_candidates, unresolved_queries = _narrow_candidates(
            askers, choices, field_index, missing, max_edits
        )
        if unresolved_queries is not None:
            results.append(
                _compare_with_pool(unresolved_queries, choices, missing, count)
            )
        choices = narrowed_candidates
        if askers.isEmpty():
            break
    best_per_pool = choices.groupBy("pool").agg(F.min("choice").alias("choice"))
    return union_all([*results, join_summary(askers, best_per_pool, "pool")]).select(
        "asker.*", "choice"
    )


def distance_histogram(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the pairs of left and right texts within each group by edit distance.

    Both inputs have a ``group``, a non-null ``text`` and its ``weight``; ``left`` also has a
    ``label``, which must be determined by its group. The result has ``label``, ``distance`` and
    partial ``weight`` totals for the caller to sum. Individual pairs are never expanded into rows.
    """
    tiles = _compare_in_tiles(
        left.selectExpr(_POOL_KEY_EXPR, "struct(text, weight, label) AS asker"),
        right.selectExpr(_POOL_KEY_EXPR, "struct(text, weight) AS choice"),
        _weight_per_distance,
    )
    counts = tiles.selectExpr(
        "asker[0].label AS label", "explode_outer(found) AS found"
    )
    return counts.selectExpr("label", "int(found[0]) AS distance", "found[1] AS weight")
