"""Exact edit-distance join that avoids comparing all pairs.

If a string is split into k + 1 segments, k edits leave at least one segment intact and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", PVLDB 2011). Each indexed string gets one
join key per segment, and each probe gets keys for the few substrings that could match a segment.
Only strings that share a key are compared: first by a 64-bit sketch, then by edit distance.

Common segments such as " trading ltd" create hot keys, whose candidate pairs would grow
quadratically with the data. A hot key is therefore split on the window of about a dozen characters
in which its strings vary most. If two strings are within k edits, their windows at any given
position can be made equal by deleting k characters from each, so these deletion variants replace
the hot key (Bocek, Hunt and Stiller, 2007). No pair is lost, and the number of keys is independent
of string length.

In a large index most strings have a hot segment, and key splitting would greatly inflate the row
count. Large indexes skip it and let ``bulk_edits`` generate the deletion variants inside its tasks.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listweave.execution import run_in_parallel, repartition_scan, get_partition_count
from listweave.limits import MAX_BROADCAST_BYTES, MAX_BUCKET_TEXTS, BULK_TEXTS_THRESHOLD
from listweave.operators.bulk_edits import (
    SKETCH_BITS_PER_EDIT,
    find_bulk_candidates,
    row_size_bound_sql,
)
from listweave.operators.frames import union_all
from listweave.workspace import materialize

INDEX_ENTRY_DDL = "_sketch bigint, _key bigint, _by_window boolean, _also_under bigint"
KEY_SPLIT_DDL = "_key bigint, _start int"

_KEY_SPLIT_LEVELS = 2
# Windows are aligned to cells of this many characters, and entropy is measured per cell.
_CELL_SIZE = 3
_MAX_DELETIONS = 100
# Key sizes are estimated from a sample in which a key at the size limit appears this many times.
_SAMPLE_HITS_AT_LIMIT = 100


def _sketch(text: str) -> str:
    """Return SQL for a 64-bit sketch that flips one bit per character bigram.

    An edit replaces at most two bigrams with two others. Bigrams shared by two strings cancel out
    when their sketches are XORed, regardless of how many there are.
    """
    flip_bit = f"(bits, at) -> bits ^ shiftleft(1L, hash(substr({text}, at, 2)))"
    # Keep it non-nullable, or the optimizer would evaluate it again for an inferred null filter.
    return f"coalesce(aggregate(sequence(1, length({text})), 0L, {flip_bit}), 0L)"


def _estimate_row_bytes(
    texts: DataFrame, column: str, keys_per_text: int = 1
) -> DataFrame:
    return texts.selectExpr(
        f"{row_size_bound_sql(texts, column)} * {keys_per_text}L AS bytes"
    )


def needs_bulk_join(texts: DataFrame) -> bool:
    """Return whether an index of ``texts`` is too large for key splitting and a row-level join."""
    return texts.count() > BULK_TEXTS_THRESHOLD.of(texts)


@dataclass(frozen=True)
class IndexEntries:
    """One side of the join.

    Attributes:
        rows: One row per string and join key, with the columns of ``INDEX_ENTRY_DDL``. Probe rows
            also have ``_segment``, the number of the segment they look up.
        column: The text column.
        sizes: Size estimates whose ``bytes`` sum to an upper bound on the size of ``rows``.
    """

    rows: DataFrame
    column: str
    sizes: DataFrame

    @classmethod
    def from_table(cls, rows: DataFrame, column: str) -> Self:
        """Wrap previously materialized entries."""
        return cls(rows, column, _estimate_row_bytes(rows, column))

    @cached_property
    def max_bytes(self) -> int:
        """Measured upper bound on the size; the planner would count each string only once."""
        return self.sizes.agg(F.sum("bytes")).first()[0] or 0


@dataclass(frozen=True)
class EditKeys:
    """Generates the join keys for both sides of an edit-distance join.

    Attributes:
        max_edits: The maximum edit distance of the join.
        block: Blocking columns included in every key.
        detours: ``KEY_SPLIT_DDL`` tables of the keys to split: one of hot segment keys, and one of
            window keys that are still hot. They affect only performance, never the result.
    """

    max_edits: int
    block: tuple[str, ...] = ()
    detours: tuple[DataFrame, ...] = ()

    def fitted_to(self, texts: DataFrame, column: str) -> Self:
        """Return a copy that splits the hot keys found in a sample of ``texts``."""
        fraction = min(1.0, _SAMPLE_HITS_AT_LIMIT / MAX_BUCKET_TEXTS.of(texts))
        is_hot = f"count > {fraction * MAX_BUCKET_TEXTS.of(texts)}"
        sampled = self._under_segments(texts.sample(fraction, seed=0), column, slack=0)
        splits = []
        for level in range(_KEY_SPLIT_LEVELS):
            hot_keys = sampled.groupBy("_key").count().where(is_hot)
            if hot_keys.isEmpty():
                break
            windows = self._most_varied_windows(
                sampled.join(hot_keys, "_key", "semi"), column
            )
            splits.append(materialize(windows, "detours"))
            hot_rows = sampled.join(splits[-1], "_key").drop("_key").distinct()
            sampled = self._under_deletions(hot_rows, column, level)
        return replace(self, detours=tuple(splits))

    def index_entries(self, texts: DataFrame, column: str) -> IndexEntries:
        """Build the index-side entries that probes join against."""
        entries = self._entries(texts, column, slack=0)
        return replace(entries, rows=entries.rows.drop("_segment"))

    def probe_entries(self, texts: DataFrame, column: str) -> IndexEntries:
        """Build the probe-side entries, covering every key that a match could be indexed under."""
        return self._entries(texts, column, slack=self.max_edits)

    def _entries(self, texts: DataFrame, column: str, slack: int) -> IndexEntries:
        sketched = repartition_scan(texts).selectExpr(
            "*", f"{_sketch(column)} AS _sketch"
        )
        keyed = self._under_segments(sketched, column, slack)
        unsplit = []
        sizes = [
            _estimate_row_bytes(
                texts, column, len(self._placements(slack)) * (3 if slack else 1)
            )
        ]
        text_key = [*self.block, column]
        for level, splits in enumerate(self.detours):
            unsplit.append(keyed.join(splits, "_key", "anti"))
            hot_rows = (
                keyed.join(splits, "_key")
                .drop("_key")
                .repartition(*text_key)
                .distinct()
            )
            if level == 0:
                # Strings that share several hot segments only need to be joined on one of them.
                min_key = F.min("_segment_key").over(Window.partitionBy(*text_key))
                hot_rows = hot_rows.withColumn("_also_under", min_key)
                hot_rows = hot_rows.withColumn(
                    "_also_under", F.nullif("_also_under", "_segment_key")
                )
            hot_rows = materialize(hot_rows, "moved-texts")
            keyed = self._under_deletions(repartition_scan(hot_rows), column, level)
            sizes.append(
                _estimate_row_bytes(
                    hot_rows, column, math.comb(self._window, self.max_edits)
                )
            )
        return IndexEntries(
            union_all([*unsplit, keyed]).drop("_segment_key"), column, union_all(sizes)
        )

    @property
    def _window(self) -> int:
        edits = self.max_edits
        widths = range(
            _CELL_SIZE * (edits // _CELL_SIZE + 1),
            _CELL_SIZE * (edits // _CELL_SIZE + 6),
            _CELL_SIZE,
        )
        return max(
            (w for w in widths if math.comb(w, edits) <= _MAX_DELETIONS),
            default=widths[0],
        )

    def _placements(self, slack: int) -> list[tuple[int, int]]:
        """Return all possible (segment, shift) pairs, with shifts limited to ``slack``.

        Some segment i is intact with at most i edits before it and k - i after it. Measured from
        the nearer end of the string, its shift is at most min(i, k - i).
        """
        max_shifts = (
            min(i, self.max_edits - i, slack) for i in range(self.max_edits + 1)
        )
        return [
            (i, shift)
            for i, limit in enumerate(max_shifts)
            for shift in range(-limit, limit + 1)
        ]

    def _under_segments(self, texts: DataFrame, column: str, slack: int) -> DataFrame:
        """Explode to one row per segment placement, with the segment hashed into ``_key``.

        All segments of a string have the same width, and a probe tries every width that a match
        could have. A string too short to split has one empty segment. Edits on a segment's far side
        must account for any length difference that its shift does not explain.
        """
        num_segments = self.max_edits + 1
        min_width, max_width = (
            f"int((_length {sign} {slack}) / {num_segments})" for sign in "-+"
        )
        placements = ", ".join(
            f"struct{placement}" for placement in self._placements(slack)
        )
        remainder = (
            f"if(2 * _segment < {num_segments}, 0, _length - {num_segments} * _width)"
        )
        start = f"_segment * _width + _shift + {remainder}"
        far_edits = f"greatest(_segment, {self.max_edits} - _segment)"
        length_diff = f"_length - {num_segments} * _width - if(2 * _segment < {num_segments}, _shift, -_shift)"
        key_parts = [
            *self.block,
            "_width",
            "_segment",
            f"substr({column}, {start} + 1, _width)",
        ]
        return (
            texts.selectExpr("*", f"length({column}) AS _length")
            .selectExpr("*", f"explode(sequence({min_width}, {max_width})) AS _width")
            .selectExpr("*", f"inline(array({placements})) AS (_segment, _shift)")
            .where(
                f"{start} BETWEEN 0 AND _length - _width AND (_width > 0 OR _segment = 0)"
            )
            .where(
                f"{length_diff} BETWEEN -{far_edits} AND {far_edits} + {self.max_edits}"
            )
            .selectExpr(
                *texts.columns, f"xxhash64({', '.join(key_parts)}) AS _key", "_segment"
            )
            .withColumn("_segment", F.col("_segment").cast("tinyint"))
            .selectExpr("*", "_key AS _segment_key", "false AS _by_window")
            .selectExpr("*", "bigint(NULL) AS _also_under")
        )

    def _under_deletions(
        self, hot_rows: DataFrame, column: str, level: int
    ) -> DataFrame:
        """Explode to one row per distinct k-deletion variant of the window at ``_start``."""
        width = self._window
        deletions = combinations(range(width, 0, -1), self.max_edits)
        positions = ", ".join(
            f"array({', '.join(map(str, deletion))})" for deletion in deletions
        )
        variant = (
            "aggregate(places, _window, (kept, at) -> overlay(kept, '', int(at), 1))"
        )
        key = f"xxhash64(_segment_key, {level}, _start, {variant})"
        window = f"rpad(substr({column}, _start + 1, {width}), {width})"
        keys = (
            f"explode(array_distinct(transform(array({positions}), places -> {key})))"
        )
        return (
            hot_rows.withColumns({"_window": F.expr(window), "_by_window": F.lit(True)})
            .withColumn("_key", F.expr(keys))
            .drop("_start", "_window")
        )

    def _most_varied_windows(self, keyed: DataFrame, column: str) -> DataFrame:
        """Find each key's highest-entropy window, omitting keys that are not worth splitting."""
        cells = f"explode(sequence(0, length({column}), {_CELL_SIZE})) AS _start"
        window = (
            Window.partitionBy("_key")
            .orderBy("_start")
            .rangeBetween(0, self._window - 1)
        )
        return (
            keyed.selectExpr("_key", column, cells)
            .groupBy(
                "_key", "_start", F.expr(f"substr({column}, _start + 1, {_CELL_SIZE})")
            )
            .count()
            .groupBy("_key", "_start")
            .agg(F.expr("2 * ln(sum(count)) - ln(sum(pow(count, 2))) AS entropy"))
            .withColumn("entropy", F.sum("entropy").over(window))
            .where(f"entropy > ln({math.comb(self._window, self.max_edits)})")
            .groupBy("_key")
            .agg(F.expr("max_by(_start, struct(entropy, _start)) AS _start"))
        )


def _join_by_size(
    probe_side: IndexEntries, index_side: IndexEntries, index_first: bool
) -> DataFrame:
    """Join using measured sizes: broadcast the smaller side if it fits, otherwise shuffle."""
    probes = probe_side.rows.withColumnsRenamed(
        {c: f"_probe{c}" for c in ("_sketch", "_also_under")}
    )
    # The blocking columns are hashed into every key, and a single numeric join key is fastest.
    probes = probes.drop(
        "_segment", *(name for name in index_side.rows.columns if name != "_key")
    )
    broadcast_limit = MAX_BROADCAST_BYTES.of(probes)
    if index_side.max_bytes <= broadcast_limit and (
        index_first or index_side.max_bytes <= probe_side.max_bytes
    ):
        return probes.join(F.broadcast(index_side.rows), "_key")
    if probe_side.max_bytes <= broadcast_limit:
        return F.broadcast(probes).join(index_side.rows, "_key")
    partitions_fit = index_side.max_bytes <= broadcast_limit * get_partition_count(
        probes
    )
    return probes.join(
        index_side.rows.hint("shuffle_hash" if partitions_fit else "merge"), "_key"
    )


def _bulk_join(
    probe_side: IndexEntries, index_side: IndexEntries, max_edits: int
) -> DataFrame:
    """Find candidates per key group, prefiltering the index by key if the probe side is small."""
    probes = probe_side.rows.drop(
        *(name for name in index_side.rows.columns if name != "_key")
    )
    texts = index_side.rows.drop("_sketch", "_by_window", "_also_under")
    if probe_side.max_bytes <= min(
        MAX_BROADCAST_BYTES.of(probes), index_side.max_bytes
    ):
        texts = texts.join(F.broadcast(probes.select("_key")), "_key", "semi")
        index_side = IndexEntries.from_table(texts, index_side.column)
    columns = (probe_side.column, index_side.column)
    total_bytes = probe_side.max_bytes + index_side.max_bytes
    return find_bulk_candidates((probes, texts), columns, max_edits, total_bytes)


def _matches_preferred_segment_sql(probe: str, text: str, max_edits: int) -> str:
    """Return SQL testing whether a close pair also joins on a segment preferred to ``_segment``.

    The first segment has the highest priority, followed by the last. Neither ever shifts, so
    strings within the edit limit that agree on one of them always join on it.
    """
    width = f"int(length({text}) / {max_edits + 1})"
    same_prefix, same_suffix = (
        f"{end}({probe}, {width}) = {end}({text}, {width})" for end in ("left", "right")
    )
    return (
        f"_segment > 0 AND ({same_prefix} OR _segment < {max_edits} AND {same_suffix})"
    )


def close_pairs(
    probe_side: IndexEntries,
    index_side: IndexEntries,
    max_edits: int,
    distance_col: str,
    index_first: bool = False,
    in_bulk: bool = False,
) -> DataFrame:
    """Return the distinct row pairs within ``max_edits``, with their distance in ``distance_col``.

    Args:
        index_first: Broadcast the index if it fits, without measuring the probe side.
        in_bulk: Compare key groups inside tasks, which needs no key splitting.
    """
    levenshtein_sql = (
        f"levenshtein({probe_side.column}, {index_side.column}, {max_edits})"
    )
    distance_sql = (
        f"explode(array_remove(array({levenshtein_sql}), -1)) AS {distance_col}"
    )
    if in_bulk:
        is_duplicate = _matches_preferred_segment_sql(
            probe_side.column, index_side.column, max_edits
        )
        candidates = _bulk_join(probe_side, index_side, max_edits).where(
            f"NOT ({is_duplicate})"
        )
        return candidates.drop("_segment").selectExpr("*", distance_sql).distinct()
    # Similar windows share many deletion variants, so deduplicate their pairs before verifying.
    return (
        _join_by_size(probe_side, index_side, index_first)
        .where(
            f"bit_count(_probe_sketch ^ _sketch) <= {SKETCH_BITS_PER_EDIT * max_edits}"
        )
        .where("(_probe_also_under = _also_under) IS NOT TRUE")
        .where(f"_by_window OR {levenshtein_sql} >= 0")
        .drop(
            "_key",
            "_probe_sketch",
            "_sketch",
            "_by_window",
            "_probe_also_under",
            "_also_under",
        )
        .distinct()
        .selectExpr("*", distance_sql)
    )


class EditIndex:
    """An index of strings for edit-distance lookups.

    Args:
        texts: A table with one row per distinct ``block`` and text. Other columns, which should
            be narrow, are passed through to the result.
        column: The text column. Nulls never match.
        max_edits: The maximum edit distance that a lookup returns.
        block: Blocking columns, which must be equal in both rows of a pair.
        stored: Whether to materialize the entries, which is worthwhile for two or more lookups. A
            large index needs no sketches or key splits, so it is recomputed from ``texts`` instead.
    """

    def __init__(
        self,
        texts: DataFrame,
        column: str,
        max_edits: int,
        block: Sequence[str] = (),
        stored: bool = False,
    ) -> None:
        base_keys = EditKeys(max_edits, tuple(block))
        entries = base_keys.index_entries(texts, column)
        self._in_bulk = needs_bulk_join(texts)
        self.keys, _ = run_in_parallel(
            texts.sparkSession,
            lambda: base_keys if self._in_bulk else base_keys.fitted_to(texts, column),
            lambda: entries.max_bytes,
        )
        self.entries = (
            self.keys.index_entries(texts, column) if self.keys.detours else entries
        )
        if stored and not self._in_bulk:
            self.entries = IndexEntries.from_table(
                materialize(self.entries.rows, "entries"), column
            )
        self._texts, self._is_plain = texts, self.entries is entries

    def lookup(
        self, probes: DataFrame, column: str, distance_col: str = "name_distance"
    ) -> DataFrame:
        """Join each row of the table ``probes`` to every indexed row within the edit limit.

        Returns ``distance_col`` and the columns of both sides, which share only blocking columns.
        """
        sides = self._sides(probes, column)
        pairs = close_pairs(
            *sides, self.keys.max_edits, distance_col, self._is_plain, self._in_bulk
        )
        return pairs.select(
            *probes.drop(*self.keys.block).columns, *self._texts.columns, distance_col
        )

    def _sides(
        self, probes: DataFrame, column: str
    ) -> tuple[IndexEntries, IndexEntries]:
        """Return the probe and index sides of the join.

        Probing generates more keys than indexing, so if both sides are shuffled, the smaller one
        becomes the probe side.
        """
        if self._in_bulk and self._is_plain:
            indexed_probes = self.keys.index_entries(probes, column)
            if indexed_probes.max_bytes > self.entries.max_bytes:
                return (
                    self.keys.probe_entries(self._texts, self.entries.column),
                    indexed_probes,
                )
        return self.keys.probe_entries(probes, column), self.entries
