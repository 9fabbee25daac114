"""Candidate generation for large edit-distance joins, one bounded group of keys at a time.

As the input grows, more segment keys become hot. Generating deletion keys for those rows in Spark
would make the shuffle grow faster than the input. Instead, each text is shuffled once per segment
key, and its deletion keys exist only as numeric hashes inside the receiving task.

Rows are shuffled as compressed Arrow payloads, sorted by key. Adjacent rows then share a key and a
text segment, so they take far less space than they would as individual rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listweave.execution import ships_with_tasks, get_partition_count
from listweave.limits import BULK_BYTES_THRESHOLD
from listweave.workspace import materialize

SKETCH_BITS_PER_EDIT = 4

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]

_BYTES_PER_FIELD = 16
# Key sizes are estimated from a sample sized to include this many bytes of a key at the size limit.
_SAMPLED_BYTES_AT_LIMIT = 16 * 1024
_GROUPS_PER_TASK = 12
_PACKED_BYTES_AT_ONCE = 16 * 1024 * 1024
_NUMBERS_AT_ONCE = 1 << 17
_FEW_PAIRS = 1000
# A deletion key costs about as much as comparing this many pairs of sketches.
_PAIRS_PER_DELETION = 10
_MAX_WINDOW_WIDTH = 12
_MAX_DELETION_VARIANTS = 250
_WINDOW_SAMPLE_SIZE = 64


def row_size_bound_sql(rows: DataFrame, column: str) -> str:
    """Return SQL for an upper bound on row size, assuming all but one text column are narrow."""
    return f"(octet_length({column}) + {_BYTES_PER_FIELD * len(rows.columns)})"


class _EncodedTexts:
    """Rows sorted by ``_key``, with each text character encoded as its last UTF-8 byte."""

    def __init__(self, rows: pa.Table, column: str) -> None:
        rows = rows.take(np.argsort(rows["_key"].to_numpy())).combine_chunks()
        self.keys = rows["_key"].to_numpy()
        self.rows = rows.drop_columns("_key")
        _, offsets, data = rows[column].chunk(0).cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(rows) + 1)
        data = np.frombuffer(data or b"", np.uint8, offsets[-1])
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        bounds = np.searchsorted(char_offsets, offsets)
        self._codes = np.append(data[char_offsets[1:] - 1], np.uint8(0))
        self._starts = bounds[:-1]
        self.lengths = np.diff(bounds)

        next_codes = np.roll(self._codes, -1)
        next_codes[bounds - 1] = 0
        bigrams = self._codes.astype(np.uint32) << 8 | next_codes
        self.sketches = self._fold(
            np.bitwise_xor, bigrams * np.uint32(0x9E3779B1) >> 26
        )
        self.alphabets = self._fold(np.bitwise_or, self._codes & 63)

    def _fold(self, reducer: np.ufunc, places: np.ndarray) -> np.ndarray:
        """Reduce the per-character bit positions in ``places`` to one 64-bit mask per text."""
        bits = np.uint64(1) << places
        bits[-1] = 0
        return reducer.reduceat(bits, self._starts) * (self.lengths > 0)

    def windows(self, rows: np.ndarray, start: int, width: int) -> np.ndarray:
        """Return ``width`` character codes from ``start`` for each of ``rows``, zero-padded."""
        positions = np.arange(start, start + width)
        in_bounds = positions < self.lengths[rows, None]
        return self._codes[
            np.where(in_bounds, self._starts[rows, None] + positions, -1)
        ]


def _split_into_batches(rows: np.ndarray, values_per_row: int) -> list[np.ndarray]:
    batch_size = max(1, _NUMBERS_AT_ONCE // values_per_row)
    return [
        rows[offset : offset + batch_size] for offset in range(0, len(rows), batch_size)
    ]


def _expand_ranges(
    rows: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> PairBatches:
    """Pair each row with every index in its range ``[start, start + count)``, in bounded batches."""
    batch_ids = np.cumsum(counts) // _NUMBERS_AT_ONCE
    for low, high in pairwise([0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(rows)]):
        batch_counts = counts[low:high]
        offsets = np.repeat(
            starts[low:high] - np.cumsum(batch_counts) + batch_counts, batch_counts
        )
        yield np.repeat(rows[low:high], batch_counts), offsets + np.arange(len(offsets))


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Sort in place and deduplicate, which takes less time and memory than ``np.unique``."""
    numbers.sort()
    return numbers[np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)]]


def _deletion_weights(max_edits: int) -> np.ndarray:
    """Build a weight matrix that maps a window to one hash per deletion variant."""
    widths = range(max_edits + 1, _MAX_WINDOW_WIDTH + 1)
    feasible_widths = (
        width
        for width in widths
        if math.comb(width, max_edits) <= _MAX_DELETION_VARIANTS
    )
    width = max(feasible_widths, default=max_edits + 1)
    retained_positions = np.array(list(combinations(range(width), width - max_edits))).T
    # Sums of these integers stay below 2 ** 53, so they are exact as floats.
    coefficients = np.random.default_rng(0).integers(
        1 << 36, size=(len(retained_positions), 1)
    )
    weights = np.zeros((width, retained_positions.shape[1]))
    np.put_along_axis(weights, retained_positions, coefficients, axis=0)
    return weights


class _JoinGroup:
    """The probe-side and index-side texts for a group of join keys."""

    def __init__(
        self, probe_side: _EncodedTexts, index_side: _EncodedTexts, max_edits: int
    ) -> None:
        self._asked = probe_side
        self._indexed = index_side
        self._max_edits = max_edits
        self._weights = _deletion_weights(max_edits)

    def candidates(self) -> PairBatches:
        """Yield row indices for a superset of the same-key pairs within the edit limit."""
        probe_side = self._asked
        index_side = self._indexed
        max_edits = self._max_edits
        for probe_rows, index_rows in self.meetings():
            # Each character unique to one text costs an edit, on top of insertions to lengthen it.
            length_diff = (
                index_side.lengths[index_rows] - probe_side.lengths[probe_rows]
            )
            probe_chars = probe_side.alphabets[probe_rows]
            index_chars = index_side.alphabets[index_rows]
            is_candidate = (
                np.bitwise_count(probe_chars & ~index_chars)
                + np.maximum(length_diff, 0)
                <= max_edits
            )
            is_candidate &= (
                np.bitwise_count(index_chars & ~probe_chars)
                + np.maximum(-length_diff, 0)
                <= max_edits
            )
            pair_ids = _distinct(
                probe_rows[is_candidate] * len(index_side.keys)
                + index_rows[is_candidate]
            )
            yield np.divmod(pair_ids, len(index_side.keys))

    def meetings(self) -> PairBatches:
        """Yield pairs with similar sketches, choosing a strategy from each key's row counts."""
        keys, probe_starts, probe_counts = np.unique(
            self._asked.keys, return_index=True, return_counts=True
        )
        index_starts = np.searchsorted(self._indexed.keys, keys)
        index_counts = np.searchsorted(self._indexed.keys, keys, "right") - index_starts
        is_small = probe_counts * index_counts <= _FEW_PAIRS
        ranges = np.repeat(index_starts, probe_counts), np.repeat(
            index_counts * is_small, probe_counts
        )
        yield from self._similar(
            _expand_ranges(np.arange(len(self._asked.keys)), *ranges)
        )
        for probe_start, probe_count, index_start, index_count in np.column_stack(
            [probe_starts, probe_counts, index_starts, index_counts]
        )[~is_small]:
            probe_rows = np.arange(probe_start, probe_start + probe_count)
            index_rows = np.arange(index_start, index_start + index_count)
            if probe_count * index_count > _PAIRS_PER_DELETION * self._weights.shape[
                1
            ] * (probe_count + index_count):
                yield from self._similar(self._by_deletions(probe_rows, index_rows))
                continue
            for batch in _split_into_batches(probe_rows, index_count):
                matches = np.flatnonzero(
                    self._have_similar_sketches(batch[:, None], index_rows)
                )
                yield batch[matches // index_count], index_rows[matches % index_count]

    def _have_similar_sketches(
        self, probe_rows: np.ndarray, index_rows: np.ndarray
    ) -> np.ndarray:
        hamming_distance = np.bitwise_count(
            self._asked.sketches[probe_rows] ^ self._indexed.sketches[index_rows]
        )
        return hamming_distance <= SKETCH_BITS_PER_EDIT * self._max_edits

    def _similar(self, pairs: PairBatches) -> PairBatches:
        for probe_rows, index_rows in pairs:
            is_similar = self._have_similar_sketches(probe_rows, index_rows)
            yield probe_rows[is_similar], index_rows[is_similar]

    def _by_deletions(
        self, probe_rows: np.ndarray, index_rows: np.ndarray
    ) -> PairBatches:
        """Yield pairs whose most selective windows share a deletion variant, with duplicates."""
        (width, num_variants), start = self._weights.shape, self._most_varied_start(
            index_rows
        )
        row_bits = int(max(probe_rows[-1], index_rows[-1])).bit_length()
        row_mask = (1 << row_bits) - 1

        def encode_deletion_keys(
            side: _EncodedTexts, rows: np.ndarray
        ) -> Iterator[np.ndarray]:
            for batch in _split_into_batches(rows, num_variants):
                hashes = (side.windows(batch, start, width) @ self._weights).astype(
                    np.int64
                )
                yield _distinct((hashes << row_bits | batch[:, None]).ravel())

        index = np.concatenate(list(encode_deletion_keys(self._indexed, index_rows)))
        index.sort()
        for probe_keys in encode_deletion_keys(self._asked, probe_rows):
            starts = np.searchsorted(index, probe_keys & ~row_mask)
            matches = np.flatnonzero(
                index.take(starts, mode="clip") >> row_bits == probe_keys >> row_bits
            )
            counts = (
                np.searchsorted(index, probe_keys[matches] | row_mask, "right")
                - starts[matches]
            )
            for rows, positions in _expand_ranges(
                probe_keys[matches] & row_mask, starts[matches], counts
            ):
                yield rows, index[positions] & row_mask

    def _most_varied_start(self, index_rows: np.ndarray) -> int:
        """Return the window offset where sampled texts of equal length differ most.

        The choice affects only performance; any offset gives the same join result.
        """
        width = len(self._weights)
        lengths = self._indexed.lengths
        sample = np.random.default_rng(0).choice(index_rows, _WINDOW_SAMPLE_SIZE)
        sample = sample[np.argsort(lengths[sample])]
        characters = self._indexed.windows(sample, 0, max(width, lengths[sample[-1]]))
        match_counts = 1 + (characters[1:] == characters[:-1]).sum(axis=0)
        return int(np.convolve(np.log(match_counts), np.ones(width), "valid").argmin())


@ships_with_tasks
def _generate_candidate_batches(
    rows: pa.Table, carried: list[list[str]], columns: tuple[str, str], max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield one group's candidate pairs in bounded batches, with the columns of both sides."""
    if any(rows[column].null_count == len(rows) for column in columns):
        return
    probe_side, index_side = (
        _EncodedTexts(rows.select(names).filter(rows[column].is_valid()), column)
        for names, column in zip(carried, columns, strict=True)
    )

    def to_record_batches(pairs: list) -> Iterator[pa.RecordBatch]:
        row_bytes = int(probe_side.lengths.max()) + _BYTES_PER_FIELD
        for batch in _split_into_batches(np.hstack(pairs).T, row_bytes // 8):
            left = probe_side.rows.take(batch[:, 0])
            right = index_side.rows.take(batch[:, 1])
            names = left.column_names + right.column_names
            yield from pa.table(left.columns + right.columns, names).to_batches()

    buffer, pair_count = [], 0
    for pairs in _JoinGroup(probe_side, index_side, max_edits).candidates():
        if pair_count > _NUMBERS_AT_ONCE:
            yield from to_record_batches(buffer)
            buffer, pair_count = [], 0
        buffer.append(pairs)
        pair_count += len(pairs[0])
    yield from to_record_batches(buffer)


def _group_consecutive_rows(rows: pa.Table, column: str) -> Iterator[pa.Table]:
    """Split a table into runs of consecutive rows with the same value in a numeric column."""
    boundaries = np.flatnonzero(np.diff(rows[column].to_numpy())) + 1
    return (rows[low:high] for low, high in pairwise([0, *boundaries, len(rows)]))


def _serialize_by_task(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks()
    order = np.lexsort([rows[name].to_numpy() for name in ("_key", "_group", "_task")])
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    task_ids, payloads = [], []
    for task_rows in _group_consecutive_rows(rows.take(order), "_task"):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, task_rows.schema, options=options) as writer:
            writer.write_table(task_rows)
        task_ids.append(task_rows["_task"][0].as_py())
        payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch({"_task": pa.array(task_ids, pa.int32()), "_pack": payloads})


@ships_with_tasks
def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows in bounded chunks, each producing one ``_pack`` payload per ``_task``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes > _PACKED_BYTES_AT_ONCE:
            yield _serialize_by_task(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _serialize_by_task(buffer)


def _deserialize_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deserialize a task's payloads into one table per ``_group``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    groups = defaultdict(list)
    for batch in batches:
        for payload in batch["_pack"].to_pylist():
            for group_rows in _group_consecutive_rows(
                pa.ipc.open_stream(payload, options=options).read_all(), "_group"
            ):
                groups[group_rows["_group"][0].as_py()].append(group_rows)
    return map(pa.concat_tables, groups.values())


def _count_skewed_key_bands(
    sides: tuple[DataFrame, DataFrame], columns: tuple[str, str]
) -> DataFrame:
    """Return the keys too large for one group, with the number of ``_bands`` each side needs."""
    max_bytes = BULK_BYTES_THRESHOLD.of(sides[0])
    fraction = min(1.0, _SAMPLED_BYTES_AT_LIMIT / max_bytes)
    probe_sample, index_sample = (
        df.sample(fraction, seed=0).selectExpr(
            "_key",
            f"{side} AS side",
            f"{row_size_bound_sql(df, columns[side])} AS bytes",
        )
        for side, df in enumerate(sides)
    )
    band_exprs = (
        f"1 + int(sum(if(side = {side}, bytes, 0)) / {fraction * max_bytes})"
        for side in (0, 1)
    )
    band_counts = (
        probe_sample.union(index_sample)
        .groupBy("_key")
        .agg(F.array(*map(F.expr, band_exprs)).alias("_bands"))
    )
    return materialize(band_counts.where("array_max(_bands) > 1"), "large-keys")


def assign_join_groups(
    sides: tuple[DataFrame, DataFrame], columns: tuple[str, str], total_bytes: int
) -> DataFrame:
    """Union both sides and assign a size-bounded ``_group`` that co-locates rows by ``_key``.

    Skewed keys are salted: each side is split into bands, and each pair of bands gets its own key.
    Each ``_task`` receives at most roughly ``_GROUPS_PER_TASK`` groups.
    """
    skewed_keys = F.broadcast(_count_skewed_key_bands(sides, columns))
    num_tasks = get_partition_count(sides[0])
    num_band_pairs = (
        skewed_keys.selectExpr("sum(bigint(_bands[0]) * _bands[1])").first()[0] or 0
    )
    num_groups = max(
        num_tasks,
        math.ceil(total_bytes / BULK_BYTES_THRESHOLD.of(sides[0])) + 2 * num_band_pairs,
    )

    def assign_side_groups(side: int) -> DataFrame:
        salt_sql = (
            f"coalesce(pmod(hash({columns[side]}), _bands[{side}]), 0) AS _band{side}"
        )
        replicate_sql = f"explode(sequence(0, coalesce(_bands[{1 - side}], 1) - 1)) AS _band{1 - side}"
        return (
            sides[side]
            .join(skewed_keys, "_key", "left")
            .selectExpr("*", salt_sql, replicate_sql)
            .withColumn("_key", F.xxhash64("_key", "_band0", "_band1"))
            .selectExpr(
                *sides[side].columns, f"int(pmod(_key, {num_groups})) AS _group"
            )
        )

    combined = assign_side_groups(0).unionByName(
        assign_side_groups(1), allowMissingColumns=True
    )
    return combined.withColumn(
        "_task", F.col("_group") % max(num_tasks, num_groups // _GROUPS_PER_TASK)
    )


def find_bulk_candidates(
    sides: tuple[DataFrame, DataFrame],
    columns: tuple[str, str],
    max_edits: int,
    total_bytes: int,
) -> DataFrame:
    """Return a superset of the row pairs with the same ``_key`` and texts within ``max_edits``.

    The result may contain duplicates.

    Args:
        sides: The probe side and the index side, whose only common column is ``_key``.
        columns: The text column of each side.
        total_bytes: The estimated combined size of both sides.
    """
    schema = StructType([field for df in sides for field in df.drop("_key").schema])
    side_columns = [df.columns for df in sides]
    arrow_schema = to_arrow_schema(schema)

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in _deserialize_groups(batches):
            for batch in _generate_candidate_batches(
                group, side_columns, columns, max_edits
            ):
                yield batch.cast(arrow_schema)

    min_partitions = total_bytes // (
        _GROUPS_PER_TASK * BULK_BYTES_THRESHOLD.of(sides[0])
    )
    return (
        assign_join_groups(sides, columns, total_bytes)
        .mapInArrow(_serialize_batches, "_task int, _pack binary")
        .repartitionById(max(get_partition_count(sides[0]), min_partitions), "_task")
        .groupBy("_task")
        .applyInArrow(generate_candidates, schema)
    )
