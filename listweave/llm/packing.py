"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit-decreasing treats chunks of equal length as interchangeable, and likewise sequences with
the same contents. It can therefore run on counts, in time and memory that depend only on the
sequence length (Krell et al., 2021; Ding et al., 2024). Each chunk is then assigned a slot by its
rank among chunks of the same length.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listweave.llm.batches import Converter, map_text_batches
from listweave.llm.byte_pairs import BytePairEncoder, BytePairVocabulary
from listweave.llm.frames import (
    broadcast_if_small,
    create_literal_table,
    join_lookup_table,
    get_unused_column_name,
)
from listweave.workspace import materialize

_PIECES_DDL = "array<struct<piece int, start bigint, length bigint, ids binary>>"


class SlotRange(NamedTuple):
    """Slots for ``pieces`` equal-length chunks in consecutive sequences, starting at ``offset``."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    offset: int


def tokenize_and_chunk(
    documents: DataFrame,
    vocabulary: BytePairVocabulary,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per chunk.

    The output has only ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, which holds
    little-endian unsigned 32-bit integers. ``end_id`` is appended to every document, so null or
    empty text yields a one-token chunk. Only documents longer than ``capacity`` are split; the
    first chunk may be shorter and the rest are full. Duplicate rows each produce their own chunks.
    """

    def create_converter() -> Converter:
        encoder = BytePairEncoder(vocabulary)

        def chunk_text(content: str) -> list[tuple[int, int, int, bytes]]:
            ids = np.append(encoder.encode(content), end_id).astype("<u4")
            ends = range(len(ids), 0, -capacity)[::-1]
            bounds = enumerate((max(end - capacity, 0), end) for end in ends)
            return [
                (index, start, end - start, ids[start:end].tobytes())
                for index, (start, end) in bounds
            ]

        return lambda texts: list(map(chunk_text, texts))

    chunks = map_text_batches(create_converter, text, _PIECES_DDL)
    return documents.select(F.col(doc_id).alias("doc_id"), F.inline_outer(chunks))


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[SlotRange]:
    """Build a packing plan that assigns chunks, longest first, to the fullest sequence that fits.

    Sequences with the same contents are stored as one range of ids. Each length splits at most two
    ranges, and each assignment at least halves a range's free space, so the plan has
    O(capacity log capacity) rows.
    """
    if invalid_lengths := [
        length for length in histogram if not 0 < length <= capacity
    ]:
        raise ValueError(
            f"pieces must have 1 to {capacity} tokens, not {invalid_lengths[0]}"
        )
    ranges_by_free_space: list[list[range]] = [[] for _ in range(capacity + 1)]
    ranges_by_free_space[capacity].append(range(sum(histogram.values())))
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        num_assigned, free_space = 0, length
        while num_assigned < count:
            while not ranges_by_free_space[free_space]:
                free_space += 1
            sequences = ranges_by_free_space[free_space].pop()
            per_sequence = min(free_space // length, count - num_assigned)
            used = sequences[: (count - num_assigned) // per_sequence]
            if unused := sequences[len(used) :]:
                ranges_by_free_space[free_space].append(unused)
            ranges_by_free_space[free_space - per_sequence * length].append(used)
            plan.append(
                SlotRange(
                    length,
                    num_assigned,
                    per_sequence * len(used),
                    per_sequence,
                    used.start,
                    capacity - free_space,
                )
            )
            num_assigned += plan[-1].pieces
    return plan


def pack_chunks(chunks: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add each chunk's zero-based ``sequence_id`` and its ``offset`` in the sequence, without gaps.

    Chunks of equal length are interchangeable and are assigned slots in input order. Empty chunks
    and null lengths get nulls; a chunk longer than ``capacity`` raises ``ValueError``.

    Chunks are never shuffled by length. Each partition numbers its own chunks, and the global rank
    within a length is that local number plus the count in the preceding partitions.
    """
    partition_col, row_id_col, rank_col = (
        get_unused_column_name(chunks, prefix) for prefix in ("shard", "serial", "rank")
    )
    id_columns = {
        partition_col: F.spark_partition_id(),
        row_id_col: F.monotonically_increasing_id(),
    }
    numbered = materialize(
        chunks.sortWithinPartitions(length).withColumns(id_columns), "pieces"
    )
    run_key = F.struct(
        F.col(length).cast("bigint").alias("length"),
        F.col(partition_col).alias("shard"),
    )
    cumulative_count = F.sum("pieces").over(
        Window.partitionBy("run.length").orderBy("run.shard")
    )
    runs = materialize(
        numbered.where(F.col(length) > 0)
        .groupBy(run_key.alias("run"))
        .agg(F.count("*").alias("pieces"), F.min(row_id_col).alias("first"))
        .withColumn("shift", cumulative_count - F.col("pieces") - F.col("first")),
        "length-runs",
    )
    histogram = (
        runs.groupBy(F.least("run.length", F.lit(capacity + 1))).sum("pieces").collect()
    )
    plan = plan_best_fit(dict(histogram), capacity)

    slots_col = get_unused_column_name(chunks, "slots")
    ddl = ", ".join(f"{field} bigint" for field in SlotRange._fields)
    plan_df = create_literal_table(chunks.sparkSession, plan, ddl).select(
        F.struct("*").alias(slots_col)
    )
    rank_offsets = broadcast_if_small(
        runs.select("run", F.col("shift").alias(rank_col))
    )
    ranked = join_lookup_table(numbered, run_key, rank_offsets)
    ranked = ranked.withColumn(rank_col, F.col(rank_col) + F.col(row_id_col))
    slots = F.col(slots_col)
    slot_index = F.col(rank_col) - slots.first_rank
    join_condition = (F.col(length) == slots.length) & slot_index.between(
        0, slots.pieces - 1
    )
    position_columns = {
        "sequence_id": slots.first_sequence
        + F.call_function("div", slot_index, slots.per_sequence),
        "offset": slots.offset + slot_index % slots.per_sequence * slots.length,
    }
    packed = ranked.join(F.broadcast(plan_df), join_condition, "left").withColumns(
        position_columns
    )
    return packed.drop(partition_col, row_id_col, rank_col, slots_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and chunk start ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = (
        packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    concat_ids_expr = (
        "aggregate(parts.ids, X'', (head, tail) -> concat(head, tail)) AS ids"
    )
    return sequences.selectExpr(
        "sequence_id", concat_ids_expr, "parts.offset AS offsets"
    )
