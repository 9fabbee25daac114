"""Near-duplicate document detection based on the Hamming distance between SimHash fingerprints.

If two fingerprints differ in at most k bits and are split into k // 2 + 1 segments, one segment
differs in at most one bit. Each segment is therefore indexed unchanged and with each bit in turn
replaced by a wildcard. An equi-join on these variants finds every close pair, using join keys
nearly twice as long as those of k + 1 exact segments. The full fingerprints are then verified.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listweave.llm.batches import map_each_text, slice_by_cost
from listweave.llm.expressions import bit_mask
from listweave.llm.frames import (
    join_lookup_table,
    get_unused_column_name,
    with_struct_fields,
)
from listweave.llm.hamming import (
    FINGERPRINTS_PER_BAND,
    FINGERPRINT_BITS,
    BUCKET_KEY,
    count_bucket_bands,
    explode_bands,
    explode_buckets,
    assign_band,
    build_segment_masks,
)
from listweave.operators.components import label_connected_components, component_roots
from listweave.operators.frames import prefix_columns
from listweave.workspace import materialize

_HASH_SEED = 42
_PAIR_BATCH_SIZE = 1 << 19
_TILE_KEY = ["segment", "wildcard", "variant", "left_band", "right_band"]


def shingle_fingerprint(text: str, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer; see ``with_shingle_fingerprint``."""
    words = text.encode().lower().split()
    shingles = zip(
        *(words[n:] for n in range(min(shingle_words, len(words)))), strict=False
    )
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(shingle, _HASH_SEED) for shingle in map(b" ".join, shingles)]
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, FINGERPRINT_BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def with_shingle_fingerprint(
    documents: DataFrame, text: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add a bigint SimHash ``fingerprint``: the bits set in more than half of the shingle hashes.

    The text is split on ASCII whitespace, and only A to Z are lowercased. Every shingle of
    ``shingle_words`` words is hashed with XXH64, including duplicates; a shorter text forms a
    single shingle. Null or blank text has fingerprint 0.
    """
    simhash = map_each_text(
        partial(shingle_fingerprint, shingle_words=shingle_words), text, "bigint"
    )
    return with_struct_fields(documents, F.struct(simhash.alias("fingerprint")))


def _build_candidate_tiles(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return pairs of fingerprint lists that share a segment variant.

    Fingerprints with the same segment value are collected into one list, or split into several
    bands if the bucket is skewed. A *tile* is a pair of bands, and each tile has its own join key.
    """
    masks = build_segment_masks(max_distance // 2 + 1)
    entries = explode_buckets(fingerprints, masks)
    skewed_buckets = materialize(
        count_bucket_bands(entries, FINGERPRINTS_PER_BAND.of(entries)),
        "crowded-segments",
    )
    bands = materialize(
        entries.join(skewed_buckets, BUCKET_KEY, "left")
        .groupBy(*BUCKET_KEY, assign_band().alias("band"))
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        ),
        "segment-bands",
    )
    segment = F.array_position(F.array(*map(bit_mask, masks)), F.col("mask")).cast(
        "int"
    )
    # Wildcard -1 leaves the segment unchanged.
    wildcards = F.lit(
        [
            [-1, *(bit for bit in range(FINGERPRINT_BITS) if mask >> bit & 1)]
            for mask in masks
        ]
    )
    variants = (
        bands.withColumn("segment", segment)
        .withColumn("wildcard", F.explode(F.element_at(wildcards, F.col("segment"))))
        .withColumn("bit", F.expr("if(wildcard < 0, 0L, shiftleft(1L, wildcard))"))
        .withColumn("partner", F.expr("value ^ bit"))
        .join(
            skewed_buckets.withColumnRenamed("value", "partner"),
            ["mask", "partner"],
            "left",
        )
    )

    def build_join_side(side: str, other_side: str, condition: str) -> DataFrame:
        side_df = variants.where(condition).select(
            *("segment", "wildcard", "members", "in_all", "in_any"),
            F.expr("value | bit AS variant"),
            F.col("band").alias(f"{side}_band"),
            explode_bands().alias(f"{other_side}_band"),
        )
        return prefix_columns(side_df, side, *_TILE_KEY)

    # The wildcard bit is 0 on the left and 1 on the right, so each segment pair joins only once.
    left = build_join_side("left", "right", "value & bit = 0")
    right = build_join_side("right", "left", "value & bit = bit")
    always_differing_bits = (
        "(left_in_all & ~right_in_any) | (right_in_all & ~left_in_any)"
    )
    return (
        left.join(right, _TILE_KEY)
        .where("wildcard >= 0 OR left_band <= right_band")
        .where("left_in_all & right_in_all <> left_in_any | right_in_any")
        .where(f"bit_count({always_differing_bits}) <= {max_distance}")
        .select("left_members", "right_members")
    )


def _find_close_pairs(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> np.ndarray:
    """Return each tile's non-identical pairs within ``max_distance``, as one (2, pairs) array."""
    tile_indices = left.value_parent_indices().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    pair_counts = right_sizes[tile_indices]
    right_starts = (np.cumsum(right_sizes) - right_sizes)[tile_indices]
    offsets = np.repeat(
        right_starts - (np.cumsum(pair_counts) - pair_counts), pair_counts
    )
    left_values = np.repeat(left.flatten().to_numpy(), pair_counts)
    right_values = right.flatten().to_numpy()[np.arange(len(left_values)) + offsets]
    is_close = (
        np.bitwise_count((left_values ^ right_values).view(np.uint64)) <= max_distance
    ) & (left_values != right_values)
    return np.stack([left_values[is_close], right_values[is_close]])


def build_spanning_edges(fingerprints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Return (``node``, ``other``) edges with the same connected components as the close pairs.

    Close pairs are reduced to star graphs in the task that verifies them, so a dense cluster of
    near duplicates is never emitted as all pairs.

    Args:
        fingerprints: A DataFrame of distinct, non-null ``fingerprint`` values.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.columns
            costs = left.value_lengths().to_numpy() * right.value_lengths().to_numpy()
            for chunk in slice_by_cost(costs, _PAIR_BATCH_SIZE):
                nodes, roots = component_roots(
                    _find_close_pairs(left[chunk], right[chunk], max_distance)
                )
                yield pa.record_batch({"node": nodes, "other": roots})

    tiles = _build_candidate_tiles(fingerprints, max_distance)
    return tiles.mapInArrow(verify_candidates, "node bigint, other bigint").where(
        "node <> other"
    )


def group_near_duplicates(
    fingerprinted: DataFrame, max_distance: int = 4, doc_id: str = "doc_id"
) -> DataFrame:
    """Add ``component_id`` and ``is_first`` to rows that have a bigint ``fingerprint``.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is a group. ``component_id`` is the group's smallest id, or null if all its
    ids are null. ``is_first`` is true for exactly one row per group, a row with that id, even if
    the row is duplicated. A null fingerprint is treated as 0.
    """
    row_id_col = get_unused_column_name(fingerprinted, "serial")
    rows = materialize(
        fingerprinted.withColumn(row_id_col, F.monotonically_increasing_id()), "hashed"
    )
    fingerprint = F.coalesce("fingerprint", F.lit(0))
    sort_key = F.struct(
        F.col(doc_id).isNull().alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.col(row_id_col).alias("serial"),
    )
    distinct_fingerprints = materialize(
        rows.groupBy(fingerprint.alias("fingerprint")).agg(
            F.min(sort_key).alias("first")
        ),
        "distinct",
    )

    labels = label_connected_components(
        build_spanning_edges(distinct_fingerprints, max_distance).withColumn(
            "scope", F.lit("")
        )
    )
    labelled = materialize(
        distinct_fingerprints.join(
            labels.selectExpr("node AS fingerprint", "label"), "fingerprint", "left"
        ).selectExpr("fingerprint", "coalesce(label, fingerprint) AS label", "first"),
        "labelled",
    )
    representatives = materialize(
        labelled.groupBy("label").agg(F.min("first").alias("first")), "firsts"
    )
    first_row_id_col = get_unused_column_name(rows, "winner")
    groups = (
        labelled.drop("first")
        .join(representatives, "label")
        .selectExpr(
            "fingerprint",
            "first.id AS component_id",
            f"first.serial AS {first_row_id_col}",
        )
    )
    grouped = join_lookup_table(rows, fingerprint, groups)
    return grouped.withColumn(
        "is_first", F.col(row_id_col) == F.col(first_row_id_col)
    ).drop(row_id_col, first_row_id_col)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the first document in each group of near duplicates, preserving the input columns."""
    packed = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        F.struct("*").alias("row"),
    )
    fingerprinted = with_shingle_fingerprint(packed, shingle_words=shingle_words).drop(
        "text"
    )
    return (
        group_near_duplicates(fingerprinted, max_distance)
        .where("is_first")
        .select("row.*")
    )
