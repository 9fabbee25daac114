"""SimHash text fingerprinting and near-duplicate search using permuted block tables.

See Charikar (STOC 2002) for the fingerprint, and Manku, Jain and Das Sarma (WWW 2007) for the
tables.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.llm.expressions import (
    bit_mask,
    let,
    null_to_empty,
    text_key,
    extract_words,
)
from listweave.llm.frames import join_lookup_table
from listweave.llm.hamming import (
    FINGERPRINT_BITS,
    BUCKET_KEY,
    hamming_distance,
    count_bucket_bands,
    explode_bands,
    explode_buckets,
    assign_band,
    build_segment_masks,
)
from listweave.workspace import materialize


def _weighted_terms(text: Column, ngram_size: int) -> Column:
    """Return the ``hash`` of each distinct term, with a ``weight`` of 1 + floor(log2(count))."""

    def hash_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - ngram_size, F.lit(0)))
        offsets = range(ngram_size)
        return F.transform(
            starts, lambda i: F.xxhash64(*(F.get(words, i + n) for n in offsets))
        )

    def weight_by_frequency(hashes: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(run_end: Column, run_index: Column) -> Column:
                count = run_end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))
                weight = F.when(count == 1, 1).otherwise(F.length(F.bin(count)))
                return F.struct(hashes[run_end].alias("hash"), weight.alias("weight"))

            return F.transform(run_ends, encode_run)

        indices = F.sequence(F.lit(0), F.size(hashes) - 1)
        return let(
            F.filter(indices, lambda i: ~hashes[i].eqNullSafe(F.get(hashes, i + 1))),
            encode_runs,
        )

    return let(
        F.sort_array(let(extract_words(F.lower(text)), hash_ngrams)),
        weight_by_frequency,
    )


def fingerprint_texts(
    documents: DataFrame, text_col: str = "text", ngram_size: int = 2
) -> DataFrame:
    """Return the ``text_key`` and bigint SimHash ``fingerprint`` of each distinct text.

    Terms are lowercase n-grams of ``ngram_size`` words; a shorter text, including a null or empty
    one, is a single term. For each bit position, a term adds its weight if that bit of its hash is
    set and subtracts it otherwise. A fingerprint bit is set if its sum is positive, so a tie leaves
    it clear. The fingerprint depends only on the text.
    """
    terms = _weighted_terms(null_to_empty(text_col), ngram_size).alias("terms")
    bit_sums = (
        f"sum(weight * (2D * (shiftright(hash, {b}) & 1) - 1)) AS bit{b}"
        for b in range(FINGERPRINT_BITS)
    )
    fingerprint_expr = " | ".join(
        f"shiftleft(bigint(bit{b} > 0), {b})" for b in range(FINGERPRINT_BITS)
    )
    # No need to deduplicate: duplicate texts scale all sums equally, which preserves their signs.
    return (
        documents.select(text_key(text_col).alias("text_key"), terms)
        .select("text_key", F.inline_outer("terms"))
        .groupBy("text_key")
        .agg(*map(F.expr, bit_sums))
        .selectExpr("text_key", f"{fingerprint_expr} AS fingerprint")
    )


def with_fingerprint(
    documents: DataFrame, text_col: str = "text", ngram_size: int = 2
) -> DataFrame:
    """Add a ``fingerprint`` column, computed from each row's text by ``fingerprint_texts``."""
    fingerprints = materialize(
        fingerprint_texts(documents, text_col, ngram_size), "fingerprints"
    )
    return join_lookup_table(documents, text_key(text_col), fingerprints)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def find_fingerprint_neighbours(
    fingerprints: DataFrame, radius: int = 3, key_blocks: int = 3
) -> DataFrame:
    """Return each ``fingerprint`` with an array of ``neighbours`` within the Hamming ``radius``.

    Fingerprints are split into ``radius + key_blocks`` blocks, so neighbours match on at least
    ``key_blocks`` of them. Each combination of that many blocks defines a table, where those blocks
    are the equi-join key for finding candidate pairs. More key blocks mean more tables with
    smaller buckets. To handle skew, large buckets are split into bands joined in separate tasks.

    Each neighbour is listed exactly once, but a fingerprint's neighbours may span several rows.
    The input is deduplicated; nulls and fingerprints without neighbours are omitted.
    """
    masks = [
        sum(blocks)
        for blocks in combinations(build_segment_masks(radius + key_blocks), key_blocks)
    ]
    entries = explode_buckets(
        fingerprints.select("fingerprint").dropna().distinct(), masks
    )
    shared_buckets = materialize(
        count_bucket_bands(entries, more_than=1), "shared-buckets"
    )
    entries = materialize(entries.join(shared_buckets, BUCKET_KEY), "table-entries")
    bands = entries.groupBy(*BUCKET_KEY, assign_band().alias("band")).agg(
        F.collect_list("fingerprint").alias("members")
    )

    def is_first_match(candidate: Column) -> Column:
        diff_bits = F.col("fingerprint").bitwiseXOR(candidate)
        matching_masks = F.filter(
            F.array(*map(bit_mask, masks)), lambda mask: diff_bits.bitwiseAND(mask) == 0
        )
        return F.bit_count(diff_bits).between(1, radius) & (
            F.get(matching_masks, 0) == F.col("mask")
        )

    return (
        entries.withColumn("band", explode_bands())
        .join(bands, [*BUCKET_KEY, "band"])
        .where(F.exists("members", is_first_match))
        .select("fingerprint", F.filter("members", is_first_match).alias("neighbours"))
    )
