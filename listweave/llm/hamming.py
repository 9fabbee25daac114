"""Helpers for splitting 64-bit fingerprints into segments and skewed buckets into bands."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.limits import Limit
from listweave.llm.expressions import bit_mask

FINGERPRINT_BITS = 64
BUCKET_KEY = ["mask", "value"]

FINGERPRINTS_PER_BAND = Limit("spark.listweave.bandFingerprints", 256)
"""Approximate maximum number of a bucket's fingerprints collected into one row."""


def build_segment_masks(num_segments: int) -> list[int]:
    """Return bit masks that split a fingerprint into contiguous segments of roughly equal width."""
    if not 1 <= num_segments <= FINGERPRINT_BITS:
        raise ValueError(f"a fingerprint cannot be cut into {num_segments} parts")
    bounds = (FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1))
    return [(1 << high) - (1 << low) for low, high in pairwise(bounds)]


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def explode_buckets(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Return one row per ``fingerprint`` and ``mask``, with the masked bits in ``value``."""
    exploded_df = fingerprints.select(
        "fingerprint", F.explode(F.array(*map(bit_mask, masks)))
    )
    return exploded_df.selectExpr(
        "fingerprint", "col AS mask", "fingerprint & col AS value"
    )


def count_bucket_bands(entries: DataFrame, more_than: int) -> DataFrame:
    """Return the number of ``bands`` for each bucket whose entry count exceeds ``more_than``."""
    counts = entries.groupBy(BUCKET_KEY).count().where(f"count > {more_than}")
    bands_expr = f"int(ceil(count / {FINGERPRINTS_PER_BAND.of(entries)})) AS bands"
    return counts.selectExpr(*BUCKET_KEY, bands_expr)


def assign_band() -> Column:
    """Hash a row's ``fingerprint`` to a band index, treating null ``bands`` as a single band."""
    return F.expr("int(pmod(xxhash64(fingerprint), coalesce(bands, 1)))")


def explode_bands() -> Column:
    """Generate one row per band index of a bucket, treating null ``bands`` as a single band."""
    return F.expr("explode(sequence(0, coalesce(bands, 1) - 1))")
