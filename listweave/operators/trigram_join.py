"""A name similarity join on character trigrams, using MinHash LSH banding."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listweave.execution import repartition_scan
from listweave.operators.frames import as_join_side
from listweave.operators.skew import tiled_join
from listweave.schemas import OFAC, UK
from listweave.workspace import materialize

BAND_WIDTH = 5

_SEED = 20240301


def _trigrams_sql(column: str) -> str:
    starts_sql = f"sequence(1, length({column}) - 2)"
    return f"array_distinct(transform({starts_sql}, at -> substr({column}, at, 3)))"


def band_count(band_width: int, min_similarity: float, miss_rate: float) -> int:
    """Return the bands needed to cap false negatives at ``miss_rate`` at the given threshold."""
    band_miss_rate = 1 - min_similarity**band_width
    return math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1


def _band_keys(trigram_hashes: Column, num_bands: int, band_width: int) -> Column:
    """Return one LSH key per band, equal for names whose MinHash values all match in that band."""
    multipliers = np.random.default_rng(_SEED).integers(
        2**63, size=(num_bands, band_width), dtype=np.uint64
    )

    @F.arrow_udf("array<bigint>")
    def compute_band_keys(hashes: pa.Array) -> pa.Array:
        values = hashes.flatten().to_numpy().view(np.uint64)
        offsets = hashes.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        band_keys = np.zeros((num_bands, len(hashes)), dtype=np.uint64)
        for band, odd_multipliers in zip(band_keys, 2 * multipliers + 1, strict=True):
            for multiplier in odd_multipliers:
                band += np.minimum.reduceat(values * multiplier, starts)
        output_offsets = np.arange(len(hashes) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(
            output_offsets, band_keys.T.ravel().view(np.int64)
        )

    return compute_band_keys(trigram_hashes)


def trigram_pairs(
    names: DataFrame,
    min_similarity: float,
    miss_rate: float = 0.01,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Pair the UK and OFAC names whose trigram sets have at least the given Jaccard similarity.

    The similarity is exact and identical names are always found. Other pairs are missed with a
    probability of at most ``miss_rate``, which falls steeply above the threshold. Whether a pair
    is missed depends only on its two names and these parameters, not on the other names.

    Args:
        names: Rows of ``list_name`` and ``name``.
        band_width: The number of hashes per band. Each extra hash cuts unrelated candidate pairs
            to about a fifth and needs about 1.4 times as many bands. Add one for each tenfold
            increase beyond 10,000 names.
    """
    distinct_names = materialize(
        names.select("list_name", "name").where("length(name) >= 3").distinct(), "names"
    )
    hashes = F.expr(f"transform({_trigrams_sql('name')}, trigram -> xxhash64(trigram))")
    band_keys = _band_keys(
        hashes, band_count(band_width, min_similarity, miss_rate), band_width
    )
    signatures = materialize(
        repartition_scan(distinct_names).withColumn("keys", band_keys), "bands"
    )
    buckets = signatures.selectExpr("list_name", "name", "explode(keys) AS key")

    uk_sql = _trigrams_sql("uk_name")
    ofac_sql = _trigrams_sql("ofac_name")
    jaccard_sql = f"size(array_intersect({uk_sql}, {ofac_sql})) / size(array_union({uk_sql}, {ofac_sql}))"
    candidates = tiled_join(
        as_join_side(buckets, UK, "key"), as_join_side(buckets, OFAC, "key"), ["key"]
    )
    return (
        repartition_scan(
            materialize(
                candidates.select("uk_name", "ofac_name").distinct(), "candidates"
            )
        )
        .withColumn("similarity", F.expr(jaccard_sql))
        .where(F.col("similarity") >= min_similarity)
    )
