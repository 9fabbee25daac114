"""Size thresholds at which operators switch execution strategy. They never affect results.

Each can be tuned for a cluster through its Spark config key, for example
``--conf spark.listweave.tileRows=2000``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A size threshold whose default can be overridden by the Spark config key ``setting``."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in ``df``'s Spark session, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


MAX_BUCKET_TEXTS = Limit("spark.listweave.bucketTexts", 2000)
"""Approximate maximum texts per edit index key before it is handled as a hot key."""

MAX_BROADCAST_BYTES = Limit("spark.listweave.broadcastBytes", 64 * 1024 * 1024)
"""Maximum measured size of edit join data to broadcast or hold in a single hash table."""

BULK_TEXTS_THRESHOLD = Limit("spark.listweave.bulkTexts", 75_000)
"""Maximum texts in an edit index for a row-level join; larger indexes are compared in bulk."""

BULK_BYTES_THRESHOLD = Limit("spark.listweave.bulkBytes", 8 * 1024 * 1024)
"""Approximate size of a bulk comparison group, and of each side of a hot key's tiles."""

LINK_COUNT_THRESHOLD = Limit("spark.listweave.manyLinks", 75_000)
"""Maximum name links whose rows may be broadcast; above this, the rows are shuffled."""

OFFER_COUNT_THRESHOLD = Limit("spark.listweave.fewOffers", 32)
"""Maximum offer pairs between two records for which the comparison is repeated per link."""

PARTY_SKEW_THRESHOLD = Limit("spark.listweave.crowdedBearers", 100)
"""Maximum records per name to pair with those of a similar name without skew handling."""

FACT_SKEW_THRESHOLD = Limit("spark.listweave.busyFacts", 200)
"""Maximum dates or other values per id to replicate for each id it is paired with."""

TILE_ROWS = Limit("spark.listweave.tileRows", 100)
"""Approximate rows per join key from each side in one tile of a many-to-many join."""

ROWS_PER_TASK = Limit("spark.listweave.taskRows", 200_000)
"""Maximum graph rows that a single task holds in memory."""
