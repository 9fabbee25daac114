"""Versioned Parquet tables with idempotent writes, for restartable jobs.

Each version is a directory that is committed once Spark writes its ``_SUCCESS`` marker. Committed
versions are immutable, so retrying a failed step neither loses nor duplicates rows, and the cost
of a write depends only on the new rows.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from listweave.sources.filesystem import glob_paths

VERSIONS_PER_SNAPSHOT = 20
PARTS_PER_COMPACTION = 20
_MAX_IN_LIST_VALUES = 500


def filter_by_range(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to rows where ``column`` is between its minimum and maximum in ``keys_df``.

    For numbers and dates, but not timestamps, Parquet predicate pushdown skips most other rows.
    """
    min_value, max_value = keys_df.select(F.min(column), F.max(column)).first()
    return df.where(F.col(column).between(F.lit(min_value), F.lit(max_value)))


def filter_by_values(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Like ``filter_by_range``, but use a more selective IN list if ``keys_df`` has few values."""
    values = [
        row[0]
        for row in keys_df.select(column).distinct().take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) > _MAX_IN_LIST_VALUES:
        return filter_by_range(df, keys_df, column)
    return df.where(F.col(column).isin(values))


class AppendTable:
    """An append-only table partitioned by ``version``."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(schema)

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return self._schema.names

    def versions(self, before: int | None = None) -> list[int]:
        """Return committed versions in ascending order, optionally only those below ``before``."""
        return sorted(self.newest_versions(before))

    def newest_versions(self, before: int | None = None) -> Iterator[int]:
        """Iterate over ``versions`` in descending order, checking commit markers lazily."""
        version_dirs = glob_paths(self._spark, f"{self._path}/version=*")
        versions = sorted(
            (int(path.rpartition("=")[2]) for path in version_dirs), reverse=True
        )
        return (
            v
            for v in versions
            if (before is None or v < before) and self.is_complete(v)
        )

    def is_complete(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return bool(glob_paths(self._spark, f"{self._path}/version={version}/_SUCCESS"))

    def append(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, unless that version is already committed."""
        version_dir = f"{self._path}/version={version}"
        if not self.is_complete(version):
            writer = df.select(self.columns).write.mode("overwrite")
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(version_dir)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed versions, or only those below ``before``."""
        return self.read_versions(self.versions(before)).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        schema = StructType([*self._schema, StructField("version", LongType())])
        if not versions:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        return reader.parquet(
            *(f"{self._path}/version={version}" for version in versions)
        )


class History:
    """Append-only stream history that each micro-batch extends and later batches query.

    Uses tiered compaction: every ``parts_per_bundle`` parts in a tier are merged into one part
    (a bundle) in the next. The number of directories read grows logarithmically with the batch
    count, and their paths are derived from the version number without a directory listing.

    Args:
        order_key: The column that compacted parts are sorted by, to enable data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order_key: str,
        parts_per_bundle: int = PARTS_PER_COMPACTION,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._order_key = order_key
        self._base = parts_per_bundle

    def extend(self, df: DataFrame, version: int) -> DataFrame:
        """Append ``df`` idempotently and return the history so far, with a ``version`` column.

        Versions must be consecutive and start at 0, like streaming batch IDs.
        """
        self._tier(0).append(df, version)
        tier_dfs, level, num_parts = [], 0, version + 1
        while num_parts:
            if uncompacted_parts := range(
                num_parts - num_parts % self._base, num_parts
            ):
                tier_dfs.append(self._read(level, uncompacted_parts))
            level = level + 1
            num_parts = num_parts // self._base
        return reduce(DataFrame.unionByName, tier_dfs)

    def _tier(self, level: int) -> AppendTable:
        if level == 0:
            return AppendTable(self._spark, self._path, self._schema)
        schema = f"{self._schema}, added_in bigint"
        return AppendTable(self._spark, f"{self._path}_bundles/{level}", schema)

    def _read(self, level: int, parts: range) -> DataFrame:
        """Read the given parts of a tier, first writing any missing compacted parts."""
        tier = self._tier(level)
        if level == 0:
            return tier.read_versions(parts)
        for part in parts:
            if not tier.is_complete(part):
                df = self._read(
                    level - 1, range(part * self._base, (part + 1) * self._base)
                )
                sorted_df = df.orderBy(self._order_key, F.xxhash64(*df.columns))
                tier.append(sorted_df.withColumnRenamed("version", "added_in"), part)
        return (
            tier.read_versions(parts)
            .drop("version")
            .withColumnRenamed("added_in", "version")
        )


class KeyedTable:
    """A merge-on-read table where each version replaces all earlier rows for the keys it contains.

    Reads merge recent upserts into the latest full snapshot. Old directories are retained, so any
    earlier state can be read until a retention job removes the data preceding a snapshot.

    Args:
        order_key: A numeric or date column in ``keys`` that stored rows are sorted by, so lookups
            read only the parts of each file that may contain the requested values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order_key: str | None = None,
        versions_per_snapshot: int = VERSIONS_PER_SNAPSHOT,
    ) -> None:
        self.keys = list(keys)
        self.upserts = AppendTable(spark, f"{path}/upserts", schema)
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        self._order_key = order_key
        self._versions_per_snapshot = versions_per_snapshot

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return next(self.upserts.newest_versions(), -1) + 1

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` by key, unless ``version`` is already committed."""
        sorted_df = df.sortWithinPartitions(self._order_key) if self._order_key else df
        self.upserts.append(sorted_df, version)
        if len(self._layers(version + 1)[1]) >= self._versions_per_snapshot:
            snapshot_df = self.read(before=version + 1)
            if self._order_key:
                snapshot_df = snapshot_df.orderBy(self._order_key, *self.keys)
            self._snapshots.append(snapshot_df, version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state prior to version ``before``."""
        return self._overlay(before, None)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows whose keys appear in ``keys_df``."""
        return self._overlay(before, keys_df.select(self.keys))

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the upsert versions after it."""
        latest_snapshot = list(islice(self._snapshots.newest_versions(before), 1))
        snapshot_version = latest_snapshot[0] if latest_snapshot else -1
        delta_versions = takewhile(
            lambda version: version > snapshot_version,
            self.upserts.newest_versions(before),
        )
        return latest_snapshot, sorted(delta_versions)

    def _overlay(self, before: int | None, keys_df: DataFrame | None) -> DataFrame:
        def filter_by_keys(df: DataFrame) -> DataFrame:
            if keys_df is None:
                return df
            if self._order_key:
                df = filter_by_values(df, keys_df, self._order_key)
            return df.join(keys_df, self.keys, "semi")

        latest_snapshot, delta_versions = self._layers(before)
        if latest_snapshot:
            df = filter_by_keys(self._snapshots.read_versions(latest_snapshot))
        else:
            df, delta_versions = (
                filter_by_keys(self.upserts.read_versions(delta_versions[:1])),
                delta_versions[1:],
            )
        if delta_versions:
            updates_df = filter_by_keys(self.upserts.read_versions(delta_versions))
            latest_versions = updates_df.groupBy(self.keys).agg(
                F.max("version").alias("newest")
            )
            df = df.unionByName(updates_df).join(latest_versions, self.keys, "left")
            df = df.where("newest IS NULL OR version = newest")
        return df.select(self.upserts.columns)
