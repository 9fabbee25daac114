"""Base class and helpers for streaming jobs that process each row exactly once, even if late.

Spark's checkpoint determines which rows belong to a micro-batch. A job writes the output of batch
n as version n of its tables and reads only earlier versions. Replaying a batch after a failure is
therefore idempotent.

There are no watermarks, because late changes and requests must still be processed. The required
state is kept on disk: ids in the RocksDB state store, everything else in the job's tables.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from listweave.operators.skew import tiled_join
from listweave.sources.versioned import KeyedTable
from listweave.workspace import materialize, scratch_path, scratch_scope

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size of a streaming query.

    Attributes:
        every: The processing-time trigger interval, such as ``1 minute``. If unset, the query
            processes all available input and stops.
        files_per_batch: Maximum files per micro-batch, which bounds the work lost on failure.
    """

    every: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = TriggerConfig()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to the RocksDB state store. A started query keeps its own config copy."""
    with _query_start_lock:
        is_unset = spark.conf.get(_STATE_STORE_SETTING, None) is None
        if is_unset:
            spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(_STATE_STORE_SETTING)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``output``."""

    unique_by: ClassVar[Sequence[str]] = ()
    """Key columns used to deduplicate redelivered rows."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output

    @abstractmethod
    def process(self, batch_df: DataFrame, version: int) -> None:
        """Process a micro-batch of previously unseen rows and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all batches processed so far."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggered at an interval (``1 minute``) or ``availableNow``."""
        deduplicated_df = (
            stream_df.dropDuplicates(list(self.unique_by))
            if self.unique_by
            else stream_df
        )
        writer = (
            deduplicated_df.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with _use_rocksdb_state_store(self.spark):
            return writer.start()

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Start the query, wait for it to terminate and return the result."""
        self.start(stream_df, trigger_interval).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch updates the streaming state only once, and moves the remaining work
        # from the stream's session, where adaptive query execution is disabled, to the job's own.
        with scratch_scope(self.spark):
            path = scratch_path(self.spark, "batch")
            batch_df.write.parquet(path)
            self.process(
                self.spark.read.schema(batch_df.schema).parquet(path), batch_id
            )


def merge_into_table(
    table: KeyedTable,
    updates_df: DataFrame,
    version: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge updates with matching stored rows and upsert; ``aggregate`` returns one row per key."""
    merged_df = aggregate(updates_df)
    if version > 0:
        batch_totals_df = materialize(merged_df, "batch-totals")
        merged_df = aggregate(
            batch_totals_df.unionByName(table.lookup(batch_totals_df, before=version))
        )
    table.upsert(merged_df, version)


def join_new_rows(
    left: DataFrame, right: DataFrame, on: Sequence[str], version: int
) -> DataFrame:
    """Incrementally join two histories, keeping pairs where either row has the current ``version``.

    Each pair is therefore emitted exactly once, in the batch of whichever row arrived later.
    """
    is_new = F.col("version") == version
    matching_left_flags = F.when(is_new, F.lit([True, False])).otherwise(F.lit([True]))
    return tiled_join(
        left.withColumn("left_is_new", is_new).drop("version"),
        right.withColumn("left_is_new", F.explode(matching_left_flags)).drop("version"),
        [*on, "left_is_new"],
    )
