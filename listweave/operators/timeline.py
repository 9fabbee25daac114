"""Ordered per-key window calculations that avoid sending all of a key's rows to one task.

Rows are range-partitioned by key and sort order, so a hot key spans several partitions. Windows
run within each partition and get cross-partition state from a summary with one row per key and
partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listweave.operators.frames import union_all
from listweave.workspace import materialize


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_stretch", F.spark_partition_id()
    )
    return materialize(partitioned, "stretches")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lead_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key. Keys must not be null.

    For each column in ``lead_columns``, ``next_<column>`` holds its value in the following row.
    """
    partition_keys = [*keys, "_stretch"]
    partitioned = _range_partition(df, keys, order_by)
    summary_window = Window.partitionBy(*keys).orderBy("_stretch")
    summaries = (
        partitioned.groupBy(partition_keys)
        .agg(
            F.count("*").alias("_rows"),
            *(F.min_by(name, F.struct(*order_by)).alias(name) for name in lead_columns),
        )
        .select(
            *partition_keys,
            "_rows",
            (F.sum("_rows").over(summary_window) - F.col("_rows")).alias("_before"),
            *(
                F.lead(name).over(summary_window).alias(f"_after_{name}")
                for name in lead_columns
            ),
        )
    )
    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    numbered = partitioned.select(
        "*",
        F.row_number().over(local_window).alias("_place"),
        *(
            F.lead(name).over(local_window).alias(f"_next_{name}")
            for name in lead_columns
        ),
    )
    return numbered.join(summaries, partition_keys).selectExpr(
        *df.columns,
        "_before + _place AS position",
        *(
            f"if(_place < _rows, _next_{name}, _after_{name}) AS next_{name}"
            for name in lead_columns
        ),
    )


def as_of_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest event at or before each row's ``time_col``, or null.

    Ties on time resolve to the highest value. Keys and times must not be null.
    """
    partition_keys = [*keys, "_stretch"]
    # Events sort before rows with the same time. The hash lets range partitioning split rows
    # with equal times.
    timeline = union_all(
        [
            events.selectExpr(
                *keys,
                time_col,
                "-1 AS _turn",
                f"struct({time_col}, {value_col}) AS _event",
            ),
            df.withColumn("_turn", F.shiftrightunsigned(F.hash(*df.columns), 1)),
        ]
    )
    partitioned = _range_partition(timeline, keys, [time_col, "_turn"])
    summary_window = Window.partitionBy(*keys).orderBy("_stretch")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_events = (
        partitioned.groupBy(partition_keys)
        .agg(F.max("_event").alias("_last"))
        .select(
            *partition_keys, F.max("_last").over(preceding_window).alias("_carried")
        )
    )
    local_window = Window.partitionBy(*partition_keys).orderBy(time_col, "_turn")
    latest_event = F.max("_event").over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("_latest", latest_event)
        .where("_event IS NULL")
        .join(prior_events, partition_keys)
        .selectExpr(
            *df.columns, f"coalesce(_latest, _carried).{value_col} AS {value_col}"
        )
    )
