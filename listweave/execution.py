"""Execution helpers for partitioning, concurrent Spark jobs and shipping code to executors."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Function = TypeVar("Function", bound=Callable[..., Any])


def get_partition_count(df: DataFrame) -> int:
    """Return a partition count for compute-heavy steps that AQE would otherwise coalesce."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan has few input files, which may not be splittable."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if 2 * len(df.inputFiles()) <= num_cores else df


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Concurrently run independent steps that submit Spark jobs, returning results in order."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        inherit = inheritable_thread_target
        futures = [
            pool.submit(copy_context().run, inherit(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ships_with_tasks(function: Function) -> Function:
    """Pickle the function's module by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
