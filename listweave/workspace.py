"""Intermediate tables on the cluster's shared storage.

A result that is used more than once is written as Parquet under ``spark.checkpoint.dir``. It then
survives executor loss, and the planner chooses join strategies based on its actual size.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from listweave.sources.filesystem import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_INTERMEDIATE_OPTIONS = {
    # Dictionary encoding would make a large, heavily skewed table look small enough to broadcast.
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_run_folders: dict[tuple[str, str], str] = {}
_run_folder_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def _run_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which Hadoop deletes on exit."""
    shared_dir = _shared_folder(spark).rstrip("/")
    key = (spark.sparkContext.applicationId, shared_dir)
    with _run_folder_lock:
        if key not in _run_folders:
            run_dir = f"{shared_dir}/listweave-{uuid.uuid4().hex}"
            filesystem, path = resolve_hadoop_path(spark, run_dir)
            filesystem.mkdirs(path)
            filesystem.deleteOnExit(path)
            _run_folders[key] = run_dir
        return _run_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path on shared storage."""
    return f"{_scope_folder.get() or _run_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so streaming jobs don't accumulate them."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem, path = resolve_hadoop_path(spark, scope_dir)
        filesystem.delete(path, True)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the table."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        path, partitionBy=list(partition_by) or None
    )
    table_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table_df.select(*rows.columns) if partition_by else table_df


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to an intermediate table and read it back, truncating lineage."""
    path = scratch_path(rows.sparkSession, label)
    rows.write.options(**_INTERMEDIATE_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_if_any(rows: DataFrame, label: str) -> DataFrame | None:
    """Materialize a DataFrame that is often empty; if it is, skip the write and return None."""
    return None if rows.isEmpty() else materialize(rows, label)
