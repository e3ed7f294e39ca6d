"""Structured Streaming helpers to read input tables and run a job on each micro-batch."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tendermart.sources.datasets import ConcurrentCommitError, DatasetStore
from tendermart.sources.files import Folder
from tendermart.sources.schemas import TABLES
from tendermart.sources.warehouse import Warehouse

BatchJob = Callable[[Warehouse, DataFrame], None]

_MAX_COMMIT_ATTEMPTS = 10


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and retention settings. By default, process all available files and then stop."""

    # Processing-time interval, such as '5 minutes'. If set, the stream keeps polling for files.
    every: str | None = None
    max_files_per_batch: int | None = None
    # Delete data written by this run of the stream once it is superseded for this many batches.
    # Warehouse readers must be done with a version by then. By default nothing is deleted.
    expire_after: int | None = None


CATCH_UP = TriggerConfig()


class _SupersededFolderCleaner:
    """Deletes superseded folders, but only those written by the running stream."""

    def __init__(self, retention_batches: int) -> None:
        self._batches = retention_batches
        self._own: set[str] = set()
        self._unused_for: Counter[str] = Counter()

    def after_batch(self, warehouse: Warehouse) -> None:
        self._own.update(warehouse.own_folders)
        unused_paths = DatasetStore(warehouse.spark, warehouse.folder).unused_folders()
        self._unused_for.update(self._own.intersection(unused_paths))
        for path, batches_unused in list(self._unused_for.items()):
            if batches_unused > self._batches:
                folder = Folder(warehouse.spark, path)
                folder.file_system.delete(folder.hadoop_path(), True)
                self._own.remove(path)
                del self._unused_for[path]


def _build_file_stream_reader(warehouse: Warehouse, schema: str) -> DataStreamReader:
    # By default Spark ignores files more than a week older than the newest file.
    return warehouse.spark.readStream.schema(schema).option("maxFileAge", "36500d")


def read_landing_stream(
    warehouse: Warehouse, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read an input table's Parquet files as a streaming DataFrame."""
    reader = _build_file_stream_reader(warehouse, TABLES[table].ddl)
    if trigger_config.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.max_files_per_batch)
    # Using a glob pattern allows the path to be either a single file or a directory.
    return reader.parquet(f"{warehouse.input_dir}/{{{table}.parquet}}")


def read_commit_stream(warehouse: Warehouse) -> DataFrame:
    """Return a stream with one row per warehouse commit, flagged with ``is_commit``."""
    manifests_df = _build_file_stream_reader(warehouse, "value string").text(
        warehouse.commit_pattern
    )
    return manifests_df.selectExpr("true AS is_commit")


def run_job(
    warehouse: Warehouse,
    job: BatchJob,
    batch_df: DataFrame,
    cleaner: _SupersededFolderCleaner | None = None,
) -> None:
    """Run a job against the latest warehouse snapshot.

    Streams may share a warehouse, so the job is retried on a concurrent commit conflict.
    """
    for attempts_left in reversed(range(_MAX_COMMIT_ATTEMPTS)):
        current_warehouse = Warehouse(
            warehouse.spark, warehouse.folder, warehouse.input_dir
        )
        try:
            job(current_warehouse, batch_df)
            return
        except ConcurrentCommitError:
            if not attempts_left:
                raise
        finally:
            current_warehouse.roll_back()
            current_warehouse.discard_staged()
            if cleaner:
                cleaner.after_batch(current_warehouse)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    job: BatchJob,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``job`` on each micro-batch, checkpointing in the warehouse folder."""
    cleaner = (
        None
        if trigger_config.expire_after is None
        else _SupersededFolderCleaner(trigger_config.expire_after)
    )
    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: run_job(warehouse, job, batch_df, cleaner)
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.folder}/_streams/{name}")
        .trigger(**trigger_options)
        .start()
    )
