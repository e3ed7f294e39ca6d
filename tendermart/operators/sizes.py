"""Partitioning and broadcast decisions based on Spark's query plan size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MIN_TASK_BYTES = 64 * 1024
_FILE_BYTES = 1024 * 1024
# Input bytes per core at which Spark starts splitting a scan across all cores automatically.
_AUTO_SPLIT_BYTES = 4 * 1024 * 1024


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Return the total estimated storage size of the DataFrame's sources."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(_estimated_bytes(scans.apply(i)) for i in range(scans.size()))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate a task count from the input size, capped at the session's shuffle partitions."""
    return min(input_bytes(df) // bytes_per_task + 1, shuffle_partitions(df))


def limit_output_files(df: DataFrame) -> DataFrame:
    """Coalesce a small input to at most one partition per core or megabyte, whichever gives more.

    Hundreds of nearly empty files are slow to write, and make a small table fail its size checks.
    """
    num_tasks = max(
        estimate_task_count(df, _FILE_BYTES),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.coalesce(num_tasks) if num_tasks < shuffle_partitions(df) else df


def broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    return _estimated_bytes(
        df._jdf.queryExecution().optimizedPlan()
    ) <= broadcast_threshold(df)


def has_enough_input_splits(df: DataFrame) -> bool:
    """Return whether the input is large enough for Spark to split the scan across all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return input_bytes(df) >= num_cores * _AUTO_SPLIT_BYTES


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input by key before expensive per-row work such as parsing.

    Spark sizes tasks by bytes on disk, so a few highly compressed megabytes would run on one core.
    Large and very small inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, input_bytes(df) // _MIN_TASK_BYTES)
    if num_tasks < 2 or has_enough_input_splits(df):
        return df
    return df.repartition(num_tasks, key)
