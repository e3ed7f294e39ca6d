"""Stage intermediate results in the cluster's shared scratch directory.

Staging writes a DataFrame to Parquet and reads it back. This truncates the lineage, tolerates
executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections import deque
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tendermart.sources.files import Folder

# Staged data is read only once or twice, so compact encoding isn't worth the write overhead.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tendermart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return (
        f"{get_scratch_root(spark).rstrip('/')}/tendermart-{purpose}-{uuid.uuid4().hex}"
    )


class ScratchDir:
    """A temporary directory for staged data, deleted on ``discard`` or application exit."""

    def __init__(
        self, spark: SparkSession, parquet_options: Mapping[str, str] | None = None
    ) -> None:
        self._spark = spark
        self._parquet_options = {**_FAST_PARQUET_OPTIONS, **(parquet_options or {})}
        self._folder = Folder(spark, new_scratch_path(spark, "scratch"))
        self._folder.file_system.mkdirs(self._folder.hadoop_path())
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path())

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Eagerly materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        df.write.options(**self._parquet_options).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory early; DataFrames staged here can't be read afterwards."""
        self._folder.file_system.delete(self._folder.hadoop_path(), True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path())


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, retaining only the last ``keep`` checkpoints."""

    def __init__(self, keep: int = 1) -> None:
        self._keep = keep
        self._kept: deque[ScratchDir] = deque()

    def stage(self, df: DataFrame) -> DataFrame:
        self._kept.append(ScratchDir(df.sparkSession))
        staged_df = self._kept[-1].stage(df)
        if len(self._kept) > self._keep:
            self._kept.popleft().discard()
        return staged_df


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to Parquet and keep it readable until application exit."""
    return ScratchDir(df.sparkSession).stage(df)
