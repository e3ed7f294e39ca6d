"""Helpers for passing rows to numpy in bounded chunks and staging intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tendermart.operators.sizes import limit_output_files, repartition_small_input
from tendermart.session import setting_default
from tendermart.sources.scratch import ScratchDir

CHUNK_BYTES = 4 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


class Workspace(ScratchDir):
    """A scratch directory that cleans up shuffle files as soon as a DataFrame is staged.

    With ``few_files``, small inputs run in only a few tasks, so use it for lightweight steps only.
    """

    def __init__(self, spark: SparkSession, *, few_files: bool = True) -> None:
        super().__init__(spark)
        self._few_files = few_files

    def stage(self, df: DataFrame) -> DataFrame:
        cleanup_conf = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        with setting_default(df.sparkSession, cleanup_conf, "true"):
            return super().stage(limit_output_files(df) if self._few_files else df)


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with an operator's own columns."""
    return repartition_small_input(
        docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")), "id"
    )


def field(df: DataFrame, name: str, alias: str | None = None) -> str:
    """Return a column's name and type as a DDL field definition."""
    return f"{alias or name} {df.schema[name].dataType.simpleString()}"


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def compute_chunk_slices(
    row_sizes: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> list[slice]:
    """Split rows into contiguous slices of about ``chunk_bytes``, given their sizes in bytes."""
    row_sizes = row_sizes.fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *starts.tolist(), len(row_sizes)])
    ]


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in compute_chunk_slices(
            pc.binary_length(batch["text"]), chunk_bytes
        ):
            yield batch[row_slice]


def limit_arrow_batch_size(spark: SparkSession, batch_bytes: int) -> None:
    """Limit the Arrow batch size for the rest of the session, unless a limit is already set.

    The JVM and the Python worker each buffer several batches, and a chunk never exceeds a batch.
    """
    spark.conf.set(
        _MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, str(batch_bytes))
    )


def map_text_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func`` once per partition with its chunks. ``df`` must have a ``text`` column."""
    limit_arrow_batch_size(df.sparkSession, CHUNK_BYTES)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(iter_text_chunks(batches)):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one chunk of texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        slices = compute_chunk_slices(pc.binary_length(texts))
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    return F.arrow_udf(apply, data_type)
