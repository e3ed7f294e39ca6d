"""Explode a count column into a sequence of numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tendermart.operators.sizes import estimate_task_count

_BLOCK_SIZE = 10_000
_BYTES_PER_TASK = 1024 * 1024


def explode_range(df: DataFrame, end_col: str, output_col: str, key: str) -> DataFrame:
    """Repeat each row, with ``output_col`` running from 1 to the row's ``end_col`` inclusive.

    The range is split into blocks that are repartitioned before being exploded, so a very long
    sequence is spread across many tasks instead of being built as a single array.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_task_count(df, _BYTES_PER_TASK),
    )
    block_expr = (
        f"sequence(_first, _first + least({_BLOCK_SIZE - 1}, {end_col} - _first))"
    )
    return (
        df.filter(f"{end_col} > 0")
        .selectExpr("*", f"explode(sequence(1, {end_col}, {_BLOCK_SIZE})) AS _first")
        .repartition(num_partitions, key, "_first")
        .selectExpr("* EXCEPT (_first)", f"explode({block_expr}) AS {output_col}")
    )
