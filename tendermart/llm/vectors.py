"""Shared vector search utilities: input validation and a bounded query-corpus block join."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tendermart.llm.tasks import Columns, ddl_to_arrow_schema
from tendermart.operators.joins import lookup_join
from tendermart.operators.ranking import top_n_per_group
from tendermart.sources.scratch import stage

BLOCK_ROWS = 8_192
IS_FINITE = "forall(vector, x -> abs(x) < double('inf'))"

_SCORES_PER_BATCH = 1 << 20


def is_finite(vector: Column | str) -> Column:
    """Return whether all components are finite; never true for a null vector or component."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf"))


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to the long floor(scale * x).

    Return null if any component is null or non-finite. Otherwise, raise if one overflows a long.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = F.raise_error(
            F.lit("a component does not fit a long; use a smaller scale")
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            overflow_error
        )

    return F.when(is_finite(vector), F.transform(vector, quantize_component))


def select_valid_vectors(
    df: DataFrame,
    id_column: str,
    vector: Column,
    condition: str,
    **extra_columns: Column,
) -> DataFrame:
    """Select ``id``, ``vector``, its squared ``norm`` and extra columns where ``condition`` holds.

    Rows with a null id are dropped. The rest are deduplicated by id, keeping the smallest vector.
    """
    norm_expr = "aggregate(vector, 0D, (total, x) -> total + double(x) * x) AS norm"
    columns = {"id": df[id_column], "vector": vector, **extra_columns}
    return (
        df.select(*(column.alias(name) for name, column in columns.items()))
        .selectExpr("*", norm_expr)
        .filter(f"id IS NOT NULL AND {condition}")
        .groupBy("id")
        .agg(F.min(F.struct("vector", "norm", *extra_columns)).alias("least"))
        .select("id", "least.*")
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def iter_query_batches(
    queries: pa.Table, corpus: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of queries, each with a mask over the corpus that excludes self-matches."""
    self_indices = pc.index_in(queries["id"], corpus["id"]).fill_null(-1).to_numpy()
    batch_size = _SCORES_PER_BATCH // len(corpus) + 1
    for start in range(0, len(queries), batch_size):
        row_slice = slice(start, start + batch_size)
        yield queries[row_slice], self_indices[row_slice, None] != np.arange(
            len(corpus)
        )


def rank_top_k(candidates: DataFrame, k: int, id_column: str) -> DataFrame:
    """Return the top ``k`` candidates per ``query_id`` by ``score``, breaking ties by ``id``."""
    ranked = top_n_per_group(candidates, "query_id", [F.desc("score"), "id"], k)
    return ranked.select(
        "query_id", F.col("place").alias("rank"), F.col("id").alias(id_column), "score"
    )


class BlockJoin:
    """Pairs each query with every corpus row in its ``bucket`` once, in groups of bounded size.

    Both sides of a bucket are hash-partitioned into blocks of about ``block_rows`` rows, and each
    block is replicated to every block on the other side. A skewed bucket therefore produces more
    groups rather than larger ones. Without a ``bucket`` column, all rows share one bucket. An
    existing ``query_block`` column is preserved, and its values must not exceed the query count
    divided by ``block_rows``.
    """

    def __init__(self, queries: DataFrame, corpus: DataFrame, block_rows: int) -> None:
        self._key = ["bucket"] if "bucket" in corpus.columns else []
        query_keys = queries.selectExpr(*self._key, "true AS asks")
        block_counts = (
            query_keys.union(corpus.selectExpr(*self._key, "false"))
            .groupBy(self._key)
            .agg(
                F.expr(f"count_if(asks) div {block_rows} + 1 AS query_blocks"),
                F.expr(f"count_if(NOT asks) div {block_rows} + 1 AS corpus_blocks"),
            )
        )
        if self._key:
            skewed_buckets = stage(
                block_counts.filter("query_blocks > 1 OR corpus_blocks > 1")
            )
            self._with_sizes = lambda df: lookup_join(
                df, skewed_buckets, "bucket", spread_by="id"
            )
        else:
            counts = {
                name: F.lit(count)
                for name, count in block_counts.first().asDict().items()
            }
            self._with_sizes = lambda df: df.withColumns(counts)

    def _grouped(
        self, df: DataFrame, block_column: str, other_block_column: str
    ) -> GroupedData:
        block_expr = (
            block_column
            if block_column in df.columns
            else f"pmod(xxhash64(id), coalesce({block_column}s, 1))"
        )
        replicated = self._with_sizes(df).selectExpr(
            *(f"{name} AS {name}" for name in df.columns if name != block_column),
            f"{block_expr} AS {block_column}",
            f"explode(sequence(0L, coalesce({other_block_column}s, 1) - 1)) AS {other_block_column}",
        )
        return replicated.groupBy(*self._key, "query_block", "corpus_block")

    def meet(
        self,
        queries: DataFrame,
        corpus: DataFrame,
        func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each (query block, corpus block) pair, with corpus rows sorted by id."""
        arrow_schema = ddl_to_arrow_schema(schema)

        def process_block_pair(
            query_block: pa.Table, corpus_block: pa.Table
        ) -> pa.Table:
            parts = (
                func(query_block, corpus_block.sort_by("id"))
                if len(query_block) and len(corpus_block)
                else ()
            )
            batches = [
                pa.RecordBatch.from_pydict(part, schema=arrow_schema) for part in parts
            ]
            return pa.Table.from_batches(batches, arrow_schema)

        query_groups = self._grouped(queries, "query_block", "corpus_block")
        corpus_groups = self._grouped(corpus, "corpus_block", "query_block")
        return query_groups.cogroup(corpus_groups).applyInArrow(
            process_block_pair, schema
        )
