"""Approximate cosine nearest neighbours using multiprobe cross-polytope LSH and exact reranking."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.llm.cross_polytope import CrossPolytopeTable
from tendermart.llm.tasks import Columns, Workspace, field
from tendermart.llm.vectors import (
    BLOCK_ROWS,
    IS_FINITE,
    BlockJoin,
    as_matrix,
    rank_top_k,
    iter_query_batches,
    select_valid_vectors,
)
from tendermart.operators.joins import union_all
from tendermart.operators.ranking import top_n_per_group

CALIBRATION_QUERIES = 256

# Each table shuffles a copy of the corpus, so only a few are searched at a time.
_TABLES_PER_PASS = 2
_VECTORS_PER_BATCH = 1_024
# Upper bound on the floating-point difference between a matrix product and the final score.
_ROUNDING_TOLERANCE = 1e-12

log = logging.getLogger(__name__)


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = as_matrix(vectors, width, np.float64)
    return matrix / _row_norms(matrix)[:, None]


def _rerank(
    queries: pa.Table, corpus: pa.Table, width: int, k: int
) -> Iterator[Columns]:
    """Yield each query's ``k`` nearest neighbours within a corpus block.

    A matrix product shortlists the candidates. Their cosine similarities are then recomputed
    pairwise, so that a pair has the same score in every block and identical vectors tie exactly.
    """
    corpus_matrix = as_matrix(corpus["vector"], width, np.float64)
    corpus_norms = _row_norms(corpus_matrix)
    for query_batch, non_self_mask in iter_query_batches(queries, corpus):
        query_matrix = as_matrix(query_batch["vector"], width, np.float64)
        norms = _row_norms(query_matrix)[:, None] * corpus_norms
        approx_scores = np.where(
            non_self_mask, query_matrix @ corpus_matrix.T / norms, -np.inf
        )
        kth_score = np.partition(approx_scores, -min(k, len(corpus)), axis=1)[
            :, -min(k, len(corpus)), None
        ]
        rows, columns = np.nonzero(
            non_self_mask & (approx_scores >= kth_score - _ROUNDING_TOLERANCE)
        )
        scores = np.empty(len(rows))
        for batch_start in range(0, len(rows), _VECTORS_PER_BATCH):
            batch = slice(batch_start, batch_start + _VECTORS_PER_BATCH)
            scores[batch] = (
                query_matrix[rows[batch]] * corpus_matrix[columns[batch]]
            ).sum(axis=1)
        scores /= norms[rows, columns]
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top_k = np.lexsort((columns, -scores, rows))[ranks < k]
        yield {
            "query_id": query_batch["id"].take(rows[top_k]).combine_chunks(),
            "id": corpus["id"].take(columns[top_k]).combine_chunks(),
            "score": scores[top_k],
        }


def _build_buckets_column(
    bucket_fn: Callable[[np.ndarray], np.ndarray], width: int
) -> Column:
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        batch_starts = range(0, len(vectors), _VECTORS_PER_BATCH)
        key_batches = [
            bucket_fn(_to_unit_vectors(vectors[i : i + _VECTORS_PER_BATCH], width))
            for i in batch_starts
        ]
        keys = np.concatenate(key_batches)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    return F.arrow_udf(compute_buckets, "array<long>")("vector")


class NeighbourIndex:
    """LSH index over a corpus, with about ``bucket_rows`` vectors per bucket.

    Corpus and query rows are dropped if their id or vector is null, if the vector is zero, or if a
    component is null or not finite. Rows are deduplicated by id, shorter vectors are zero-padded,
    and other columns are ignored. Searches return ``query_id``, ``rank``, the neighbour's id and
    the exact cosine similarity as ``score``. Ties go to the smaller id, and self-matches (same id
    as the query) are excluded. Empty input returns an empty result.
    """

    def __init__(
        self,
        corpus: DataFrame,
        *,
        tables: int = 6,
        bucket_rows: int = 256,
        block_rows: int = BLOCK_ROWS,
        seed: int = 0,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> None:
        self._workspace = Workspace(corpus.sparkSession, few_files=False)
        self._id_column = id_column
        self._vector_column = vector_column
        self._block_rows = block_rows
        num_vectors, width = (
            corpus.filter(corpus[id_column].isNotNull())
            .select(corpus[vector_column].alias("vector"))
            .filter(f"{IS_FINITE} AND exists(vector, x -> x != 0)")
            .agg(F.approx_count_distinct("vector"), F.max(F.size("vector")))
            .first()
        )
        self._width = width or 1
        self._bits = max(
            (num_vectors // bucket_rows).bit_length() - 1, self._width.bit_length()
        )
        self._tables = hash_tables = [
            CrossPolytopeTable(self._width, self._bits, (seed, table_id))
            for table_id in range(tables)
        ]
        buckets = _build_buckets_column(
            lambda unit_vectors: np.column_stack(
                [table.buckets(unit_vectors) for table in hash_tables]
            ),
            self._width,
        )
        self._rows = self._workspace.stage(
            self._usable(corpus).withColumn("buckets", buckets)
        )
        self._contenders_by_k: dict[int, DataFrame] = {}

    def _contenders(self, k: int) -> DataFrame:
        """Return the corpus rows that can appear in a query's top ``k``.

        Identical vectors tie, so keep only their ``k`` smallest ids, plus one for a self-match.
        """
        if k not in self._contenders_by_k:
            candidates = top_n_per_group(self._rows, "vector", ["id"], k + 1).drop(
                "place"
            )
            self._contenders_by_k[k] = self._workspace.stage(candidates)
        return self._contenders_by_k[k]

    def _usable(self, df: DataFrame) -> DataFrame:
        valid_norm_sql = "norm > 0 AND norm < double('inf')"
        return select_valid_vectors(
            df, self._id_column, df[self._vector_column], valid_norm_sql
        ).drop("norm")

    def _staged_queries(self, queries: DataFrame, k: int) -> DataFrame:
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = self._workspace.stage(self._usable(queries))
        if not queries.filter(F.size("vector") > self._width).isEmpty():
            raise ValueError(
                f"a query has more than the corpus's {self._width} components"
            )
        return queries

    def _nearest_in_buckets(
        self, queries: DataFrame, corpus: DataFrame, k: int
    ) -> DataFrame:
        schema = (
            f"{field(queries, 'id', 'query_id')}, {field(corpus, 'id')}, score double"
        )
        rerank = partial(_rerank, width=self._width, k=k)
        return BlockJoin(queries, corpus, self._block_rows).meet(
            queries, corpus, rerank, schema
        )

    def _scan(self, queries: DataFrame, k: int) -> DataFrame:
        return self._nearest_in_buckets(queries, self._contenders(k).drop("buckets"), k)

    def _probe(
        self, queries: DataFrame, k: int, table_ids: tuple[int, ...], num_probes: int
    ) -> DataFrame:
        """Return each query's nearest neighbours per probed bucket in the given hash tables."""
        tables = {
            table_id << self._bits: self._tables[table_id] for table_id in table_ids
        }
        query_buckets = _build_buckets_column(
            lambda unit_vectors: np.hstack(
                [
                    base + t.probes(unit_vectors, num_probes)
                    for base, t in tables.items()
                ]
            ),
            self._width,
        )
        corpus_buckets = F.array(
            *(
                F.col("buckets")[table_id] + (table_id << self._bits)
                for table_id in table_ids
            )
        )
        return self._nearest_in_buckets(
            queries.select(F.explode(query_buckets).alias("bucket"), "id", "vector"),
            self._contenders(k).select(
                F.explode(corpus_buckets).alias("bucket"), "id", "vector"
            ),
            k,
        )

    def _probes_for(
        self, queries: DataFrame, k: int, recall: float, sample_size: int
    ) -> int:
        """Calibrate the number of probes per table needed to reach ``recall`` on a query sample."""
        sample = self._workspace.stage(
            queries.orderBy(F.xxhash64("id")).limit(sample_size)
        )
        ground_truth = rank_top_k(self._scan(sample, k), k, "id")
        ground_truth = ground_truth.join(
            F.broadcast(sample.toDF("query_id", "asks")), "query_id"
        )
        pairs = self._rows.join(F.broadcast(self._workspace.stage(ground_truth)), "id")
        pairs = pairs.select("asks", "buckets").toArrow()
        unit_vectors = _to_unit_vectors(pairs["asks"], self._width)
        true_buckets = as_matrix(pairs["buckets"], len(self._tables), np.int64).T[
            :, :, None
        ]
        num_probes = 1
        while len(pairs):
            hits = [
                (t.probes(unit_vectors, num_probes) == buckets).any(1)
                for t, buckets in zip(self._tables, true_buckets)
            ]
            measured_recall = np.any(hits, axis=0).mean()
            if measured_recall >= recall:
                log.info(
                    "%d probes per table have a recall of %.3f",
                    num_probes,
                    measured_recall,
                )
                break
            num_probes = math.ceil(1.2 * num_probes)
        return num_probes

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        calibration_queries: int = CALIBRATION_QUERIES,
    ) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours, or all rows if there are fewer.

        The probe count is calibrated to reach ``recall`` against an exact search on a hash-based
        sample of up to ``calibration_queries`` queries. Queries whose probed buckets contain too
        few rows fall back to exact search.
        """
        if not 0 < recall <= 1:
            raise ValueError("the recall must lie in (0, 1]")
        queries = self._staged_queries(queries, k)
        num_probes = self._probes_for(queries, k, recall, calibration_queries)
        pass_results = [
            self._workspace.stage(
                rank_top_k(
                    self._probe(queries, k, table_ids, num_probes).distinct(), k, "id"
                )
            )
            for table_ids in batched(range(len(self._tables)), _TABLES_PER_PASS)
        ]
        neighbours = union_all(pass_results)
        complete_ids = neighbours.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        fallback_queries = self._workspace.stage(
            queries.join(complete_ids, "id", "left_anti")
        )
        neighbours = neighbours.drop("rank")
        if not fallback_queries.isEmpty():
            neighbours = neighbours.union(self._scan(fallback_queries, k))
        return rank_top_k(neighbours.distinct(), k, self._id_column)

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's exact ``k`` nearest neighbours using brute-force search."""
        return rank_top_k(
            self._scan(self._staged_queries(queries, k), k), k, self._id_column
        )
