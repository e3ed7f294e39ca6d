"""Exact top-k inner product search using distributed histogram selection.

Each pass scores all queries against all rows, block by block, but tasks emit only histogram counts.
Summing the counts across blocks locates the bin that holds each query's kth score, and the next
pass subdivides that bin. Once the bin width is one, a final pass selects the rows above the kth
score plus just enough ties. Scores are integers, so they are identical across passes and retries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.llm.tasks import Columns, Workspace, field
from tendermart.llm.vectors import (
    BLOCK_ROWS,
    IS_FINITE,
    BlockJoin,
    rank_top_k,
    iter_query_batches,
    select_valid_vectors,
)
from tendermart.llm.whole_scores import IntegerScorer, check_overflow
from tendermart.operators.ranking import sum_over_greater_values

_BIN_BITS = 10
_BINS = 1 << _BIN_BITS


def _iter_binned_scores(
    queries: pa.Table, corpus: pa.Table, scorer: IntegerScorer, shift: int
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield query batches with their scores and bins, which are 2^shift wide starting at ``floor``.

    Scores past the last bin go to an overflow bin. Scores below ``floor`` and self-matches get -1.
    """
    candidates = scorer.matrix(corpus["vector"])
    for batch, non_self_mask in iter_query_batches(queries, corpus):
        scores = scorer.products(scorer.matrix(batch["vector"]), candidates)
        lower_bounds = batch["floor"].to_numpy()[:, None]
        # View as unsigned, since the difference of two longs can overflow a signed long.
        bins = np.minimum((scores - lower_bounds).view(np.uint64) >> shift, _BINS).view(
            np.int64
        )
        yield batch, scores, np.where(
            non_self_mask & (scores >= lower_bounds), bins, -1
        )


def _compute_histograms(
    queries: pa.Table, corpus: pa.Table, scorer: IntegerScorer, shift: int
) -> Iterator[Columns]:
    """Count scores in 2^shift-wide bins from ``floor`` up, omitting bins below the kth score."""
    for batch, _, bin_indices in _iter_binned_scores(queries, corpus, scorer, shift):
        bin_indices += np.arange(len(batch))[:, None] * (_BINS + 2) + 1
        counts = np.bincount(bin_indices.ravel(), minlength=len(batch) * (_BINS + 2))
        counts = counts.reshape(len(batch), -1)[:, 1:-1]
        num_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero(
            (counts > 0) & (num_above < batch["wanted"].to_numpy()[:, None])
        )
        yield {
            "id": batch["id"].take(rows).combine_chunks(),
            "bin": bins,
            "n": counts[rows, bins],
        }


def _select_top_scores(
    queries: pa.Table, corpus: pa.Table, scorer: IntegerScorer
) -> Iterator[Columns]:
    """Yield the scores above ``floor`` and up to ``wanted`` ties with it, smallest id first."""
    for batch, scores, bins in _iter_binned_scores(queries, corpus, scorer, shift=0):
        ties = bins == 0
        ties &= ties.cumsum(axis=1) <= batch["wanted"].to_numpy()[:, None]
        rows, columns = np.nonzero((bins > 0) | ties)
        yield {
            "query_id": batch["id"].take(rows).combine_chunks(),
            "id": corpus["id"].take(columns).combine_chunks(),
            "score": scores[rows, columns],
        }


def _refine_score_thresholds(
    queries: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Raise each ``floor`` to the bin holding rank ``wanted``, or else the lowest non-empty bin."""
    cumulative_counts = (
        histograms.groupBy("id", "bin")
        .agg(F.sum("n").alias("n"))
        .select(
            "id",
            F.struct(
                "bin", sum_over_greater_values("n", "bin", ["id"]).alias("above")
            ).alias("place"),
        )
        .groupBy("id")
        .agg(F.collect_list("place").alias("places"))
    )
    return (
        queries.join(cumulative_counts, "id")
        .withColumn(
            "kth", F.expr("array_min(filter(places, place -> place.above < wanted))")
        )
        .withColumn(
            "floor", F.expr(f"shiftleft(shiftright(floor, {shift}) + kth.bin, {shift})")
        )
        .withColumn("wanted", F.expr("wanted - kth.above"))
        .select(queries.columns)
    )


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    scale: float = 256,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` corpus rows as ``query_id``, ``rank``, corpus id and ``score``.

    Each component x is quantized to floor(scale * x), and the score is the inner product of the
    quantized vectors. The row with the query's own id is excluded. Ties go to the smaller id. If
    there are fewer than ``k`` candidates, all are returned. Shorter vectors are zero-padded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, other columns are ignored, and the result is empty if either input is empty.
    An error is raised if a returned score overflows a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    workspace = Workspace(corpus.sparkSession)
    queries, corpus = (
        workspace.stage(
            select_valid_vectors(df, id_column, df[vector_column], IS_FINITE)
        )
        for df in (queries, corpus)
    )
    scorer = IntegerScorer.between(queries, corpus, scale)
    lower_bound_expr = f"bigint('{-(1 << scorer.bits)}') AS floor"
    queries = queries.selectExpr("id", "vector", lower_bound_expr, f"{k}L AS wanted")
    corpus = corpus.drop("norm")
    block_join = BlockJoin(queries, corpus, block_rows)
    for shift in reversed(range(0, scorer.bits + 1, _BIN_BITS)):
        histogram_func = partial(_compute_histograms, scorer=scorer, shift=shift)
        histograms = block_join.meet(
            queries, corpus, histogram_func, f"{field(queries, 'id')}, bin long, n long"
        )
        queries = workspace.stage(_refine_score_thresholds(queries, histograms, shift))
    schema = f"{field(queries, 'id', 'query_id')}, {field(corpus, 'id')}, score long"
    candidates = block_join.meet(
        queries, corpus, partial(_select_top_scores, scorer=scorer), schema
    )
    return rank_top_k(candidates, k, id_column).withColumn(
        "score", check_overflow("score")
    )
