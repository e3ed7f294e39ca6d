"""Exact inner products of quantised vectors, deterministic across machines and task retries."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.llm.vectors import as_matrix

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Integer sums are exact in float64 up to twice this value.
_MAX_EXACT_SUM = 2**52


@dataclass(frozen=True)
class IntegerScorer:
    """Scores vectors of up to ``width`` components, quantising each x to floor(scale * x).

    The absolute value of a score never exceeds ``bound``.
    """

    width: int
    scale: float
    bound: int

    @classmethod
    def between(
        cls, queries: DataFrame, corpus: DataFrame, scale: float
    ) -> IntegerScorer:
        """Build a scorer for two DataFrames returned by ``select_valid_vectors``."""
        max_exprs = [
            F.zeroifnull(F.max(metric)) for metric in (F.size("vector"), F.sqrt("norm"))
        ]
        widths, norms = zip(*(df.agg(*max_exprs).first() for df in (queries, corpus)))
        width = max(widths)
        bound = math.prod(abs(scale) * norm + math.sqrt(width) for norm in norms)
        return cls(width, scale, int(bound * (1 + 1e-9)))

    @property
    def bits(self) -> int:
        """The number of magnitude bits, such that all ``products`` lie in [-2^bits, 2^bits)."""
        return min(self.bound, _HIGHEST).bit_length()

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.floor(as_matrix(vectors, self.width, np.float64) * self.scale)

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return pairwise row inner products of two ``matrix`` results, clipped to int64 range."""
        products = left @ right.T
        if self.bound < _MAX_EXACT_SUM:
            return products.astype(np.int64)
        inexact_mask = np.abs(left) @ np.abs(right).T >= _MAX_EXACT_SUM
        row_mask = inexact_mask.any(axis=1)
        column_mask = inexact_mask.any(axis=0)
        to_python_int = np.frompyfunc(int, 1, 1)
        exact = to_python_int(left[row_mask]) @ to_python_int(right[column_mask]).T
        products = np.where(inexact_mask, 0, products).astype(np.int64)
        products[np.ix_(row_mask, column_mask)] = exact.clip(_LOWEST, _HIGHEST)
        return products


def check_overflow(score_col: str) -> Column:
    """Return a column of ``products`` scores that raises an error on int64 overflow."""
    in_range = F.col(score_col).between(_LOWEST + 1, _HIGHEST - 1)
    overflow_error = F.raise_error(
        F.lit("a score does not fit a long; use a smaller scale")
    )
    return F.when(in_range, F.col(score_col)).otherwise(overflow_error)
