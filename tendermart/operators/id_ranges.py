"""Summarise any number of integer ids as a few ranges for predicate pushdown.

Ids increase over time, so a batch's ids are clustered far from most stored ones. Parquet keeps
min/max statistics for every file and page, so the scan can skip those that overlap no range.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_RANGES = 32

_CELL_BITS = 10


def _id_histogram(ids: DataFrame) -> list[Row]:
    """Return the min (``first``), max (``last``) and count (``n``) of up to 1,025 id buckets."""
    ids = ids.toDF("id").dropna()
    agg_exprs = [
        F.expr("min(id) AS first"),
        F.expr("max(id) AS last"),
        F.expr("count(*) AS n"),
    ]
    stats = ids.agg(*agg_exprs).first()
    if not stats.n or stats.n > stats.last - stats.first:
        return [stats] if stats.n else []
    shift = max((stats.last - stats.first).bit_length() - _CELL_BITS, 0)
    buckets = ids.groupBy(F.shiftright("id", shift)).agg(*agg_exprs)
    return sorted(buckets.select("first", "last", "n").collect())


@dataclass(frozen=True)
class IdRanges:
    """Up to ``MAX_RANGES`` inclusive ``(first, last)`` id ranges, in ascending order."""

    pairs: tuple[tuple[int, int], ...] = ()

    @classmethod
    def around(cls, ids: DataFrame) -> IdRanges:
        """Build ranges covering all ids in a single-column DataFrame, excluding the widest gaps."""
        buckets = _id_histogram(ids)
        gaps = {
            i: buckets[i].first - buckets[i - 1].last - 1
            for i in range(1, len(buckets))
        }
        widest_gaps = sorted(filter(gaps.get, gaps), key=gaps.get, reverse=True)[
            : MAX_RANGES - 1
        ]
        boundaries = sorted({0, *widest_gaps, len(buckets)})
        return cls(
            tuple(
                (buckets[start].first, buckets[end - 1].last)
                for start, end in pairwise(boundaries)
            )
        )

    @classmethod
    def from_text(cls, text: str | None) -> IdRanges:
        return cls(tuple(map(tuple, json.loads(text or "[]"))))

    def to_text(self) -> str:
        return json.dumps(self.pairs)

    def extended_by(self, ids: DataFrame) -> IdRanges:
        """Merge contiguous runs of ``ids`` into these ranges and keep the longest ranges.

        The result covers only ids that are in the existing ranges or in ``ids``.
        """
        contiguous = [
            bucket[:2]
            for bucket in _id_histogram(ids.distinct())
            if bucket.n > bucket.last - bucket.first
        ]
        merged: list[tuple[int, int]] = []
        for first, last in sorted([*self.pairs, *contiguous]):
            if merged and first <= merged[-1][1] + 1:
                merged[-1] = (merged[-1][0], max(merged[-1][1], last))
            else:
                merged.append((first, last))
        longest = sorted(merged, key=lambda pair: pair[0] - pair[1])[:MAX_RANGES]
        return IdRanges(tuple(sorted(longest)))

    def hold(self, column: str) -> Column:
        """Return a predicate that is true when ``column`` falls within any of the ranges."""
        predicates = (
            f"{column} >= {first} AND {column} <= {last}" for first, last in self.pairs
        )
        return F.expr(" OR ".join(predicates) or "false")
