"""Joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendermart.operators.sizes import (
    broadcast_threshold,
    fits_broadcast,
    shuffle_partitions,
    estimate_task_count,
)

MAX_SALTS = 1_024

_LINK_BYTES_PER_TASK = 256 * 1024
# Maximum number of 64-bit words in a Bloom filter, and the bits each key sets within one word.
_BLOOM_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


class _KeySalter:
    """Salts each hot key, with a number of salts proportional to its share of the rows.

    Null is treated like any other key. Salts are hash-based, so a retried task sends its rows to
    the same partitions.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        # Each salted key gets at most 1/max_salts of the rows, so fewer than max_salts keys are hot.
        max_salts = min(4 * shuffle_partitions(rows), MAX_SALTS)
        key_hash = F.xxhash64(F.col(key).cast(rows.schema[key].dataType.simpleString()))
        counts = rows.select(key_hash.alias("key_hash")).rollup("key_hash").count()
        top_counts = dict(
            counts.orderBy(F.desc("count")).limit(max_salts + 1).collect()
        )
        total = top_counts.pop(None, 0)
        hot_key_entries = ", ".join(
            f"{hash_value}L, {math.ceil(count * max_salts / total)}"
            for hash_value, count in top_counts.items()
            if count * max_salts > total
        )
        self.salted_key = [key, "_salt"]
        self._parts = (
            F.coalesce(F.expr(f"map({hot_key_entries})")[key_hash], F.lit(1))
            if hot_key_entries
            else F.lit(1)
        )

    def scatter(self, rows: DataFrame, spread_by: str) -> DataFrame:
        return rows.withColumn("_salt", F.pmod(F.hash(spread_by), self._parts))

    def repeat(self, dimension: DataFrame) -> DataFrame:
        return dimension.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._parts - 1))
        )


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    *,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a dimension with one row per key, using a 'left', 'inner' or 'left_semi' join.

    The dimension is broadcast if it is small enough. Otherwise keys are counted first and hot keys
    are salted: their rows are distributed by ``spread_by``, a column that varies within a key, and
    only their dimension rows are replicated.

    Spark overestimates the size of join output. If the dimension comes from a join, pass a table
    with at least as many rows as ``sized_like`` to use its size estimate instead.
    """
    if fits_broadcast(dimension if sized_like is None else sized_like):
        return rows.join(F.broadcast(dimension), key, how)
    salter = _KeySalter(rows, key)
    salted_df = salter.scatter(rows, spread_by)
    return salted_df.join(salter.repeat(dimension), salter.salted_key, how).drop(
        "_salt"
    )


def conditional_lookup_join(
    condition: str, rows: DataFrame, dimension: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Run a left ``lookup_join`` where only rows satisfying ``condition`` need a match.

    The remaining rows skip the shuffle and may be returned unmatched.
    """
    if fits_broadcast(dimension):
        return rows.join(F.broadcast(dimension), key, "left")
    joined_df = lookup_join(rows.filter(condition), dimension, key, spread_by)
    return union_all([joined_df, rows.filter(f"({condition}) IS NOT TRUE")])


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def repeated_lookup(
    links: DataFrame, key: str, other_end: str, *, sized_like: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins a graph's edges to a dimension, for iterative algorithms.

    The edges are partitioned and cached once, so only the dimensions are shuffled or broadcast.
    ``sized_like`` is a table with one row per node. If it can be broadcast, no node has too many
    edges for one task, so the edges are partitioned by ``other_end`` and grouping by that column
    needs no shuffle either. Otherwise they are partitioned by the salted key.
    """
    if fits_broadcast(sized_like):
        num_partitions = estimate_task_count(links, _LINK_BYTES_PER_TASK)
        with _cached(links.repartition(num_partitions, other_end)) as cached_df:
            yield lambda nodes: cached_df.join(F.broadcast(nodes), key)
        return
    salter = _KeySalter(links, key)
    salted_df = salter.scatter(links, other_end).repartition(*salter.salted_key)
    with _cached(salted_df.sortWithinPartitions(salter.salted_key)) as cached_df:
        yield lambda nodes: cached_df.join(
            salter.repeat(nodes), salter.salted_key
        ).drop("_salt")


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table with a semi join on ``keys``, if they are small enough to broadcast.

    This avoids shuffling the full table in a subsequent join, without changing that join's result.
    """
    if fits_broadcast(rows) or not fits_broadcast(keys):
        return rows
    return rows.join(F.broadcast(keys), keys.columns, "left_semi")


def _bloom_filter_bits(key_schema: StructType) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a row's key."""
    cast_keys = ", ".join(
        f"CAST({key.name} AS {key.dataType.simpleString()})" for key in key_schema
    )
    key_hash = f"xxhash64({cast_keys})"
    positions = (
        f"int(shiftright({key_hash}, {58 - 6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in positions)
    return F.expr(f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})"), F.expr(bitmask)


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a large table, without shuffling it, into rows that may match ``keys`` and the rest.

    If there are too many keys to broadcast, a bounded-size Bloom filter is used instead. More keys
    mean more false positives in the first DataFrame. If the table is small or broadcasting is
    disabled, the first DataFrame is the whole table.
    """
    if fits_broadcast(rows) or broadcast_threshold(rows) < 0:
        return rows, rows.filter("false")
    filter_df, join_on = keys, keys.columns
    if not fits_broadcast(keys):
        word_index, bitmask = _bloom_filter_bits(
            rows.select(keys.columns).union(keys).schema
        )
        filter_df = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        join_on = (word_index == F.col("_word")) & (
            bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )
    filter_df = F.broadcast(filter_df)
    return rows.join(filter_df, join_on, "left_semi"), rows.join(
        filter_df, join_on, "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
