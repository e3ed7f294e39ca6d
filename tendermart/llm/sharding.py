"""Balanced, stable shard assignment using a consistent hashing lookup table.

Uses Maglev hashing (Eisenbud et al., 2016). Shards get equal shares of the table to within one
slot, and adding or removing a shard reassigns little more than that shard's own rows.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegralType

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1_000_003

ShardSpec = int | Mapping[int, float]


def _iter_preferred_slots(shard: int, slots: int) -> Iterator[int]:
    """Iterate over a shard's preference list. A prime ``slots`` makes any step a permutation."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def assign_slots(shards: ShardSpec, slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return each slot's shard. Shards claim their preferred free slot in weighted round-robin.

    ``shards`` is a shard count or a mapping of shard id to weight; slots are shared proportionally.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "at least one shard is needed, and every weight must be positive"
        )
    if not max(len(weights), 2) <= slots <= MAX_SLOTS:
        raise ValueError(f"slots must lie between the number of shards and {MAX_SLOTS}")
    if any(slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)):
        raise ValueError(f"the number of slots must be prime, and {slots} is not")
    preferences = {shard: _iter_preferred_slots(shard, slots) for shard in weights}
    heap = sorted((1 / weight, shard, 1) for shard, weight in weights.items())
    assignments: dict[int, int] = {}
    while len(assignments) < slots:
        _, shard, round_num = heap[0]
        assignments[
            next(slot for slot in preferences[shard] if slot not in assignments)
        ] = shard
        heapq.heapreplace(
            heap, ((round_num + 1) / weights[shard], shard, round_num + 1)
        )
    return [assignments[slot] for slot in range(slots)]


def build_lookup_table(
    spark: SparkSession, shards: ShardSpec, slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Build the ``slot`` to ``shard`` lookup table. Its size is independent of the data."""
    assignments = F.lit(",".join(map(str, assign_slots(shards, slots))))
    exploded = F.posexplode(F.split(assignments, ",").cast("array<int>"))
    return spark.range(1, numPartitions=1).select(exploded.alias("slot", "shard"))


def _widen_key_type(df: DataFrame, key: str) -> Column:
    """Cast integer keys to long and floats to double, since Spark hashes each width differently."""
    (key_type,) = (field.dataType for field in df.select(df[key]).schema)
    if isinstance(key_type, IntegralType):
        return df[key].cast("long")
    return df[key].cast("double") if isinstance(key_type, FloatType) else df[key]


def with_shard(
    df: DataFrame,
    key: str,
    shards: ShardSpec,
    *,
    slots: int = DEFAULT_SLOTS,
    name: str = "shard",
) -> DataFrame:
    """Add or replace column ``name`` with each row's shard, without a shuffle.

    The shard depends only on the key: duplicate rows share a shard, null is a valid key, and empty
    input stays empty. Integers of all widths hash identically, as do floats and doubles, but
    7, 7.0 and '7' are different keys. Choose a high-cardinality key to avoid skew.
    """
    lookup = build_lookup_table(df.sparkSession, shards, slots).toDF(
        f"{name}_slot", name
    )
    slot = F.pmod(F.xxhash64(_widen_key_type(df, key)), F.lit(slots))
    replaced_cols = [
        df[column] for column in df.columns if column.lower() == name.lower()
    ]
    return df.join(F.broadcast(lookup), slot == lookup[0], "left").drop(
        lookup[0], *replaced_cols
    )


def moves(
    df: DataFrame,
    key: str,
    before: ShardSpec,
    after: ShardSpec,
    *,
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Count the rows that resharding would move, grouped by ``from_shard`` and ``to_shard``."""
    keys = df.select(df[key].alias("key"))
    sharded = with_shard(keys, "key", before, slots=slots, name="from_shard")
    sharded = with_shard(sharded, "key", after, slots=slots, name="to_shard")
    reassigned = sharded.filter("from_shard != to_shard")
    return reassigned.groupBy("from_shard", "to_shard").agg(F.count("*").alias("rows"))


def write_shards(
    df: DataFrame,
    key: str,
    shards: ShardSpec,
    output_dir: str,
    *,
    slots: int = DEFAULT_SLOTS,
) -> None:
    """Write Parquet partitioned by ``shard`` to ``output_dir``, which must not exist yet.

    Spark splits shards that are too large for one task, so a hot key only produces more files.
    """
    sharded = with_shard(df, key, shards, slots=slots)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)
