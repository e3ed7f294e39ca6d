"""Row numbers, ranks and lags that avoid sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join
from tendermart.sources.scratch import stage

Order = Sequence[Column | str]

# Each bucket spans values within 0.2% of each other, so 90,000 buckets cover all decimals.
_BUCKETS_PER_LOG_UNIT = 512
_TIE_SALT_BUCKETS = 256


def with_global_row_number(df: DataFrame, order_by: Order) -> DataFrame:
    """Prepend a 1-based row number, ``place``. Runs in one task, so use only on small results."""
    return df.select(F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*")


def top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top rows, numbered in ``place``. Each task emits only its local top ``limit``."""
    return with_global_row_number(df.orderBy(*order_by).limit(limit), order_by)


def top_n_per_group(
    df: DataFrame, group_cols: str | list[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered in ``place``.

    Spark optimises this pattern into a window group limit before the shuffle, so even a heavily
    skewed group shuffles at most ``limit`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {int(limit)}")


def sum_over_greater_values(
    amount_col: str, value_col: str, group_cols: Sequence[str] = ()
) -> Column:
    """Sum ``amount_col`` over the rows in the group that have a greater ``value_col``.

    Values must be distinct within each group. Null is treated as the smallest value.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc_nulls_last(value_col))
    return F.zeroifnull(
        F.sum(amount_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def with_rank(
    df: DataFrame,
    value_col: str,
    name: str,
    group_cols: Sequence[str] = (),
    among: DataFrame | None = None,
) -> DataFrame:
    """Add a rank: 1 plus the count of the group's rows (in ``among`` if given) with a greater value.

    Intended for columns of bounded cardinality, whose histogram fits in one task: a decimal(6,2)
    has at most two million distinct values, and counts that sum to n have fewer than sqrt(2n).
    Spark broadcasts the ranks if they turn out to be small, and otherwise handles the skew from
    large ties automatically.
    """
    key_expr = f"struct({', '.join([*group_cols, value_col])}) AS _value"
    histogram = (df if among is None else among).groupBy(*group_cols, value_col).count()
    ranks = histogram.select(
        F.expr(key_expr),
        (sum_over_greater_values("count", value_col, group_cols) + 1).alias(name),
    )
    return df.selectExpr("*", key_expr).join(ranks, "_value", "left").drop("_value")


def with_amount_rank(
    df: DataFrame, amount_col: str, name: str, identity: str
) -> DataFrame:
    """Like ``with_rank``, but for a staged DataFrame with a non-null, high-cardinality amount.

    Amounts are grouped into logarithmic buckets, which are ranked in parallel. Only the bucket
    totals, whose number is bounded, are processed in a single task.
    """
    bucket_expr = f"floor(signum({amount_col}) * log1p(abs({amount_col})) * {_BUCKETS_PER_LOG_UNIT}) AS _band"
    bucket_counts = df.groupBy(F.expr(bucket_expr)).count()
    offsets = bucket_counts.select(
        "_band", sum_over_greater_values("count", "_band").alias("_offset")
    )
    ranks = (
        df.groupBy(F.expr(bucket_expr), amount_col)
        .count()
        .withColumn("_above", sum_over_greater_values("count", amount_col, ["_band"]))
        .join(F.broadcast(offsets), "_band")
        .selectExpr(amount_col, f"_offset + _above + 1 AS {name}")
    )
    ranked_df = lookup_join(
        df, ranks, amount_col, spread_by=identity, sized_like=df.select(amount_col)
    )
    return ranked_df.select(*df.columns, name)


def with_group_row_number(
    df: DataFrame, group_col: str, value_col: str, identity: str
) -> DataFrame:
    """Add ``turn``, a 1-based row number per group by descending value, to a staged DataFrame.

    Ties are broken arbitrarily but deterministically by ``identity``. Tied rows are salted into
    buckets that are numbered in parallel, so no single task handles a whole large group or tie.
    """
    salt_expr = f"pmod(hash({identity}), {_TIE_SALT_BUCKETS}) AS lane"
    salted_df = df.selectExpr(
        "*", f"struct({group_col}, {value_col}, {salt_expr}) AS _cell"
    )
    bucket_counts = salted_df.groupBy(group_col, "_cell").count()
    offsets = bucket_counts.select(
        "_cell", sum_over_greater_values("count", "_cell", [group_col]).alias("_offset")
    )
    local_row_number = f"row_number() OVER (PARTITION BY _cell ORDER BY {identity})"
    joined_df = lookup_join(
        salted_df, offsets, "_cell", spread_by=identity, sized_like=df
    )
    return joined_df.selectExpr(*df.columns, f"_offset + {local_row_number} AS turn")


def with_lag(
    df: DataFrame, group_col: str, order_col: str, value_col: str, name: str
) -> DataFrame:
    """Add the previous row's ``value_col`` within each group, or null for the first row.

    Nulls in ``order_col`` sort first. Rows are range-partitioned evenly, so a large group can span
    several partitions. Each partition's last row is copied to the next, and only those boundary
    rows are processed in a single task.
    """
    partitioned_df = df.repartitionByRange(group_col, order_col)
    staged_df = stage(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    boundary_df = (
        staged_df.groupBy("_slice")
        .agg(F.max(F.struct(group_col, order_col, value_col)).alias("last"))
        .selectExpr(
            "lead(_slice) OVER (ORDER BY _slice) AS _slice",
            "last.*",
            "true AS _borrowed",
        )
    )
    return (
        staged_df.unionByName(boundary_df, allowMissingColumns=True)
        .withColumn(
            name,
            F.lag(value_col).over(
                Window.partitionBy(group_col, "_slice").orderBy(order_col)
            ),
        )
        .filter("_borrowed IS NULL")
        .drop("_slice", "_borrowed")
    )
