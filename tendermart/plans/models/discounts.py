"""Winning discount prediction for tenders.

Bidder count is the main predictor. The model takes the median discount per bidder count, which
minimizes absolute error, and adds the median residual of the buyer's past multi-bidder tenders.
Small-sample medians are shrunk towards a smooth trend, and buyer corrections towards zero.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join
from tendermart.scope import filter_by_date_range
from tendermart.sources.scratch import stage

# Pseudo-counts, in deals, that shrink medians towards the trend and buyer corrections towards zero.
_TREND_WEIGHT = 2
_BUYER_WEIGHT = 50
# Extra bidders have a diminishing effect, so the trend is linear in this saturating transform.
_COMPETITION_FACTOR = "1 - try_divide(1, sqrt(bidders))"


def _approx_median(expr: str) -> str:
    """Return SQL for a median from a bounded, mergeable sketch (rank error at most 1/10,000)."""
    return f"percentile_approx({expr}, 0.5, 10000)"


def _usable(deals: DataFrame) -> DataFrame:
    """Compute discounts for deals with positive costs; ``bidders`` is 0 when unknown."""
    return deals.filter("start_cost > 0 AND deal_cost > 0").selectExpr(
        "deal_id",
        "customer_name",
        "greatest(participants_count, 0) AS bidders",
        "double(start_cost - deal_cost) / double(start_cost) * 100 AS actual_discount",
    )


def _weighted_trend_sql(medians: DataFrame) -> str:
    """Fit a least-squares line to the medians, weighted by deal count, and return it as SQL."""

    def weighted_mean_sql(expr: str) -> str:
        return f"coalesce(sum(deals * {expr}) / sum(deals) FILTER (WHERE {expr} IS NOT NULL), 0)"

    points = medians.selectExpr(
        "*", f"{_COMPETITION_FACTOR} AS x", "IF(bidders > 0, median, NULL) AS y"
    )
    overall_mean, x, y, xx, xy = points.selectExpr(
        *map(weighted_mean_sql, ("median", "x", "y", "x * x", "x * y"))
    ).first()
    slope = (xy - x * y) / (xx - x * x) if xx - x * x > 1e-12 else 0.0
    return (
        f"coalesce({y}D + {slope}D * ({_COMPETITION_FACTOR} - {x}D), {overall_mean}D)"
    )


def predict_discounts(deals: DataFrame, split_date: date) -> DataFrame:
    """Train on deals before ``split_date`` and predict discounts for deals on or after it."""
    train = _usable(deals.filter(F.col("deal_date") < split_date))
    medians = stage(
        train.groupBy("bidders").agg(
            F.expr("count(*) AS deals"),
            F.expr(f"{_approx_median('actual_discount')} AS median"),
        )
    )
    trend = _weighted_trend_sql(medians)
    baseline = (
        f"{trend} + coalesce((median - {trend}) * deals / (deals + {_TREND_WEIGHT}), 0)"
    )

    def with_expected_discount(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, medians, "bidders", spread_by="deal_id")
        return joined.withColumn("expected", F.expr(baseline))

    median_residual = _approx_median("actual_discount - expected")
    corrections = stage(
        with_expected_discount(train.filter("bidders > 1"))
        .groupBy("customer_name")
        .agg(
            F.expr(
                f"{median_residual} * count(*) / (count(*) + {_BUYER_WEIGHT}) AS correction"
            )
        )
    )
    holdout = with_expected_discount(_usable(filter_by_date_range(deals, split_date)))
    return lookup_join(
        holdout, corrections, "customer_name", spread_by="deal_id"
    ).selectExpr(
        "deal_id",
        "actual_discount",
        "expected + IF(bidders > 1, coalesce(correction, 0), 0) AS predicted_discount",
    )
