"""Top-down forecast of monthly tender counts by region.

Most regions have too few monthly deals to estimate their own seasonality, so the market total is
forecast from its seasonality and year-over-year growth, then allocated by each region's share.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.functions.dates import format_month
from tendermart.functions.measures import region_label
from tendermart.scope import add_months, filter_by_date_range
from tendermart.sources.scratch import stage

HORIZON = 6


def forecast_series(history: Sequence[int], horizon: int) -> list[float]:
    """Forecast each month as the growth-adjusted mean of the same month in previous years.

    Annual growth is the median year-over-year ratio of the monthly values, which is robust to
    data gaps and one-off spikes.
    """
    start = next((month for month, tenders in enumerate(history) if tenders), 0)
    history = history[start:]
    yoy_ratios = [
        current / previous
        for previous, current in zip(history, history[12:])
        if previous
    ]
    growth = median(yoy_ratios or [1.0])
    forecasts = []
    for month in range(len(history), len(history) + horizon):
        same_months = range(month % 12, len(history), 12)
        adjusted = [history[i] * growth ** ((month - i) // 12) for i in same_months]
        forecasts.append(fmean(adjusted or history))
    return forecasts


def forecast_tenders(
    deals: DataFrame, first_month: date, history_months: int, horizon: int = HORIZON
) -> DataFrame:
    """Return forecast and actual tender counts per region for the months after the history."""
    if history_months < 1 or horizon < 1:
        raise ValueError(
            "a forecast needs at least one month of history and one to predict"
        )
    start_index = first_month.year * 12 + first_month.month
    month_offset_sql = f"year(deal_date) * 12 + month(deal_date) - {start_index}"
    counts = stage(
        filter_by_date_range(
            deals, first_month, add_months(first_month, history_months + horizon)
        )
        .groupBy(
            region_label().alias("region"), F.expr(f"{month_offset_sql} AS month_no")
        )
        .agg(F.expr("count(*) AS tenders"))
    )
    history = counts.filter(F.col("month_no") < history_months)
    totals = dict(history.groupBy("month_no").sum("tenders").collect())
    market_forecast = forecast_series(
        [totals.get(month, 0) for month in range(history_months)], horizon
    )
    region_share = F.sum("tenders") / max(sum(totals.values()), 1)
    return (
        history.groupBy("region")
        .agg(region_share.alias("share"))
        .select("*", F.posexplode(F.lit(market_forecast)).alias("step", "market"))
        .withColumn("month_no", F.col("step") + history_months)
        .join(counts, ["region", "month_no"], "left")
        .select(
            "region",
            format_month(F.add_months(F.lit(first_month), "month_no")).alias(
                "deal_month"
            ),
            F.expr("coalesce(tenders, 0) AS actual_tenders"),
            F.expr("share * market AS forecast_tenders"),
        )
    )
