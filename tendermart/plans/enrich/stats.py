"""Tender statistics per company.

Deals are always aggregated to one row per winner before joining to the companies table, so the
join is one-to-one regardless of skew in the deals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.dates import format_month, month_start
from tendermart.functions.measures import avg_discount, or_zero
from tendermart.operators.ranking import with_rank
from tendermart.scope import Lookback, add_months, filter_by_date_range
from tendermart.sources.scratch import stage
from tendermart.sources.warehouse import Warehouse

STAT_COLUMNS = (
    "total_wins",
    "total_contract_value",
    "avg_discount_pct",
    "first_tender_date",
    "last_tender_date",
)


def _win_aggregates() -> list[Column]:
    return [
        F.expr("count(deal_date) AS total_wins"),
        F.expr("sum(deal_cost) AS total_contract_value"),
        avg_discount().alias("avg_discount_pct"),
        F.expr("min(deal_date) AS first_tender_date"),
        F.expr("max(deal_date) AS last_tender_date"),
    ]


def _join_company_stats(
    companies: DataFrame, deals: DataFrame, aggs: list[Column]
) -> DataFrame:
    by_provider = deals.filter("provider_stir IS NOT NULL").groupBy(
        F.expr("provider_stir AS stir")
    )
    stats = by_provider.agg(*aggs)
    return (
        companies.drop(*stats.columns[1:])
        .join(stats, "stir", "left")
        .withColumns(
            {
                "total_wins": F.expr("coalesce(total_wins, 0)"),
                "total_contract_value": or_zero("total_contract_value"),
            }
        )
    )


def with_tender_stats(
    companies: DataFrame, deals: DataFrame, lookback: Lookback
) -> DataFrame:
    """Add ``STAT_COLUMNS`` to each company, computed from its wins in the lookback window."""
    return _join_company_stats(companies, lookback.recent(deals), _win_aggregates())


def _stats_cache_key(warehouse: Warehouse, lookback: Lookback) -> str:
    version = warehouse.last_change("tender_results")
    return f"{lookback.months} months before {lookback.report_day}, deals of version {version}"


def record_stats_version(warehouse: Warehouse, lookback: Lookback) -> None:
    """Record in the next commit the deals version and lookback used for the company statistics."""
    warehouse.note("statistics", _stats_cache_key(warehouse, lookback))


def has_current_stats(warehouse: Warehouse, lookback: Lookback) -> bool:
    """Return whether every company has stored statistics for this lookback and deals version."""
    return (
        warehouse.noted("statistics") == _stats_cache_key(warehouse, lookback)
        and warehouse.companies.filter("total_wins IS NULL").isEmpty()
    )


def get_company_stats(warehouse: Warehouse, lookback: Lookback) -> DataFrame:
    """Return companies with their statistics, recomputing them if the stored ones are stale."""
    if has_current_stats(warehouse, lookback):
        return warehouse.companies
    return with_tender_stats(warehouse.companies, warehouse.deals, lookback)


def with_stats_and_regions(
    companies: DataFrame, deals: DataFrame, lookback: Lookback
) -> DataFrame:
    """Add the ``with_tender_stats`` columns, plus all-time ``active_regions`` and ``has_deals``.

    Both are computed in one pass: deals outside the lookback are kept, with date and costs nulled.
    """
    in_window = lookback.covers()
    masked_deals = deals.withColumns(
        {
            name: F.when(in_window, F.expr(name))
            for name in ("deal_date", "start_cost", "deal_cost")
        }
    )
    regions = F.expr("sort_array(collect_set(region)) AS active_regions")
    return _join_company_stats(
        companies, masked_deals, [*_win_aggregates(), regions]
    ).withColumns(
        {
            "has_deals": F.isnotnull("active_regions"),
            "active_regions": F.expr("coalesce(active_regions, array())"),
        }
    )


def stats_history(
    deals: DataFrame, first_month: date, end: date, window_months: int
) -> DataFrame:
    """Compute each winner's trailing wins, value and rank per month in ``[first_month, end)``.

    Deals are pre-aggregated by winner and month, so only the monthly totals are exploded into the
    windows that contain them.
    """
    preceding_months = window_months - 1
    monthly_totals = (
        filter_by_date_range(deals, add_months(first_month, -preceding_months), end)
        .filter("provider_stir IS NOT NULL")
        .groupBy(
            F.expr("provider_stir AS stir"), month_start("deal_date").alias("month")
        )
        .agg(
            F.expr("count(*) AS wins"),
            F.expr("sum(deal_cost) AS volume"),
            F.expr("max(deal_date) AS last_day"),
        )
    )
    as_of_months = f"""sequence(
        greatest(month, DATE '{first_month}'),
        least(add_months(month, {preceding_months}), DATE '{add_months(end, -1)}'),
        INTERVAL 1 MONTH)"""
    history = stage(
        monthly_totals.selectExpr("*", f"explode({as_of_months}) AS as_of")
        .groupBy("as_of", "stir")
        .agg(
            F.expr("sum(wins) AS total_wins"),
            or_zero(F.sum("volume")).alias("total_contract_value"),
            F.expr("max(last_day) AS last_tender_date"),
        )
    )
    ranked = with_rank(history, "total_wins", "rank_by_wins", ["as_of"])
    return ranked.select(
        format_month("as_of").alias("as_of_month"), *ranked.columns[1:]
    )
