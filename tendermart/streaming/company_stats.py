"""Per-winner statistics over a rolling lookback window that advances as pages arrive.

Deals are pre-aggregated by winner and day. Each micro-batch applies deltas to those totals and
recomputes statistics for the affected winners. All winners are recomputed only when the report
day advances, and then from the daily totals rather than from individual deals.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tendermart.functions.dates import to_utc_date
from tendermart.functions.measures import discount, or_zero, round_to_double
from tendermart.operators.joins import union_all
from tendermart.scope import Lookback
from tendermart.sources.schemas import TABLES
from tendermart.sources.warehouse import Warehouse
from tendermart.streaming.contributions import (
    merge_contributions,
    initialize_contributions,
)
from tendermart.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    read_landing_stream,
    start,
)

START_DAY = date(2026, 3, 1)

_CONTRIBUTIONS_TABLE = "stats_contributions"
_DAILY_TOTALS_TABLE = "live_winner_days"
_STATS_TABLE = "live_company_stats"
_LATEST_REPORT_DAY = "live_report_day"
_SUM_COLUMNS = ("deals", "volume", "discounted", "discount_sum")


def _update_daily_totals(warehouse: Warehouse, signed_deals: DataFrame) -> None:
    exact_discount = discount().cast(
        TABLES[_DAILY_TOTALS_TABLE].columns["discount_sum"]
    )
    deltas = signed_deals.withColumn("discount", exact_discount).selectExpr(
        "stir",
        "deal_date",
        "sign AS deals",
        "sign * deal_cost AS volume",
        "IF(discount IS NULL, 0, sign) AS discounted",
        "IF(sign > 0, discount, -discount) AS discount_sum",
    )

    def apply_deltas(daily_totals: DataFrame) -> DataFrame:
        grouped = union_all([daily_totals, deltas]).groupBy("stir", "deal_date")
        return grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).filter(
            "deals > 0"
        )

    warehouse.update(_DAILY_TOTALS_TABLE, signed_deals, apply_deltas)


def _aggregate_company_stats(
    daily_totals: DataFrame, lookback: Lookback, initial_lookback: Lookback
) -> DataFrame:
    window_filter = f"FILTER (WHERE deal_date >= DATE '{lookback.first_day}')"
    initial_start, current_start = (
        f"DATE '{window.first_day}'" for window in (initial_lookback, lookback)
    )
    is_expired = f"deal_date >= {initial_start} AND deal_date < {current_start}"
    mean_discount = F.expr(
        f"try_divide(sum(discount_sum) {window_filter}, sum(discounted) {window_filter})"
    )
    return daily_totals.groupBy("stir").agg(
        F.lit(lookback.report_day).alias("report_day"),
        F.expr(f"zeroifnull(sum(deals) {window_filter}) AS total_wins"),
        or_zero(F.expr(f"sum(volume) {window_filter}")).alias("total_contract_value"),
        round_to_double(mean_discount, 2).alias("avg_discount_pct"),
        F.expr(f"min(deal_date) {window_filter} AS first_tender_date"),
        F.expr(f"max(deal_date) {window_filter} AS last_tender_date"),
        F.expr(f"sum(IF({is_expired}, deals, 0)) AS expired"),
    )


def _filter_deals_with_winner(signed_deals: DataFrame) -> DataFrame:
    return signed_deals.withColumnRenamed("provider_stir", "stir").filter(
        "stir IS NOT NULL"
    )


def start_company_stats(
    warehouse: Warehouse, initial_lookback: Lookback, trigger: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Start a stream that maintains ``live_company_stats``.

    The report day starts at that of ``initial_lookback``, advances to the latest page fetch date,
    and is committed with the tables. ``expired`` counts the deals that have aged out of the
    lookback window since the start.
    """

    def get_report_day(batch_warehouse: Warehouse) -> date:
        return date.fromisoformat(
            batch_warehouse.noted(_LATEST_REPORT_DAY)
            or str(initial_lookback.report_day)
        )

    def compute_stats(daily_totals: DataFrame, report_day: date) -> DataFrame:
        return _aggregate_company_stats(
            daily_totals,
            replace(initial_lookback, report_day=report_day),
            initial_lookback,
        )

    def advance_report_day(batch_warehouse: Warehouse, report_day: date) -> None:
        batch_warehouse.replace(
            _STATS_TABLE,
            compute_stats(batch_warehouse.read(_DAILY_TOTALS_TABLE), report_day),
        )
        batch_warehouse.note(_LATEST_REPORT_DAY, str(report_day))

    def process_batch(batch_warehouse: Warehouse, pages: DataFrame) -> None:
        signed_deals = batch_warehouse.stage(
            _filter_deals_with_winner(
                merge_contributions(batch_warehouse, _CONTRIBUTIONS_TABLE, pages)
            )
        )
        _update_daily_totals(batch_warehouse, signed_deals)
        report_day, (last_fetch_date,) = (
            get_report_day(batch_warehouse),
            pages.agg(F.max(to_utc_date("fetched_at"))).first(),
        )
        if last_fetch_date and last_fetch_date > report_day:
            advance_report_day(batch_warehouse, last_fetch_date)
        else:
            winners = signed_deals.select("stir").distinct()
            updated_stats = compute_stats(
                batch_warehouse.read_keys(_DAILY_TOTALS_TABLE, signed_deals).join(
                    winners, "stir", "left_semi"
                ),
                report_day,
            )
            batch_warehouse.update(
                _STATS_TABLE,
                signed_deals,
                lambda existing_df: union_all(
                    [existing_df.join(winners, "stir", "left_anti"), updated_stats]
                ),
            )
        batch_warehouse.commit()

    if not warehouse.has_written(_DAILY_TOTALS_TABLE):
        _update_daily_totals(
            warehouse,
            _filter_deals_with_winner(
                initialize_contributions(warehouse, _CONTRIBUTIONS_TABLE)
            ),
        )
    advance_report_day(
        warehouse, max(get_report_day(warehouse), initial_lookback.report_day)
    )
    warehouse.commit()
    pages = read_landing_stream(warehouse, "deal_pages", trigger)
    return start(warehouse, "company_stats", pages, process_batch, trigger)
