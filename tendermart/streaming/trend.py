"""Streaming monthly trend, built from daily totals updated incrementally as deals arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tendermart.functions.dates import format_month
from tendermart.functions.measures import or_zero
from tendermart.scope import Lookback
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

_CONTRIBUTIONS_TABLE = "trend_contributions"
_DAILY_TOTALS_TABLE = "live_daily_totals"


def _aggregate_totals(df: DataFrame, group_key: Column | str) -> DataFrame:
    totals_df = df.groupBy(group_key).agg(
        F.expr("sum(tenders) AS tenders"), or_zero(F.sum("volume")).alias("volume")
    )
    return totals_df.filter("tenders > 0")


def _update_daily_totals(warehouse: Warehouse, signed_deals_df: DataFrame) -> None:
    deltas_df = signed_deals_df.selectExpr(
        "deal_date", "sign AS tenders", "sign * deal_cost AS volume"
    )
    warehouse.replace(
        _DAILY_TOTALS_TABLE,
        _aggregate_totals(
            warehouse.read(_DAILY_TOTALS_TABLE).unionByName(deltas_df), "deal_date"
        ),
    )


def _publish_monthly_trend(warehouse: Warehouse, lookback: Lookback) -> None:
    daily_totals_df = lookback.now().recent(warehouse.read(_DAILY_TOTALS_TABLE))
    warehouse.replace(
        "live_monthly_trend",
        _aggregate_totals(
            daily_totals_df, format_month("deal_date").alias("deal_month")
        ),
    )
    warehouse.commit()


def start_trend(
    warehouse: Warehouse, lookback: Lookback, trigger_config: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Refresh ``live_monthly_trend`` for the lookback window and start a stream to update it."""

    def process_batch(current_warehouse: Warehouse, pages_df: DataFrame) -> None:
        _update_daily_totals(
            current_warehouse,
            merge_contributions(current_warehouse, _CONTRIBUTIONS_TABLE, pages_df),
        )
        _publish_monthly_trend(current_warehouse, lookback)

    if not warehouse.has_written(_DAILY_TOTALS_TABLE):
        _update_daily_totals(
            warehouse, initialize_contributions(warehouse, _CONTRIBUTIONS_TABLE)
        )
    _publish_monthly_trend(warehouse, lookback)
    pages_df = read_landing_stream(warehouse, "deal_pages", trigger_config)
    return start(warehouse, "monthly_trend", pages_df, process_batch, trigger_config)
