"""Entry points for the streaming jobs.

Each processes the files available in ``data_dir`` and returns the table it maintains. When called
again with the same ``warehouse_dir``, it resumes from its checkpoint. If ``pace`` sets a trigger
interval, it runs until stopped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tendermart.plans.enrich.stats import STAT_COLUMNS
from tendermart.plans.ingest.queries import LISTED_COMPANY_COLUMNS
from tendermart.plans.ingest.sheets import join_criteria
from tendermart.scope import (
    BIG_TENDER_COST,
    FOCUS_STIR,
    LAST_HALF_YEAR,
    LAST_YEAR,
    Lookback,
)
from tendermart.sources.schemas import DEAL_COLUMNS
from tendermart.sources.warehouse import Warehouse
from tendermart.streaming import alerts, company_stats, loads, progress, trend
from tendermart.streaming.runner import CATCH_UP, TriggerConfig


def _await_final_warehouse(query: StreamingQuery, warehouse: Warehouse) -> Warehouse:
    """Wait for the query to terminate, then reopen the warehouse at its latest version."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return Warehouse(warehouse.spark, warehouse.folder, warehouse.input_dir)


def stream_ingest_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Update the deal and company tables as deal pages arrive."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    return _await_final_warehouse(
        loads.start_deal_load(warehouse, pace), warehouse
    ).deals.select(*DEAL_COLUMNS)


def stream_company_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Update company names, regions and ratings as rating listing pages arrive."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    final_warehouse = _await_final_warehouse(
        loads.start_listing_load(warehouse, pace), warehouse
    )
    return final_warehouse.companies.select(*LISTED_COMPANY_COLUMNS)


def stream_rating_details(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Update the ratings table as sheets arrive and return the ratings sourced from sheets."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    final_warehouse = _await_final_warehouse(
        loads.start_sheet_load(warehouse, pace), warehouse
    )
    sheet_ratings = final_warehouse.read("company_ratings").filter(
        "last_position IS NOT NULL"
    )
    return join_criteria(sheet_ratings, final_warehouse.read("rating_criteria")).select(
        "company_stir",
        "code",
        "rating_date",
        "raw_value",
        "earned_points",
        "max_points",
        "last_position.response_id",
    )


def stream_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    lookback: Lookback = LAST_YEAR,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Update the monthly tender count and volume as new and corrected deals arrive."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    query = trend.start_trend(warehouse, lookback, pace)
    return _await_final_warehouse(query, warehouse).read("live_monthly_trend")


def stream_rolling_company_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    start_day: date = company_stats.START_DAY,
    months: int = LAST_YEAR.months,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Update each winner's statistics as deals arrive and old ones age out of the window."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    query = company_stats.start_company_stats(
        warehouse, Lookback(start_day, months), pace
    )
    return (
        _await_final_warehouse(query, warehouse)
        .read("live_company_stats")
        .select("stir", "report_day", *STAT_COLUMNS, "expired")
    )


def stream_big_tender_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    focus: str = FOCUS_STIR,
    lookback: Lookback = LAST_HALF_YEAR,
    min_cost: int = BIG_TENDER_COST,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Emit one alert for each large tender in the capital as deals are stored."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    query = alerts.start_alerts(warehouse, focus, lookback, min_cost, pace)
    return _await_final_warehouse(query, warehouse).read("big_tender_alerts")


def stream_ingest_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP,
) -> DataFrame:
    """Track hourly metrics per collection run: pages, malformed pages, records and last page."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    return _await_final_warehouse(
        progress.start_progress(warehouse, pace), warehouse
    ).read("ingest_progress")
