"""Entry points for the modelling jobs.

Predictive models hold out the latest data and return actuals alongside predictions, so every run
also serves as a model evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendermart.plans.models import (
    company_types,
    discounts,
    forecast,
    recommend,
    segments,
)
from tendermart.plans.reports.ratings import read_rated_indicators
from tendermart.scope import LAST_FOUR_YEARS, LAST_HALF_YEAR, Lookback
from tendermart.sources.warehouse import Warehouse


def learn_company_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict types from labelled companies to find service firms that keyword rules miss."""
    warehouse = Warehouse(spark, data_dir)
    return company_types.predict_types(warehouse.companies, warehouse.deals)


def predict_deal_discounts(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_HALF_YEAR
) -> DataFrame:
    """Predict winning discounts for deals in the lookback window, training on earlier deals."""
    return discounts.predict_discounts(
        Warehouse(spark, data_dir).deals, lookback.first_day
    )


def segment_rated_companies(
    spark: SparkSession, data_dir: str, *, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster rated companies by category scores to form peer groups for comparison."""
    warehouse = Warehouse(spark, data_dir)
    return segments.segment(
        read_rated_indicators(warehouse), warehouse.categories, count
    )


def recommend_target_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_HALF_YEAR,
    limit: int = recommend.MAX_SUGGESTIONS,
) -> DataFrame:
    """Recommend new buyers to each provider from deals before the lookback, and flag hits."""
    deals = Warehouse(spark, data_dir).deals
    return recommend.backtest_suggestions(deals, lookback.first_day, limit)


def forecast_monthly_tenders(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_FOUR_YEARS,
    horizon: int = forecast.HORIZON,
) -> DataFrame:
    """Forecast regional tender counts for the lookback's last complete months from earlier ones.

    To forecast future months, set the report date ``horizon`` months ahead.
    """
    first_month, _ = lookback.whole_months
    deals = Warehouse(spark, data_dir).deals
    return forecast.forecast_tenders(
        deals, first_month, lookback.months - horizon, horizon
    )
