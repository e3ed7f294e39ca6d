"""Company profile sections, computed for a single company or for all companies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.functions.measures import MONEY_TOTAL_TYPE, discount_pct, or_zero
from tendermart.operators.ranking import with_global_row_number, top_n_per_group
from tendermart.plans.enrich.stats import STAT_COLUMNS, with_stats_and_regions
from tendermart.plans.reports.market import monthly_totals, union_sections, totals_by
from tendermart.plans.reports.ratings import compute_category_breakdown
from tendermart.scope import Lookback

PROFILE_SECTION_ROWS = 10

# The (label, quantity, amount) expressions that map each section to the combined table's schema.
_SECTION_SUMMARY_COLUMNS = {
    "info": ("canonical_name", "total_wins", "total_contract_value"),
    "contracts": ("deal_id", "participants_count", "deal_cost"),
    "categories": ("category_code", "ratings", "earned"),
    "indicators": ("criterion_code", "1", "earned_points"),
    "months": ("deal_month", "tenders", "volume"),
    "customers": ("customer_name", "tenders", "volume"),
}


def top_contracts(deals: DataFrame, limit: int = PROFILE_SECTION_ROWS) -> DataFrame:
    """Return each winner's top deals by cost. Null costs sort first."""
    awarded_deals = deals.filter("provider_stir IS NOT NULL")
    sort_order = [F.desc_nulls_first("deal_cost"), "deal_id"]
    return top_n_per_group(awarded_deals, "provider_stir", sort_order, limit).select(
        "provider_stir",
        "place",
        "deal_id",
        "deal_date",
        "customer_name",
        "deal_description",
        "start_cost",
        "deal_cost",
        discount_pct().cast("double").alias("discount_pct"),
        "participants_count",
    )


def top_customers(deals: DataFrame, limit: int = PROFILE_SECTION_ROWS) -> DataFrame:
    """Return each winner's top customers by deal count."""
    customer_totals = totals_by(
        deals.filter("provider_stir IS NOT NULL"), "provider_stir", "customer_name"
    )
    sort_order = [F.desc("tenders"), F.asc_nulls_last("customer_name")]
    return top_n_per_group(customer_totals, "provider_stir", sort_order, limit).select(
        "provider_stir", "place", "customer_name", "tenders", "volume"
    )


def monthly_activity(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the monthly deal count and volume for each winner in the companies table."""
    monthly = monthly_totals(deals.withColumnRenamed("provider_stir", "stir"), "stir")
    return monthly.join(companies, "stir").select(
        "stir",
        "deal_month",
        "canonical_name",
        "tenders",
        or_zero("volume").alias("volume"),
    )


def profile(
    stir: str,
    companies: DataFrame,
    deals: DataFrame,
    indicators: DataFrame,
    lookback: Lookback,
) -> dict[str, DataFrame]:
    """Build a company's six sections: info, contracts, categories, indicators, months, customers.

    All sections are empty if the company is not in the companies table.
    """
    company = companies.filter(F.col("stir") == stir)
    company_exists = F.lit(not company.isEmpty())
    deals = deals.filter(company_exists & (F.col("provider_stir") == stir))
    indicators = indicators.filter(company_exists & (F.col("company_stir") == stir))
    indicator_details = indicators.select(
        "category_code",
        "category_name",
        "display_order",
        "criterion_code",
        "indicator_name",
        "rating_date",
        "raw_value",
        "earned_points",
        "max_points",
    )
    monthly = monthly_totals(lookback.recent(deals)).withColumn(
        "volume", or_zero("volume")
    )
    return {
        "info": with_stats_and_regions(company, deals, lookback).selectExpr(
            "1 AS place",
            "stir",
            "canonical_name",
            "region",
            "rating_letter",
            "rating_score",
            *STAT_COLUMNS,
            "employee_count",
            "specialist_count",
            "active_regions",
            "source",
        ),
        "contracts": top_contracts(deals).drop("provider_stir"),
        "categories": with_global_row_number(
            compute_category_breakdown(indicators).drop("company_stir"),
            ["display_order", "category_code"],
        ),
        "indicators": with_global_row_number(
            indicator_details, ["display_order", "criterion_code", "rating_date"]
        ),
        "months": with_global_row_number(monthly, ["deal_month"]),
        "customers": top_customers(deals).drop("provider_stir"),
    }


def profile_as_table(sections: dict[str, DataFrame]) -> DataFrame:
    """Union the ``profile`` sections into one DataFrame with label, quantity and amount columns."""
    return union_sections(
        {
            name: sections[name].selectExpr(
                "place",
                f"string({label}) AS label",
                f"bigint({quantity}) AS quantity",
                f"CAST({amount} AS {MONEY_TOTAL_TYPE}) AS amount",
            )
            for name, (label, quantity, amount) in _SECTION_SUMMARY_COLUMNS.items()
        }
    )
