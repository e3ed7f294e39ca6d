"""Entry points for the enrichment job and its individual steps.

Those that write use ``warehouse_dir``, continuing from its existing state, or default to a new
directory under ``spark.checkpoint.dir``. The others are dry runs that only return a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.plans.enrich import job, keyword_audit, regions, stats
from tendermart.plans.enrich.classify import (
    AUDIT_COLUMNS,
    classify,
    service_firm_winners,
    type_distribution,
)
from tendermart.scope import LAST_THREE_YEARS, LAST_YEAR, Lookback
from tendermart.sources.warehouse import Warehouse


def _filled_deals(warehouse: Warehouse) -> DataFrame:
    return regions.fill_regions(warehouse.deals, warehouse.companies, warehouse.regions)


def _classified_company_stats(warehouse: Warehouse, lookback: Lookback) -> DataFrame:
    classified = classify(warehouse.companies, warehouse.keywords)
    return stats.with_tender_stats(classified, warehouse.deals, lookback)


def audit_keyword_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's matches and the impact of removing it, before a list is edited.

    Deals come from the landed records, and companies are classified from their stored type. A sole
    hit is a record that no other keyword in the list matches. It is decisive if it changes the
    deal's acceptance or the company's type.
    """
    return keyword_audit.keyword_effects(Warehouse(spark, data_dir))


def classify_companies(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify contractors and service firms by name keywords and ratings, and write the types.

    Run this on its own after changing a keyword list. Counts per type are written to type_counts.
    """
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    before = warehouse.companies
    warehouse.replace("companies", classify(before, warehouse.keywords))
    types = warehouse.companies.select("stir", "company_type")
    counts = types.groupBy("company_type").agg(F.expr("count(*) AS company_count"))
    warehouse.report("type_counts", counts)
    warehouse.commit()
    return (
        before.selectExpr("stir", "company_type AS previous_type")
        .join(types, "stir")
        .withColumn("changed", F.expr("company_type IS DISTINCT FROM previous_type"))
    )


def company_type_distribution(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Count companies, recent winners and reclassified companies per type, for auditing."""
    return type_distribution(
        _classified_company_stats(Warehouse(spark, data_dir), lookback)
    )


def non_contractor_winners(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """List the service firms with the most wins, where misclassification would affect rankings."""
    warehouse = Warehouse(spark, data_dir)
    winners = _classified_company_stats(warehouse, lookback).filter("total_wins > 0")
    return service_firm_winners(warehouse.stage(winners.select(*AUDIT_COLUMNS)))


def normalize_regions(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write standard region names to deals and companies, and report unknown spellings."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    original_tables = {
        name: warehouse.read(name) for name in ("tender_results", "companies")
    }
    job.store_standard_regions(warehouse)
    warehouse.commit()
    return regions.spelling_usage(original_tables, warehouse.regions)


def fill_tender_regions(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each deal's standard region, falling back to its provider's, then to a text match."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    job.store_filled_deals(warehouse)
    warehouse.commit()
    return warehouse.deals.select("deal_id", "region", "filled_by")


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many deals each region source would update, and the resulting coverage."""
    warehouse = Warehouse(spark, data_dir)
    return regions.coverage(
        warehouse.deals, _filled_deals(warehouse), warehouse.regions
    )


def company_tender_stats(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Compute every company's wins, value, mean discount and first and last win in the lookback."""
    warehouse = Warehouse(spark, data_dir)
    return stats.with_tender_stats(
        warehouse.companies.select("stir"), warehouse.deals, lookback
    )


def company_stats_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_THREE_YEARS,
    window_months: int = LAST_YEAR.months,
) -> DataFrame:
    """Backfill winners' trailing wins, value and rank for each complete month of the lookback."""
    first_month, end = lookback.whole_months
    return stats.stats_history(
        Warehouse(spark, data_dir).deals, first_month, end, window_months
    )


def enrichment_change_counts(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Report how many rows each enrichment step would update, without writing anything."""
    warehouse = Warehouse(spark, data_dir)
    filled_deals = _filled_deals(warehouse)
    region_changes = regions.coverage(warehouse.deals, filled_deals, warehouse.regions)
    # The counts don't depend on which regions a company is active in, so unfilled deals suffice.
    enriched = job.enriched_companies(warehouse, warehouse.deals, lookback)
    return job.change_counts(enriched, region_changes)


def enrich_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Classify companies, fill regions and recompute all statistics; return the companies."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    job.enrich(warehouse, lookback)
    return warehouse.companies.select(
        "stir",
        "company_type",
        "region",
        *stats.STAT_COLUMNS,
        "active_regions",
        "source",
    )
