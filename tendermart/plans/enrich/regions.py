"""Normalize and fill regions for deals and companies. Under half of deals have one at ingestion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.measures import round_to_double
from tendermart.functions.text import (
    lookup_first_match,
    lookup_value,
    build_search_text,
)
from tendermart.operators.joins import lookup_join, conditional_lookup_join, union_all
from tendermart.sources.settings import Regions
from tendermart.sources.warehouse import PostMergeStep, Warehouse


def standard_region(regions: Regions, column: Column | str = "region") -> Column:
    """Map a region to its standard name, leaving unknown spellings unchanged."""
    return F.coalesce(lookup_value(column, regions.standard_names), column)


def needs_normalization(regions: Regions) -> Column:
    """Return a predicate for rows whose region ``standard_region`` would change."""
    return standard_region(regions) != F.col("region")


def spelling_usage(tables: dict[str, DataFrame], regions: Regions) -> DataFrame:
    """Count rows per table and region spelling, with the name each spelling normalizes to."""
    counts = union_all(
        df.filter("region IS NOT NULL")
        .groupBy(F.lit(name).alias("table_name"), F.expr("region AS stored_region"))
        .agg(F.expr("count(*) AS row_count"))
        for name, df in tables.items()
    )
    standard_name = lookup_value("stored_region", regions.standard_names)
    return counts.withColumn("standard", standard_name).selectExpr(
        "table_name",
        "stored_region",
        "coalesce(standard, stored_region) AS region",
        "row_count",
        "standard IS NOT NULL AS is_known",
    )


def _provider_regions(companies: DataFrame) -> DataFrame:
    companies_with_region = companies.filter("region IS NOT NULL")
    return companies_with_region.selectExpr("stir AS provider_stir", "region AS _home")


def fill_regions(deals: DataFrame, companies: DataFrame, regions: Regions) -> DataFrame:
    """Resolve each deal's standard ``region`` and record its source in ``filled_by``.

    Sources in fallback order are the deal ('own'), its provider ('provider') and a place name in
    its text fields ('text'), otherwise 'none'. Text is searched only if the first two have no
    region. A previously filled deal keeps its region and source.
    """
    provider_regions = _provider_regions(companies)
    region_source = """CASE
        WHEN region IS NOT NULL THEN coalesce(filled_by, 'own')
        WHEN _home IS NOT NULL THEN 'provider'
        WHEN _region IS NOT NULL THEN 'text'
        ELSE 'none'
    END"""
    text_region = lookup_first_match(
        build_search_text("customer_name", "deal_description"), regions.places
    )
    known_region = standard_region(regions, F.coalesce("region", "_home"))
    return (
        conditional_lookup_join(
            "region IS NULL",
            deals,
            provider_regions,
            "provider_stir",
            spread_by="deal_id",
        )
        .withColumn("_region", F.coalesce(known_region, text_region))
        .withColumns({"filled_by": F.expr(region_source), "region": F.expr("_region")})
        .select(*deals.columns)
    )


def make_region_filler(warehouse: Warehouse) -> PostMergeStep:
    """Build a post-merge step that runs ``fill_regions`` against the current companies snapshot."""
    fill = partial(
        fill_regions, companies=warehouse.companies, regions=warehouse.regions
    )
    return PostMergeStep(
        fill,
        F.isnull("region")
        | F.isnull("filled_by")
        | needs_normalization(warehouse.regions),
    )


def deals_to_fill(
    deals: DataFrame, companies: DataFrame, regions: Regions, *, new_spellings: bool
) -> DataFrame:
    """Return the id and date of the deals that ``fill_regions`` would change.

    Without ``new_spellings`` since the last fill, normalization and text matching cannot change an
    already processed deal. Only newly loaded deals and those whose provider now has a region
    qualify, and finding them requires no text scan.
    """
    key_columns = ["deal_id", "deal_date"]
    is_unprocessed = F.isnull("filled_by")
    unresolved = deals.filter("filled_by = 'none'")
    if new_spellings:
        outdated = deals.filter(is_unprocessed | needs_normalization(regions))
        resolved = fill_regions(unresolved, companies, regions).filter(
            "region IS NOT NULL"
        )
    else:
        outdated = deals.filter(is_unprocessed)
        awarded = unresolved.filter("provider_stir IS NOT NULL").select(
            *key_columns, "provider_stir"
        )
        resolved = lookup_join(
            awarded,
            _provider_regions(companies),
            "provider_stir",
            "deal_id",
            how="left_semi",
        )
    return outdated.select(key_columns).union(resolved.select(key_columns))


def coverage(before: DataFrame, after: DataFrame, regions: Regions) -> DataFrame:
    """Summarize region coverage and the deals updated per source between two snapshots, in one row.

    Counts from ``before`` are subtracted from those of ``after``, avoiding a row-level join.
    """
    baseline = before.select(
        F.expr("-1 AS sign"), "filled_by", needs_normalization(regions).alias("renamed")
    )
    counts = union_all(
        [baseline, after.selectExpr("1 AS sign", "filled_by")]
    ).selectExpr(
        "count_if(sign = 1) AS total_tenders",
        "count_if(renamed) AS normalized",
        "coalesce(sum(IF(filled_by = 'provider', sign, 0)), 0) AS from_provider",
        "coalesce(sum(IF(filled_by = 'text', sign, 0)), 0) AS from_text",
        "count_if(sign = 1 AND filled_by = 'none') AS still_null",
    )
    coverage_pct = F.expr(
        "coalesce(try_divide((total_tenders - still_null) * 100.0, total_tenders), 0)"
    )
    return counts.select(
        "total_tenders",
        "normalized",
        "from_provider",
        "from_text",
        F.expr("normalized + from_provider + from_text AS total_changed"),
        "still_null",
        round_to_double(coverage_pct, 1).alias("coverage_pct"),
    )
