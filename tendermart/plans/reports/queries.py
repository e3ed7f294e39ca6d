"""Report entry points.

``data_dir`` is a directory of input tables or a warehouse written by the jobs. Reports use the
stored company types and regions unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tendermart.operators.sizes import repartition_small_input
from tendermart.plans.enrich.classify import classify
from tendermart.plans.enrich.regions import fill_regions
from tendermart.plans.enrich.stats import (
    has_current_stats,
    get_company_stats,
    with_tender_stats,
)
from tendermart.plans.reports import comparison, market, profiles, rankings, ratings
from tendermart.scope import (
    BIG_TENDER_COST,
    FOCUS_STIR,
    LAST_FOUR_YEARS,
    LAST_HALF_YEAR,
    LAST_YEAR,
    PEER_STIRS,
    PIVOT_PEER_STIRS,
    Lookback,
    filter_by_date_range,
)
from tendermart.sources.warehouse import Warehouse

COMPARED_STIRS = tuple(sorted([FOCUS_STIR, *PEER_STIRS]))
WATCHED_TERMS = ("granit", "ГРАНИТ", "ko'prik", "n_r%usta")


def _recent_deals(spark: SparkSession, data_dir: str, lookback: Lookback) -> DataFrame:
    return lookback.recent(Warehouse(spark, data_dir).deals)


def _indicators(warehouse: Warehouse, latest_only: bool = False) -> DataFrame:
    indicators = ratings.read_rated_indicators(warehouse)
    return ratings.latest_only(indicators) if latest_only else indicators


def market_summary(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Return key market metrics for all time and for the lookback window."""
    return market.summary(Warehouse(spark, data_dir).deals, lookback)


def monthly_trend(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Aggregate recent tender count and volume by month."""
    return market.in_whole_money(
        market.monthly_totals(_recent_deals(spark, data_dir, lookback))
    )


def regional_distribution(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Rank regions by recent tender volume."""
    return market.in_whole_money(
        market.region_totals(_recent_deals(spark, data_dir, lookback))
    )


def top_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_YEAR,
    limit: int = market.TOP_CUSTOMERS,
) -> DataFrame:
    """List the top customers by recently awarded volume."""
    deals = _recent_deals(spark, data_dir, lookback)
    return market.in_whole_money(market.top_customers_by_volume(deals, limit))


def capital_top_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_YEAR,
    limit: int = market.TOP_CUSTOMERS,
) -> DataFrame:
    """List the top customers by recent volume in the capital and its province."""
    warehouse = Warehouse(spark, data_dir)
    deals = lookback.recent(warehouse.deals).filter(warehouse.keywords.in_capital())
    return market.in_whole_money(market.top_customers_by_volume(deals, limit))


def market_overview_sections(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> dict[str, DataFrame]:
    """Return the market overview as four DataFrames: totals, regions, months and top customers."""
    return market.overview(_recent_deals(spark, data_dir, lookback))


def market_overview_report(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Combine the four market overview sections into one table."""
    return market.overview_as_table(
        market_overview_sections(spark, data_dir, lookback=lookback)
    )


def recent_tenders(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """List all recent tenders with their discount and the winner's canonical name and rating."""
    warehouse = Warehouse(spark, data_dir)
    return market.tender_list(lookback.recent(warehouse.deals), warehouse.companies)


def big_capital_tenders(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_HALF_YEAR,
    min_cost: int = BIG_TENDER_COST,
    limit: int = market.TOP_BIG_TENDERS,
) -> DataFrame:
    """List the largest recent tenders in the capital with each winner's rating."""
    warehouse = Warehouse(spark, data_dir)
    large_deals = market.filter_large_capital_deals(
        lookback.recent(warehouse.deals), warehouse.keywords, min_cost
    )
    return market.largest_tenders(large_deals, warehouse.companies, limit)


def wins_by_rating_letter(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_YEAR,
    min_cost: int = BIG_TENDER_COST,
) -> DataFrame:
    """Break down recent wins by rating letter, separating large tenders from the rest."""
    warehouse = Warehouse(spark, data_dir)
    return market.wins_by_letter(
        lookback.recent(warehouse.deals), warehouse.companies, min_cost
    )


def seasonal_profile(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_FOUR_YEARS
) -> DataFrame:
    """Compute tender seasonality per region, after filling missing regions.

    Only complete months are included; a lookback of whole years weights calendar months equally.
    """
    warehouse = Warehouse(spark, data_dir)
    deals = filter_by_date_range(warehouse.deals, *lookback.whole_months)
    return market.regional_seasonality(
        fill_regions(deals, warehouse.companies, warehouse.regions)
    )


def approx_unique_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct winner and customer counts per month, per year and overall, in one pass."""
    return market.approx_distinct_parties(Warehouse(spark, data_dir).deals)


def approx_deal_cost_quantiles(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Estimate deal cost quantiles per region, since outliers skew the mean."""
    return market.cost_quantiles(_recent_deals(spark, data_dir, lookback))


def top_contractors(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_YEAR,
    focus: str = FOCUS_STIR,
    limit: int = rankings.TOP_CONTRACTORS,
) -> DataFrame:
    """Rank contractors by recent wins, flagging the focus company and those in the capital."""
    warehouse = Warehouse(spark, data_dir)
    company_stats = get_company_stats(warehouse, lookback)
    return rankings.get_top_contractors(company_stats, warehouse.keywords, focus, limit)


def contractor_highlights(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_YEAR,
    focus: str = FOCUS_STIR,
    limit: int = rankings.TOP_CONTRACTORS,
) -> DataFrame:
    """Return the top contractors for display, with formatted amounts and rating bands."""
    contractors = top_contractors(
        spark, data_dir, lookback=lookback, focus=focus, limit=limit
    )
    return rankings.format_top_contractors(contractors)


def capital_competitors(
    spark: SparkSession, data_dir: str, *, limit: int = rankings.TOP_CONTRACTORS
) -> DataFrame:
    """Rank contractors by all-time wins in the capital and its province."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.get_top_capital_contractors(
        warehouse.deals, warehouse.companies, warehouse.keywords, limit
    )


def regional_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback: Lookback = LAST_YEAR,
    limit: int = rankings.TOP_CONTRACTORS,
) -> DataFrame:
    """Rank contractors per region, after classifying companies and filling missing regions."""
    warehouse = Warehouse(spark, data_dir)
    deals = fill_regions(
        lookback.recent(warehouse.deals), warehouse.companies, warehouse.regions
    )
    company_types = classify(warehouse.companies, warehouse.keywords).select(
        "stir", "company_type"
    )
    return rankings.get_top_contractors_by_region(
        deals, warehouse.stage(company_types), limit
    )


def company_leaderboard(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Rank all recent winners by wins, by volume and by rating."""
    return rankings.build_leaderboard(
        get_company_stats(Warehouse(spark, data_dir), lookback)
    )


def company_position(
    spark: SparkSession,
    data_dir: str,
    *,
    stir: str = FOCUS_STIR,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Return contractor ranks by wins, volume and rating for a company and the top contractors."""
    return rankings.position(
        get_company_stats(Warehouse(spark, data_dir), lookback), stir
    )


def search_companies(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] | str = WATCHED_TERMS,
    lookback: Lookback = LAST_YEAR,
    limit: int = rankings.TOP_MATCHES,
) -> DataFrame:
    """Search current and former company names by substring; ``%`` and ``_`` are wildcards."""
    terms = [terms] if isinstance(terms, str) else terms
    warehouse = Warehouse(spark, data_dir)
    companies = repartition_small_input(warehouse.companies, "stir")
    if not has_current_stats(warehouse, lookback):
        companies = with_tender_stats(companies, warehouse.deals, lookback)
    return rankings.search(companies, terms, limit)


def opportunity_metrics(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Return each company's gap to the target score, its volume and 1% of market volume."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.compute_opportunities(
        warehouse.companies, lookback.recent(warehouse.deals)
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company count and score range per rating letter."""
    return ratings.compute_rating_distribution(Warehouse(spark, data_dir).companies)


def rated_participation(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Count highly rated companies, and those with recent wins, per rating letter."""
    return ratings.compute_participation_by_rating(
        get_company_stats(Warehouse(spark, data_dir), lookback)
    )


def rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's score percentile among all rated companies."""
    return ratings.compute_score_percentiles(Warehouse(spark, data_dir).companies)


def rating_breakdown(
    spark: SparkSession, data_dir: str, *, latest_only: bool = False
) -> DataFrame:
    """Return each company's earned and possible points per rating category."""
    return ratings.compute_category_breakdown(
        _indicators(Warehouse(spark, data_dir), latest_only)
    ).drop("ratings")


def best_rated_benchmark(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = ratings.BENCHMARK_COMPANIES,
    latest_only: bool = False,
) -> DataFrame:
    """Average the category points of the top-rated companies."""
    warehouse = Warehouse(spark, data_dir)
    return ratings.benchmark(
        _indicators(warehouse, latest_only), warehouse.companies, limit
    )


def rating_vs_benchmark(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = ratings.BENCHMARK_COMPANIES,
    latest_only: bool = False,
) -> DataFrame:
    """Label each company's categories strong, weak or neutral against the top-rated benchmark."""
    warehouse = Warehouse(spark, data_dir)
    return ratings.compare_to_benchmark(
        _indicators(warehouse, latest_only), warehouse.companies, limit
    )


def rating_indicator_detail(
    spark: SparkSession, data_dir: str, *, latest_only: bool = False
) -> DataFrame:
    """List each company's individual indicators by category and weight."""
    return ratings.list_company_indicators(
        _indicators(Warehouse(spark, data_dir), latest_only)
    )


def competitiveness_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = ratings.TOP_GAPS,
    latest_only: bool = False,
) -> DataFrame:
    """List each company's competitiveness indicators with the largest point gaps."""
    return ratings.get_top_rating_gaps(
        _indicators(Warehouse(spark, data_dir), latest_only), limit=limit
    )


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each company's points between consecutive rating dates."""
    return ratings.compute_sheet_changes(
        Warehouse(spark, data_dir).read("company_ratings")
    )


def company_top_contracts(
    spark: SparkSession, data_dir: str, *, limit: int = profiles.PROFILE_SECTION_ROWS
) -> DataFrame:
    """List the largest contracts of every company."""
    return profiles.top_contracts(Warehouse(spark, data_dir).deals, limit)


def company_top_customers(
    spark: SparkSession, data_dir: str, *, limit: int = profiles.PROFILE_SECTION_ROWS
) -> DataFrame:
    """List each company's most frequent customers."""
    return profiles.top_customers(Warehouse(spark, data_dir).deals, limit)


def company_monthly_activity(
    spark: SparkSession, data_dir: str, *, lookback: Lookback = LAST_YEAR
) -> DataFrame:
    """Aggregate each company's recent wins and volume by month."""
    warehouse = Warehouse(spark, data_dir)
    return profiles.monthly_activity(
        lookback.recent(warehouse.deals), warehouse.companies
    )


def company_profile_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    stir: str = FOCUS_STIR,
    lookback: Lookback = LAST_YEAR,
) -> dict[str, DataFrame]:
    """Return a company's profile as six DataFrames, each with all its descriptive columns."""
    warehouse = Warehouse(spark, data_dir)
    return profiles.profile(
        stir, warehouse.companies, warehouse.deals, _indicators(warehouse), lookback
    )


def company_profile_report(
    spark: SparkSession,
    data_dir: str,
    *,
    stir: str = FOCUS_STIR,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Combine the six sections of a company's profile into one table."""
    sections = company_profile_sections(spark, data_dir, stir=stir, lookback=lookback)
    return profiles.profile_as_table(sections)


def focus_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    focus: str = FOCUS_STIR,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Return the focus company's key metrics and source feeds as one row."""
    warehouse = Warehouse(spark, data_dir)
    return comparison.key_metrics(
        [focus], warehouse.companies, warehouse.deals, lookback
    )


def peer_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    focus: str = FOCUS_STIR,
    peers: Sequence[str] = PEER_STIRS,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Return key metrics for the focus company followed by its peers, in the order given."""
    warehouse = Warehouse(spark, data_dir)
    companies = warehouse.companies
    deals = warehouse.deals
    return comparison.key_metrics([focus, *peers], companies, deals, lookback).drop(
        "source"
    )


def peer_rating_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    focus: str = FOCUS_STIR,
    peers: Sequence[str] = PIVOT_PEER_STIRS,
) -> DataFrame:
    """Pivot category points into columns for the focus company and each peer, in order."""
    warehouse = Warehouse(spark, data_dir)
    return comparison.rating_pivot(
        focus, peers, warehouse.companies, _indicators(warehouse)
    )


def common_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    stirs: Sequence[str] = COMPARED_STIRS,
    limit: int = comparison.TOP_COMMON_CUSTOMERS,
) -> DataFrame:
    """List the most active customers shared by at least two of the given companies."""
    deals = Warehouse(spark, data_dir).deals
    return comparison.common_customers(stirs, deals, limit).drop("tenders_each")


def compare_companies_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    stirs: Sequence[str] = COMPARED_STIRS,
    lookback: Lookback = LAST_YEAR,
) -> dict[str, DataFrame]:
    """Compare two or more companies in four sections: metrics, points, months, common customers."""
    warehouse = Warehouse(spark, data_dir)
    return comparison.compare_companies(
        stirs, warehouse.companies, warehouse.deals, _indicators(warehouse), lookback
    )


def compare_rating_points(
    spark: SparkSession, data_dir: str, *, stirs: Sequence[str] = COMPARED_STIRS
) -> DataFrame:
    """Return the given companies' earned and possible points, one row per company and category."""
    warehouse = Warehouse(spark, data_dir)
    return comparison.rating_points(stirs, warehouse.companies, _indicators(warehouse))


def compare_companies_report(
    spark: SparkSession,
    data_dir: str,
    *,
    stirs: Sequence[str] = COMPARED_STIRS,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Compare two or more companies in one table, with a value column for each."""
    sections = compare_companies_sections(
        spark, data_dir, stirs=stirs, lookback=lookback
    )
    return comparison.comparison_as_table(stirs, sections)
