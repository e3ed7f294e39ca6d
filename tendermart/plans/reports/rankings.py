"""Company rankings, name search and opportunity metrics.

``company_stats`` holds companies with tender statistics, as returned by ``with_tender_stats``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.measures import (
    discount_or_zero,
    format_money,
    or_zero,
    round_to_double,
    whole,
)
from tendermart.functions.text import contains_like_pattern
from tendermart.operators.ranking import (
    top_n,
    top_n_per_group,
    with_amount_rank,
    with_rank,
)
from tendermart.plans.enrich.classify import IS_CONTRACTOR
from tendermart.plans.reports.ratings import rating_band
from tendermart.sources.scratch import stage
from tendermart.sources.settings import Keywords

TOP_CONTRACTORS = 15
TOP_MATCHES = 10
TOP_RANKS = 10
# Target rating score, and the default gap for companies without a score.
TARGET_SCORE = 40
DEFAULT_SCORE_GAP = 5


def get_top_contractors(
    company_stats: DataFrame,
    keywords: Keywords,
    focus: str,
    limit: int = TOP_CONTRACTORS,
) -> DataFrame:
    """Return the top contractors by wins, flagging the focus company and those in the capital."""
    winners = company_stats.filter(f"{IS_CONTRACTOR} AND total_wins > 0")
    return top_n(winners, [F.desc("total_wins"), "stir"], limit).select(
        "place",
        "stir",
        "canonical_name",
        "region",
        "rating_letter",
        "rating_score",
        "total_wins",
        "total_contract_value",
        "avg_discount_pct",
        "employee_count",
        (F.col("stir") == focus).alias("is_focus"),
        keywords.in_capital().alias("in_capital"),
    )


def format_top_contractors(top_contractors: DataFrame) -> DataFrame:
    """Format ``get_top_contractors`` output with abbreviated amounts and rating colour bands."""
    return top_contractors.select(
        "place",
        "stir",
        "canonical_name",
        "rating_letter",
        rating_band().alias("rating_band"),
        "total_wins",
        whole("total_contract_value").alias("volume"),
        format_money("total_contract_value").alias("volume_text"),
        "is_focus",
        "in_capital",
    )


def get_top_capital_contractors(
    deals: DataFrame,
    companies: DataFrame,
    keywords: Keywords,
    limit: int = TOP_CONTRACTORS,
) -> DataFrame:
    """Return the top contractors by wins in the capital. Discount is 0 without a start cost."""
    provider_stats = (
        deals.filter(keywords.in_capital())
        .groupBy(F.expr("provider_stir AS stir"))
        .agg(
            F.expr("count(*) AS wins"),
            whole(F.sum("deal_cost")).alias("volume"),
            round_to_double(F.avg(discount_or_zero()), 2).alias("avg_discount"),
        )
    )
    contractors = provider_stats.join(companies.filter(IS_CONTRACTOR), "stir")
    return top_n(contractors, [F.desc("wins"), "stir"], limit).select(
        "place",
        "stir",
        "canonical_name",
        "rating_letter",
        "rating_score",
        "wins",
        "volume",
        "employee_count",
        "avg_discount",
    )


def get_top_contractors_by_region(
    deals: DataFrame, companies: DataFrame, limit: int = TOP_CONTRACTORS
) -> DataFrame:
    """Return each region's top contractors by wins, with their share of its total volume."""
    provider_stats = stage(
        deals.groupBy("region", F.expr("provider_stir AS stir")).agg(
            F.expr("count(*) AS wins"), or_zero(F.sum("deal_cost")).alias("volume")
        )
    ).filter("region != ''")
    region_totals = provider_stats.groupBy("region").agg(
        or_zero(F.sum("volume")).alias("region_volume")
    )
    contractors = provider_stats.join(
        companies.filter(IS_CONTRACTOR), "stir", "left_semi"
    )
    top_contractors = top_n_per_group(
        contractors, "region", [F.desc("wins"), "stir"], limit
    )
    return top_contractors.join(region_totals, "region").selectExpr(
        "region",
        "stir",
        "place",
        "wins",
        "volume",
        "region_volume",
        "try_divide(double(volume), double(region_volume)) * 100 AS share_pct",
    )


def _with_rank_columns(df: DataFrame, prefix: str) -> DataFrame:
    by_wins, by_volume, by_rating = (
        f"{prefix}_{metric}" for metric in ("wins", "volume", "rating")
    )
    ranked = with_amount_rank(df, "total_contract_value", by_volume, identity="stir")
    ranked = with_rank(ranked, "total_wins", by_wins, among=df)
    ranked = with_rank(ranked, "rating_score", by_rating, among=df)
    return ranked.select(*df.columns, by_wins, by_volume, by_rating)


def build_leaderboard(company_stats: DataFrame) -> DataFrame:
    """Rank all winners, regardless of company type, by wins, by volume and by rating."""
    winners = company_stats.filter("total_wins > 0").select(
        "stir",
        "canonical_name",
        "region",
        "rating_letter",
        "rating_score",
        "total_wins",
        "total_contract_value",
        "avg_discount_pct",
        "employee_count",
        "specialist_count",
    )
    return _with_rank_columns(stage(winners), "rank_by")


def position(company_stats: DataFrame, stir: str) -> DataFrame:
    """Rank active or rated contractors and return the given company plus the top ranks by wins."""
    contractors = stage(
        company_stats.filter(
            f"{IS_CONTRACTOR} AND (total_wins > 0 OR rating_score IS NOT NULL)"
        ).select(
            "stir",
            "canonical_name",
            "region",
            "rating_letter",
            "rating_score",
            "total_wins",
            "total_contract_value",
        )
    )
    contractor_count = contractors.selectExpr("count(*)").scalar()
    return (
        _with_rank_columns(contractors, "rank")
        .filter((F.col("rank_wins") <= TOP_RANKS) | (F.col("stir") == stir))
        .select(
            "stir",
            "canonical_name",
            "region",
            "rating_letter",
            "rating_score",
            "rank_rating",
            "total_wins",
            "rank_wins",
            "total_contract_value",
            "rank_volume",
            contractor_count.alias("total_companies"),
        )
    )


def search(
    company_stats: DataFrame, terms: Sequence[str], limit: int = TOP_MATCHES
) -> DataFrame:
    """For each term, return the top companies by wins whose canonical or raw names contain it."""
    if not terms or not all(terms):
        raise ValueError("a search needs a term, and no term may be empty")
    names_sql = "transform(array_prepend(coalesce(raw_names, array()), canonical_name), n -> lower(n))"

    def match_term(term: str) -> Column:
        return F.when(
            F.exists("names", lambda name: contains_like_pattern(name, term)), term
        )

    matched_terms = F.array_compact(F.array(*map(match_term, dict.fromkeys(terms))))
    matches = company_stats.withColumn("names", F.expr(names_sql)).withColumn(
        "term", F.explode(matched_terms)
    )
    return top_n_per_group(
        matches, "term", [F.desc("total_wins"), "stir"], limit
    ).select(
        "term",
        "place",
        "stir",
        "canonical_name",
        "company_type",
        "total_wins",
        "total_contract_value",
        "rating_letter",
    )


def compute_opportunities(companies: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute each company's gap to the target score, its volume and 1% of total deal volume."""
    provider_volumes = deals.groupBy(F.expr("provider_stir AS stir")).agg(
        F.expr("sum(deal_cost) AS own_volume")
    )
    market_total = deals.agg(whole(or_zero(F.sum("deal_cost"))).alias("volume"))
    one_percent = market_total.selectExpr("volume DIV 100 AS one_percent").select(
        F.struct("one_percent", format_money("one_percent").alias("one_percent_text"))
    )
    gap_sql = (
        f"IF(rating_score != 0, {TARGET_SCORE} - rating_score, {DEFAULT_SCORE_GAP})"
    )
    return (
        companies.join(provider_volumes, "stir", "left")
        .withColumn("market", one_percent.scalar())
        .select(
            "stir",
            F.expr(f"CAST({gap_sql} AS decimal(7,2)) AS points_to_target"),
            "own_volume",
            format_money("own_volume").alias("own_volume_text"),
            "market.*",
        )
    )
