"""Side-by-side comparisons of selected companies. Every scan is filtered by tax ID (STIR)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermart.functions.measures import MONEY_TOTAL_TYPE, or_zero, whole
from tendermart.operators.ranking import with_global_row_number, top_n
from tendermart.plans.enrich.stats import with_tender_stats
from tendermart.plans.reports.market import monthly_totals, union_sections, totals_by
from tendermart.plans.reports.ratings import (
    POINTS_TOTAL_TYPE,
    aggregate_category_points,
)
from tendermart.scope import Lookback

TOP_COMMON_CUSTOMERS = 20

_SUMMARY_METRICS = (
    "total_wins",
    "total_contract_value",
    "rating_score",
    "employee_count",
    "specialist_count",
)


def distinct_stirs(stirs: Iterable[str]) -> list[str]:
    """Deduplicate tax IDs, preserving the order of first occurrence."""
    return list(dict.fromkeys(stirs))


def _require_at_least_two(stirs: Sequence[str]) -> list[str]:
    unique_stirs = distinct_stirs(stirs)
    if len(unique_stirs) < 2:
        raise ValueError("a comparison needs at least two different companies")
    return unique_stirs


def _filter_by_stirs(
    df: DataFrame, stir_column: str, stirs: Sequence[str]
) -> DataFrame:
    return df.filter(F.col(stir_column).isin(*stirs))


def _pivot_aggregates(
    value_expr: str, stirs: Sequence[str], stir_column: str = "stir"
) -> list[Column]:
    """Build aggregates that pivot a group with one row per company into one column per company."""
    return [
        F.max(F.when(F.col(stir_column) == stir, F.expr(value_expr))) for stir in stirs
    ]


def key_metrics(
    stirs: Sequence[str], companies: DataFrame, deals: DataFrame, lookback: Lookback
) -> DataFrame:
    """Compute statistics from only these companies' deals, then apply ``select_company_stats``."""
    company_stats = with_tender_stats(
        companies, _filter_by_stirs(deals, "provider_stir", stirs), lookback
    )
    return select_company_stats(stirs, company_stats)


def select_company_stats(stirs: Sequence[str], company_stats: DataFrame) -> DataFrame:
    """Return statistics for known companies in input order. ``stirs[0]`` is the focus company."""
    input_position = F.array_position(F.lit(list(stirs)), F.col("stir"))
    return with_global_row_number(
        _filter_by_stirs(company_stats, "stir", stirs), [input_position]
    ).select(
        "place",
        "stir",
        (F.col("stir") == stirs[0]).alias("is_focus"),
        "canonical_name",
        "region",
        "rating_letter",
        "rating_score",
        "total_wins",
        whole("total_contract_value").alias("volume"),
        "avg_discount_pct",
        "employee_count",
        "specialist_count",
        "source",
    )


def rating_pivot(
    focus: str, peers: Sequence[str], companies: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Pivot earned points per category into columns: the focus company, then each peer in order.

    Readers identify the columns by company name, so companies sharing a name are summed together.
    """
    stirs = distinct_stirs([focus, *peers])
    same_name_stirs = F.collect_list("stir").over(Window.partitionBy("canonical_name"))
    stir_mapping = (
        _filter_by_stirs(companies, "stir", stirs)
        .select("stir", same_name_stirs.alias("namesakes"))
        .selectExpr("stir", "explode(namesakes) AS company_stir")
    )
    by_category = (
        _filter_by_stirs(indicators, "company_stir", stirs)
        .join(F.broadcast(stir_mapping), "company_stir")
        .groupBy("category_code", "category_name")
    )
    column_names = ["focus_points", *[f"peer_{n}_points" for n in range(1, len(stirs))]]
    earned_points = F.expr("coalesce(earned_points, 0)")
    return by_category.agg(
        *[
            F.sum(F.when(F.col("stir") == stir, earned_points))
            .cast(POINTS_TOTAL_TYPE)
            .alias(name)
            for stir, name in zip(stirs, column_names)
        ]
    )


def _with_names(df: DataFrame, companies: DataFrame, stirs: Sequence[str]) -> DataFrame:
    name_lookup = _filter_by_stirs(companies, "stir", stirs).select(
        "stir", "canonical_name"
    )
    joined = df.join(F.broadcast(name_lookup), "stir", "left")
    return joined.selectExpr(*name_lookup.columns, "* EXCEPT (stir, canonical_name)")


def rating_points(
    stirs: Sequence[str], companies: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return earned and maximum points per company and category."""
    points = aggregate_category_points(
        _filter_by_stirs(indicators, "company_stir", stirs)
    )
    return _with_names(
        points.withColumnRenamed("company_stir", "stir"), companies, stirs
    )


def common_customers(
    stirs: Sequence[str], deals: DataFrame, limit: int = TOP_COMMON_CUSTOMERS
) -> DataFrame:
    """Return the top customers by deal count among those shared by at least two of the companies.

    ``tenders_each`` holds each company's deal count with the customer, in ``stirs`` order.
    """
    stirs = _require_at_least_two(stirs)
    tenders_per_company = map(
        F.zeroifnull, _pivot_aggregates("tenders", stirs, "provider_stir")
    )
    shared_customers = (
        totals_by(
            _filter_by_stirs(deals, "provider_stir", stirs),
            "customer_name",
            "provider_stir",
        )
        .groupBy("customer_name")
        .agg(
            F.expr("count(*) AS company_count"),
            F.expr("sum(tenders) AS tenders"),
            or_zero(F.sum("volume")).alias("volume"),
            F.array(*tenders_per_company).alias("tenders_each"),
        )
        .filter("company_count >= 2")
    )
    return top_n(
        shared_customers, [F.desc("tenders"), F.asc_nulls_last("customer_name")], limit
    )


def compare_companies(
    stirs: Sequence[str],
    companies: DataFrame,
    deals: DataFrame,
    indicators: DataFrame,
    lookback: Lookback,
) -> dict[str, DataFrame]:
    """Build the four comparison sections: summary, rating, monthly and common_customers."""
    stirs = _require_at_least_two(stirs)
    deals = _filter_by_stirs(deals, "provider_stir", stirs)
    requested_stirs = companies.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(stirs)).alias("stir")
    )
    requested_companies = requested_stirs.join(
        F.broadcast(_filter_by_stirs(companies, "stir", stirs)), "stir", "left"
    )
    recent_deals = lookback.recent(deals).withColumnRenamed("provider_stir", "stir")
    summary = with_tender_stats(requested_companies, deals, lookback).select(
        "stir",
        "canonical_name",
        "region",
        "rating_letter",
        "avg_discount_pct",
        *_SUMMARY_METRICS,
    )
    monthly = monthly_totals(recent_deals, "stir").withColumn(
        "volume", or_zero("volume")
    )
    return {
        "summary": with_global_row_number(summary, [F.desc("total_wins"), "stir"]),
        "rating": rating_points(stirs, companies, indicators),
        "monthly": _with_names(monthly, companies, stirs),
        "common_customers": common_customers(stirs, deals),
    }


def comparison_as_table(
    stirs: Sequence[str], sections: dict[str, DataFrame]
) -> DataFrame:
    """Union the ``compare_companies`` sections, with a ``value_n`` column for the nth company."""
    stirs = distinct_stirs(stirs)

    def to_decimal_array(columns: Iterable[Column]) -> Column:
        return F.array(*columns).cast(f"array<{MONEY_TOTAL_TYPE}>")

    metric_arrays = [
        to_decimal_array(_pivot_aggregates(metric, stirs))
        for metric in _SUMMARY_METRICS
    ]
    summary = (
        sections["summary"]
        .agg(
            F.map_from_arrays(
                F.lit(list(_SUMMARY_METRICS)), F.array(*metric_arrays)
            ).alias("figures")
        )
        .selectExpr("posexplode(figures)")
    )
    rating = (
        sections["rating"]
        .groupBy("display_order", "category_code")
        .agg(to_decimal_array(_pivot_aggregates("earned", stirs)).alias("cells"))
    )
    monthly = (
        sections["monthly"]
        .groupBy("deal_month")
        .agg(
            to_decimal_array(map(or_zero, _pivot_aggregates("tenders", stirs))).alias(
                "tenders"
            ),
            to_decimal_array(map(or_zero, _pivot_aggregates("volume", stirs))).alias(
                "volume"
            ),
        )
    )
    rating = with_global_row_number(rating, ["display_order", "category_code"])
    monthly = with_global_row_number(monthly, ["deal_month"])
    table = union_sections(
        {
            "summary": summary.selectExpr(
                "pos + 1 AS place", "key AS label", "value AS cells"
            ),
            "rating": rating.selectExpr("place", "category_code AS label", "cells"),
            "monthly_tenders": monthly.selectExpr(
                "place", "deal_month AS label", "tenders AS cells"
            ),
            "monthly_volume": monthly.selectExpr(
                "place", "deal_month AS label", "volume AS cells"
            ),
            "common_customers": sections["common_customers"].selectExpr(
                "place",
                "customer_name AS label",
                f"CAST(tenders_each AS array<{MONEY_TOTAL_TYPE}>) AS cells",
            ),
        }
    )
    return table.selectExpr(
        "section",
        "place",
        "label",
        *[f"cells[{i}] AS value_{i + 1}" for i in range(len(stirs))],
    )
