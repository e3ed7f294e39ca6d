"""Tender market aggregates. All deals are included, regardless of the winner's company type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.dates import format_month, month_start
from tendermart.functions.measures import (
    avg_discount,
    discount_pct,
    exact_mean,
    or_zero,
    region_label,
    whole,
)
from tendermart.operators.joins import lookup_join, prefilter_by_keys, union_all
from tendermart.operators.ranking import with_global_row_number, top_n
from tendermart.scope import Lookback
from tendermart.sources.schemas import DEAL_COLUMNS
from tendermart.sources.scratch import stage
from tendermart.sources.settings import Keywords

TOP_CUSTOMERS = 10
TOP_BIG_TENDERS = 15
DESCRIPTION_PREVIEW = 120

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1/10,000.
_QUANTILE_ACCURACY = 10_000
_COST_PERCENTILES = (25, 50, 90, 99)


def _total_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS tenders"),
        F.expr("sum(deal_cost) AS volume"),
        avg_discount().alias("avg_discount"),
    ]


def totals_by(deals: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``tenders``, exact ``volume`` (null if no costs) and ``avg_discount`` by key."""
    return deals.groupBy(*keys).agg(*_total_aggregates())


def totals_by_grouping_sets(
    deals: DataFrame, *grouping_sets: Sequence[str]
) -> list[DataFrame]:
    """Return ``totals_by`` for each grouping set, materialized from a single scan of the deals."""
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    grouped = deals.groupingSets(
        [list(grouping_set) for grouping_set in grouping_sets], *keys
    )
    totals = stage(grouped.agg(F.grouping_id().alias("left_out"), *_total_aggregates()))

    def select_grouping_set(grouping_set: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit
            for bit, key in enumerate(reversed(keys))
            if key not in grouping_set
        )
        return totals.filter(f"left_out = {grouping_id}").drop(
            "left_out", *set(keys) - set(grouping_set)
        )

    return [select_grouping_set(grouping_set) for grouping_set in grouping_sets]


def with_month_labels(totals: DataFrame, *keys: str) -> DataFrame:
    """Convert totals keyed by ``month`` start date to the ``monthly_totals`` schema."""
    return totals.select(
        *keys, format_month("month").alias("deal_month"), "tenders", "volume"
    )


def monthly_totals(deals: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``tenders`` and exact ``volume`` by ``keys`` and ``deal_month``."""
    return with_month_labels(
        totals_by(deals, *keys, month_start("deal_date").alias("month")), *keys
    )


def in_whole_money(rows: DataFrame) -> DataFrame:
    """Round ``volume`` to whole currency units for display in reports."""
    return rows.withColumn("volume", whole("volume"))


def _volume_sort_order(tiebreak_column: str) -> list[Column]:
    return [F.desc_nulls_first("volume"), F.asc_nulls_last(tiebreak_column)]


def ranked_regions(totals: DataFrame) -> DataFrame:
    """Rank regional totals by volume, keeping region names as spelled in the deals."""
    return with_global_row_number(totals, _volume_sort_order("region")).withColumn(
        "region", region_label()
    )


def region_totals(deals: DataFrame) -> DataFrame:
    return ranked_regions(totals_by(deals, "region"))


def ranked_customers(totals: DataFrame, limit: int = TOP_CUSTOMERS) -> DataFrame:
    """Return the top customers by volume from per-customer totals."""
    return top_n(totals, _volume_sort_order("customer_name"), limit)


def top_customers_by_volume(deals: DataFrame, limit: int = TOP_CUSTOMERS) -> DataFrame:
    return ranked_customers(totals_by(deals, "customer_name"), limit)


def summary_metrics(deals: DataFrame) -> DataFrame:
    """Aggregate the deals into a single row of summary metrics."""
    return deals.agg(
        F.expr("count(*) AS tenders"),
        F.expr("count(DISTINCT provider_stir) AS unique_winners"),
        or_zero(F.sum("deal_cost")).alias("volume"),
        exact_mean("deal_cost").alias("avg_contract"),
        avg_discount().alias("avg_discount"),
        F.expr("round(avg(participants_count), 1) AS avg_participants"),
        F.expr("min(deal_date) AS earliest_date"),
        F.expr("max(deal_date) AS latest_date"),
    )


def summary(deals: DataFrame, lookback: Lookback) -> DataFrame:
    """Return summary metrics for all time and for the lookback window."""
    deals_by_period = {"all": deals, f"{lookback.months}m": lookback.recent(deals)}
    metrics = union_all(
        summary_metrics(period_deals).withColumn("period", F.lit(period))
        for period, period_deals in deals_by_period.items()
    )
    return metrics.select(
        "period",
        F.expr("tenders AS total_tenders"),
        "unique_winners",
        whole("volume").alias("volume"),
        whole("avg_contract").alias("avg_deal_size"),
        "avg_discount",
        "avg_participants",
        "earliest_date",
        "latest_date",
    )


def overview(deals: DataFrame) -> dict[str, DataFrame]:
    """Build the four market overview sections: summary, region, month and customer."""
    metrics = summary_metrics(deals).withColumn(
        "avg_contract", F.expr("double(coalesce(avg_contract, 0))")
    )
    sections = {
        "summary": metrics.drop("earliest_date", "latest_date"),
        "region": region_totals(deals),
        "month": with_global_row_number(monthly_totals(deals), ["deal_month"]),
        "customer": top_customers_by_volume(deals).drop("avg_discount"),
    }
    return {
        name: df.withColumn("volume", or_zero("volume"))
        for name, df in sections.items()
    }


def overview_as_table(sections: dict[str, DataFrame]) -> DataFrame:
    """Union the ``overview`` sections into one DataFrame."""
    labelled_sections = {
        "summary": sections["summary"].selectExpr("1 AS place", "'all' AS label", "*"),
        "region": sections["region"].withColumnRenamed("region", "label"),
        "month": sections["month"].withColumnRenamed("deal_month", "label"),
        "customer": sections["customer"].withColumnRenamed("customer_name", "label"),
    }
    return union_sections(labelled_sections).select(
        "section",
        "place",
        "label",
        "tenders",
        "volume",
        "avg_discount",
        "unique_winners",
        "avg_contract",
        "avg_participants",
    )


def union_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """Union the sections, adding each one's name as a leading ``section`` column."""
    return union_all(
        df.select(F.lit(name).alias("section"), "*") for name, df in sections.items()
    )


def with_winner(
    deals: DataFrame, companies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join the winner's ``columns`` onto each deal, with nulls if no company matches."""
    winners = companies.selectExpr("stir AS provider_stir", *columns)
    return lookup_join(deals, winners, "provider_stir", spread_by="deal_id")


def tender_list(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Return every deal with its discount and its winner's canonical name and rating."""
    return with_winner(deals, companies, ["canonical_name", "rating_letter"]).select(
        "deal_id",
        "deal_date",
        "provider_stir",
        "provider_name",
        "canonical_name",
        "rating_letter",
        "customer_name",
        "start_cost",
        "deal_cost",
        discount_pct().cast("double").alias("discount_pct"),
        "participants_count",
        "deal_description",
        "region",
    )


def filter_large_capital_deals(
    deals: DataFrame, keywords: Keywords, min_cost: int
) -> DataFrame:
    """Filter to deals in the capital and its province that cost more than ``min_cost``."""
    return deals.filter((F.col("deal_cost") > min_cost) & keywords.in_capital())


def largest_tenders(
    deals: DataFrame, companies: DataFrame, limit: int = TOP_BIG_TENDERS
) -> DataFrame:
    """Return the top deals by cost, looking up winner ratings only for those deals."""
    top_deals = stage(
        top_n(deals.select(*DEAL_COLUMNS), [F.desc("deal_cost"), "deal_id"], limit)
    )
    rating_lookup = companies.selectExpr(
        "stir AS provider_stir", "rating_letter AS winner_rating"
    )
    winner_ratings = prefilter_by_keys(rating_lookup, top_deals.select("provider_stir"))
    return top_deals.join(winner_ratings, "provider_stir", "left").select(
        "place",
        "deal_id",
        "deal_date",
        "customer_name",
        F.substring("deal_description", 1, DESCRIPTION_PREVIEW).alias("description"),
        whole("start_cost").alias("start_cost"),
        whole("deal_cost").alias("deal_cost"),
        "provider_name",
        "winner_rating",
        "participants_count",
    )


def wins_by_letter(deals: DataFrame, companies: DataFrame, min_cost: int) -> DataFrame:
    """Compute the distribution of regular and large deals by the winner's rating letter."""
    is_big = F.coalesce(F.col("deal_cost") > min_cost, F.lit(False)).alias("is_big")
    winner_totals = deals.groupBy(F.expr("provider_stir AS stir"), is_big).agg(
        F.expr("count(*) AS tenders"),
        F.expr("sum(deal_cost) AS volume"),
        F.expr("sum(participants_count) AS bidders"),
        F.expr("count(participants_count) AS with_bidders"),
    )
    return (
        winner_totals.join(companies.select("stir", "rating_letter"), "stir", "left")
        .groupBy(
            F.expr("coalesce(nullif(rating_letter, ''), 'unrated') AS rating_letter"),
            "is_big",
        )
        .agg(
            F.expr("sum(tenders) AS tenders"),
            F.expr("count(stir) AS winners"),
            or_zero(F.sum("volume")).alias("volume"),
            F.expr("try_divide(sum(bidders), sum(with_bidders)) AS avg_participants"),
        )
        .withColumn(
            "share_pct",
            F.expr("100D * tenders / sum(tenders) OVER (PARTITION BY is_big)"),
        )
    )


def regional_seasonality(deals: DataFrame) -> DataFrame:
    """Compute each region's distribution of deals across the twelve calendar months."""
    region_month_totals = totals_by(
        deals, region_label().alias("region"), F.expr("month(deal_date) AS month_no")
    )
    month_map_expr = (
        "map_from_entries(collect_list(struct(month_no, struct(tenders, volume))))"
    )
    return (
        region_month_totals.groupBy("region")
        .agg(
            F.expr(f"{month_map_expr} AS by_month"),
            F.expr("sum(tenders) AS total"),
            F.expr("max(tenders) AS peak"),
        )
        .selectExpr("*", "explode(sequence(1, 12)) AS month_no")
        .withColumn("tenders", F.expr("coalesce(by_month[month_no].tenders, 0)"))
        .select(
            "region",
            "month_no",
            "tenders",
            or_zero(F.expr("by_month[month_no].volume")).alias("volume"),
            F.expr("100D * tenders / total AS share_pct"),
            F.expr("tenders = peak AS is_peak"),
        )
    )


def approx_distinct_parties(deals: DataFrame) -> DataFrame:
    """Estimate distinct winner and customer counts per month, per year and overall.

    HyperLogLog sketches are built once by month, then merged for the yearly and overall counts.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; a sketch of raw strings would skip them.
        hash_expr = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return F.expr(f"hll_sketch_agg({hash_expr}, {_SKETCH_BITS}) AS {column}")

    periods_expr = (
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    return (
        deals.filter("deal_date IS NOT NULL")
        .groupBy(month_start("deal_date").alias("month"))
        .agg(
            F.expr("count(*) AS tenders"),
            build_hll_sketch("provider_stir"),
            build_hll_sketch("customer_name"),
        )
        .selectExpr("*", f"explode({periods_expr}) AS period")
        .groupBy("period")
        .agg(
            F.expr("sum(tenders) AS tenders"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(provider_stir)) AS unique_winners"
            ),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(customer_name)) AS unique_customers"
            ),
        )
    )


def cost_quantiles(deals: DataFrame) -> DataFrame:
    """Compute approximate quantiles of positive deal costs per region using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in _COST_PERCENTILES]
    return (
        deals.filter("deal_cost > 0")
        .groupBy(region_label().alias("region"))
        .agg(
            F.expr("count(*) AS tenders"),
            F.percentile_approx("deal_cost", probabilities, _QUANTILE_ACCURACY).alias(
                "costs"
            ),
        )
        .selectExpr(
            "region",
            "tenders",
            *[
                f"costs[{i}] AS cost_p{percentile}"
                for i, percentile in enumerate(_COST_PERCENTILES)
            ],
        )
    )
