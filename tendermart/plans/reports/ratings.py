"""Reports on rating letters, scores and the underlying indicator points.

``indicators`` holds ratings joined to their criterion and category by ``read_rated_indicators``.
Points are summed across all rating dates; apply ``latest_only`` to use just the latest sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.measures import exact_mean, round_to_double
from tendermart.operators.joins import lookup_join
from tendermart.operators.ranking import (
    with_global_row_number,
    sum_over_greater_values,
    top_n_per_group,
)
from tendermart.operators.sizes import input_bytes
from tendermart.sources.schemas import POINTS_TYPE
from tendermart.sources.warehouse import Warehouse

# The rating scale from best to worst, and the subset covered by the participation report.
RATING_SCALE = ("AAA", "AA", "A", "BBB", "BB", "B", "CCC", "CC", "C", "DDD", "DD", "D")
HIGH_RATING_LETTERS = ("A", "BBB", "BB", "B", "CCC", "CC")

POINTS_TOTAL_TYPE = "decimal(16,2)"
BENCHMARK_COMPANIES = 50
# A category is weak if it is more than this many percentage points below the benchmark.
WEAK_MARGIN = 5
TOP_GAPS = 10
INDICATOR_PREVIEW_LENGTH = 80

# Broadcast threshold: the usual 70 criteria take a few kilobytes, but loads may add any number.
_SMALL_CATALOGUE_BYTES = 4 * 1024 * 1024
_EARNED_PCT_SQL = "try_divide(earned * 100, possible)"


def read_rated_indicators(warehouse: Warehouse) -> DataFrame:
    """Read ratings and inner join their criteria and categories to add names and codes."""
    criteria = warehouse.read("rating_criteria").selectExpr(
        "criterion_id",
        "category_id",
        "code AS criterion_code",
        "name_uz AS indicator_name",
    )
    categories = warehouse.read("rating_categories").selectExpr(
        "category_id",
        "code AS category_code",
        "name_ru AS category_name",
        "display_order",
    )
    ratings = warehouse.read("company_ratings")
    catalogue = criteria.join(categories, "category_id")
    if input_bytes(catalogue) > _SMALL_CATALOGUE_BYTES:
        return lookup_join(
            ratings, catalogue, "criterion_id", spread_by="rating_id", how="inner"
        )
    with_criterion = ratings.join(F.broadcast(criteria), "criterion_id")
    return with_criterion.join(F.broadcast(categories), "category_id")


def rating_band(letter_col: str = "rating_letter") -> Column:
    """Map a rating letter to its colour band, A to D, or null if it is not on the scale."""
    return F.expr(f"IF({letter_col} IN {RATING_SCALE}, left({letter_col}, 1), NULL)")


def latest_only(indicators: DataFrame) -> DataFrame:
    """Filter indicators to each company's latest rating date."""
    latest_dates = indicators.groupBy("company_stir").agg(
        F.expr("max(rating_date) AS last_day")
    )
    joined = lookup_join(
        indicators, latest_dates, "company_stir", spread_by="rating_id", how="inner"
    )
    return joined.filter("rating_date = last_day").drop("last_day")


def compute_rating_distribution(companies: DataFrame) -> DataFrame:
    """Compute the company count and the mean, min and max score per rating letter."""
    letter_stats = (
        companies.filter("rating_letter IS NOT NULL")
        .groupBy("rating_letter")
        .agg(
            F.expr("count(*) AS company_count"),
            exact_mean("rating_score").alias("avg_score"),
            F.expr("min(rating_score) AS min_score"),
            F.expr("max(rating_score) AS max_score"),
        )
    )
    return with_global_row_number(
        letter_stats, [F.desc_nulls_first("avg_score"), "rating_letter"]
    ).withColumns(
        {
            "avg_score": F.expr(f"CAST(avg_score AS {POINTS_TYPE})"),
            "on_scale": F.expr(f"rating_letter IN {RATING_SCALE}"),
        }
    )


def compute_participation_by_rating(company_stats: DataFrame) -> DataFrame:
    """Count highly rated companies, and those with recent wins, per rating letter."""
    letter_stats = (
        company_stats.filter(f"rating_letter IN {HIGH_RATING_LETTERS}")
        .groupBy("rating_letter")
        .agg(
            F.expr("count(*) AS company_count"),
            F.expr("count_if(total_wins > 0) AS with_wins"),
            F.expr("min(rating_score) AS lowest_score"),
        )
    )
    order_by = [F.desc_nulls_first("lowest_score"), "rating_letter"]
    return with_global_row_number(letter_stats, order_by).drop("lowest_score")


def compute_score_percentiles(companies: DataFrame) -> DataFrame:
    """Compute each company's score percentile among rated companies, treating a null score as 0.

    Percentiles are computed once per distinct score; decimal(6,2) bounds the cardinality.
    """
    scored = companies.selectExpr(
        "stir",
        "rating_score",
        f"CAST(coalesce(rating_score, 0) AS {POINTS_TYPE}) AS score",
    )
    histogram = scored.groupBy("score").agg(F.expr("count(rating_score) AS equal"))

    def build_percent_sql(count_sql: str) -> str:
        share_sql = f"try_divide(CAST({count_sql} * 100 AS decimal(18,0)), total_rated)"
        return f"double(coalesce(bround({share_sql}, 1), 0))"

    percentiles = (
        histogram.withColumn("above", sum_over_greater_values("equal", "score"))
        .selectExpr(
            "score",
            "sum(equal) OVER () AS total_rated",
            "above + equal AS at_or_above",
            "above AS strictly_above",
        )
        .selectExpr(
            "*",
            f"{build_percent_sql('at_or_above')} AS top_pct",
            f"{build_percent_sql('(total_rated - at_or_above)')} AS percentile",
        )
    )
    return scored.join(percentiles, "score").select("stir", *percentiles.columns)


def aggregate_category_points(indicators: DataFrame) -> DataFrame:
    """Count ``ratings`` and sum ``earned`` and ``possible`` points per company and category."""
    category_cols = ("category_code", "category_name", "display_order")
    return indicators.groupBy("company_stir", *category_cols).agg(
        F.expr("count(*) AS ratings"),
        F.expr("sum(earned_points) AS earned"),
        F.expr("sum(max_points) AS possible"),
    )


def compute_category_breakdown(indicators: DataFrame) -> DataFrame:
    """Add percent earned to ``aggregate_category_points``; ``profile_pct`` is 0 if undefined."""
    return (
        aggregate_category_points(indicators)
        .withColumn("pct", round_to_double(F.expr(_EARNED_PCT_SQL), 1))
        .withColumn("profile_pct", F.expr("IF(possible > 0, pct, 0D)"))
    )


def benchmark(
    indicators: DataFrame, companies: DataFrame, limit: int = BENCHMARK_COMPANIES
) -> DataFrame:
    """Average the category points of the top ``limit`` companies by rating score."""
    top_rated = companies.orderBy(F.desc_nulls_last("rating_score"), "stir").limit(
        limit
    )
    top_rated_indicators = indicators.join(
        F.broadcast(top_rated.selectExpr("stir AS company_stir")),
        "company_stir",
        "left_semi",
    )
    return (
        aggregate_category_points(top_rated_indicators)
        .groupBy("category_code")
        .agg(
            F.expr("count(*) AS company_count"),
            exact_mean("earned").cast(POINTS_TOTAL_TYPE).alias("avg_earned"),
            exact_mean("possible").cast(POINTS_TOTAL_TYPE).alias("avg_possible"),
            round_to_double(F.expr(f"avg({_EARNED_PCT_SQL})"), 1).alias("avg_pct"),
        )
    )


def compare_to_benchmark(
    indicators: DataFrame, companies: DataFrame, limit: int = BENCHMARK_COMPANIES
) -> DataFrame:
    """Label each company's categories strong, weak or neutral against the benchmark."""
    benchmarks = benchmark(indicators, companies, limit).selectExpr(
        "category_code", "avg_earned AS benchmark_earned", "avg_pct AS benchmark_pct"
    )
    standing_sql = f"""CASE
        WHEN difference > 0 THEN 'strong'
        WHEN difference < -{WEAK_MARGIN} THEN 'weak'
        ELSE 'neutral'
    END"""
    # The benchmark has one row per category, so it is small enough to broadcast.
    return (
        compute_category_breakdown(indicators)
        .join(F.broadcast(benchmarks), "category_code", "left")
        .selectExpr(
            "company_stir",
            "category_code",
            "earned",
            "possible",
            "pct",
            "benchmark_earned",
            "benchmark_pct",
            "round(pct - benchmark_pct, 1) AS difference",
        )
        .withColumn("standing", F.expr(standing_sql))
    )


def list_company_indicators(indicators: DataFrame) -> DataFrame:
    """List each company's ratings, numbered by category and weight.

    Rows are numbered per criterion and then offset, so only the counts are sorted per company.
    """
    sort_key_sql = (
        "struct(display_order, max_points IS NULL, -max_points, criterion_code)"
    )
    keyed = indicators.selectExpr("*", f"{sort_key_sql} AS _criterion")
    offset_sql = "sum(count) OVER (PARTITION BY company_stir ORDER BY _criterion) - count AS _before"
    offsets = (
        keyed.groupBy("company_stir", "_criterion").count().selectExpr("*", offset_sql)
    )
    row_number_sql = (
        "row_number() OVER (PARTITION BY company_stir, _criterion ORDER BY rating_date)"
    )
    return keyed.join(offsets, ["company_stir", "_criterion"]).selectExpr(
        "company_stir",
        "criterion_code",
        "rating_date",
        f"int(_before + {row_number_sql}) AS place",
        "category_code",
        "indicator_name",
        "raw_value",
        "earned_points",
        "max_points",
    )


def get_top_rating_gaps(
    indicators: DataFrame, category: str = "competitiveness", limit: int = TOP_GAPS
) -> DataFrame:
    """Return each company's largest point gaps in a category, with a severity level."""
    weighted = indicators.filter(F.col("category_code") == category).filter(
        "max_points > 0"
    )
    gaps = weighted.withColumn(
        "potential",
        F.expr("CAST(max_points - coalesce(earned_points, 0) AS decimal(7,2))"),
    )
    order_by = [F.desc("potential"), "criterion_code", "rating_date"]
    severity_sql = """CASE
        WHEN potential >= 2 THEN 'high'
        WHEN potential >= 1 THEN 'medium'
        ELSE 'low'
    END"""
    return top_n_per_group(gaps, "company_stir", order_by, limit).selectExpr(
        "company_stir",
        "place",
        "criterion_code",
        "rating_date",
        f"left(indicator_name, {INDICATOR_PREVIEW_LENGTH}) AS indicator_name",
        "raw_value",
        "earned_points",
        "max_points",
        "potential",
        "potential > 1 AS is_major",
        f"{severity_sql} AS severity",
    )


def compute_sheet_changes(ratings: DataFrame) -> DataFrame:
    """Compute the changes between each company's consecutive rating sheets.

    Ratings are first lagged by company and criterion, which keeps window partitions small. A
    criterion is on both sheets if and only if its lagged date equals the previous sheet's date.
    """
    criterion_window = (
        "OVER (PARTITION BY company_stir, criterion_id ORDER BY rating_date)"
    )
    changes = (
        ratings.withColumn(
            "points", F.expr(f"CAST(coalesce(earned_points, 0) AS {POINTS_TYPE})")
        )
        .selectExpr(
            "company_stir",
            "rating_date",
            "points",
            f"lag(rating_date) {criterion_window} AS since",
            f"points - lag(points) {criterion_window} AS move",
        )
        .groupBy("company_stir", "rating_date", "since")
        .agg(
            F.expr("count(*) AS ratings"),
            F.expr("sum(points) AS earned"),
            F.expr("count_if(move > 0) AS improved"),
            F.expr("count_if(move < 0) AS worsened"),
        )
    )
    company_window = "OVER (PARTITION BY company_stir ORDER BY rating_date)"
    sheets = (
        changes.groupBy("company_stir", "rating_date")
        .agg(
            F.expr("sum(ratings) AS ratings"),
            F.expr(f"CAST(sum(earned) AS {POINTS_TOTAL_TYPE}) AS earned"),
            F.expr("max(struct(since, ratings, improved, worsened)) AS nearest"),
        )
        .selectExpr(
            "*",
            f"lag(rating_date) {company_window} AS previous_date",
            f"lag(earned) {company_window} AS previous_earned",
            f"lag(ratings) {company_window} AS previous_ratings",
        )
        .filter("previous_date IS NOT NULL")
        .withColumn(
            "shared", F.expr("IF(nearest.since = previous_date, nearest, NULL)")
        )
    )
    return sheets.selectExpr(
        "company_stir",
        "rating_date",
        "previous_date",
        "earned",
        "previous_earned",
        f"CAST(earned - previous_earned AS {POINTS_TOTAL_TYPE}) AS points_change",
        "coalesce(shared.improved, 0) AS improved",
        "coalesce(shared.worsened, 0) AS worsened",
        "ratings - coalesce(shared.ratings, 0) AS added",
        "previous_ratings - coalesce(shared.ratings, 0) AS dropped",
    )
