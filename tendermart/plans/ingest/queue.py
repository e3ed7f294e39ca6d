"""Prioritize the companies whose rating sheets should be fetched next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join
from tendermart.operators.ranking import top_n
from tendermart.plans.enrich.stats import with_tender_stats
from tendermart.scope import Lookback

QUEUE_LENGTH = 200


def fetch_queue(
    companies: DataFrame,
    ratings: DataFrame,
    deals: DataFrame,
    lookback: Lookback,
    length: int,
) -> DataFrame:
    """Rank scored companies without ratings: recent winners by wins, then the rest by score."""
    rated = ratings.selectExpr("company_stir AS stir").distinct()
    unrated = companies.filter("rating_score IS NOT NULL").join(
        rated, "stir", "left_anti"
    )
    candidates = with_tender_stats(unrated, deals, lookback).selectExpr(
        "stir", "IF(total_wins > 0, 0, 1) AS priority", "total_wins", "rating_score"
    )
    non_winner_score = F.expr("IF(priority = 1, rating_score, NULL)")
    return top_n(
        candidates, [F.desc("total_wins"), F.desc(non_winner_score), "stir"], length
    )


def queued_responses(responses: DataFrame, queue: DataFrame) -> DataFrame:
    """Filter responses to the companies in the queue."""
    return lookup_join(
        responses, queue.select("stir"), "stir", spread_by="response_id", how="inner"
    )


def queue_results(queue: DataFrame, sheets: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the response counts, current rating count and fetch outcome per queued company."""
    response_counts = (
        sheets.select("response_id", "stir", "usable")
        .distinct()
        .groupBy("stir")
        .agg(F.expr("count(*) AS responses"), F.expr("count_if(usable) AS usable"))
    )
    rating_counts = ratings.groupBy(F.expr("company_stir AS stir")).agg(
        F.expr("count(*) AS ratings")
    )
    return (
        queue.select("stir", "place")
        .join(response_counts, "stir", "left")
        .join(rating_counts, "stir", "left")
        .fillna(0, ["responses", "usable", "ratings"])
        .withColumn("outcome", F.expr("IF(usable > 0, 'fetched', 'failed')"))
    )
