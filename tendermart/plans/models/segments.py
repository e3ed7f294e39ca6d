"""K-means segmentation of rated companies by their normalized category scores."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.sources.scratch import stage
from tendermart.sources.settings import Categories

NUM_SEGMENTS = 5

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
_NUM_INITIALIZATIONS = 4
# Training stops when no centroid moves further than this; features range from 0 to 1.
_TOLERANCE = 0.005
# Cost decreases on every iteration, so training always converges and needs no iteration cap.
_NO_ITERATION_LIMIT = 2**31 - 1


def _category_features(indicators: DataFrame, category_ids: list[int]) -> DataFrame:
    """Return the share of points earned per category in each company's latest rating."""

    def share_sql(category_id: int) -> str:
        earned, possible = (
            f"double(sum({column}) FILTER (WHERE category_id = {category_id}))"
            for column in ("earned_points", "max_points")
        )
        return f"IF({possible} > 0, coalesce({earned}, 0) / {possible}, 0D)"

    return (
        indicators.groupBy("company_stir", "rating_date")
        .agg(
            F.expr(
                f"CAST(array({', '.join(map(share_sql, category_ids))}) AS array<double>) AS shares"
            )
        )
        .groupBy("company_stir")
        .agg(
            F.expr("max(rating_date) AS rating_date"),
            F.expr("max_by(shares, rating_date) AS shares"),
        )
    )


def _fit_best_model(features: DataFrame, num_segments: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, tol=_TOLERANCE, maxIter=_NO_ITERATION_LIMIT
        ).fit(features)

    inherit_job_group = inheritable_thread_target(features.sparkSession)
    with ThreadPoolExecutor(_NUM_INITIALIZATIONS) as pool:
        futures = [
            pool.submit(inherit_job_group(fit), seed)
            for seed in range(_NUM_INITIALIZATIONS)
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )


def segment(
    indicators: DataFrame, categories: Categories, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each rated company's 1-based ``segment`` and its ``distance`` to the centroid."""
    category_ids = list(categories.codes)
    profiles = stage(_category_features(indicators, category_ids))
    if profiles.isEmpty():
        return profiles.selectExpr(
            "company_stir", "rating_date", "1 AS segment", "0D AS distance"
        )
    features = profiles.withColumn("features", array_to_vector("shares"))
    model = _fit_best_model(features, num_segments)
    assignments = model.transform(features).withColumn(
        "segment", F.expr("prediction + 1")
    )
    means_sql = ", ".join(f"avg(shares[{i}])" for i in range(len(category_ids)))
    centroids = assignments.groupBy("segment").agg(
        F.expr(f"array({means_sql}) AS centre")
    )
    squared_diffs = "zip_with(shares, centre, (share, mean) -> pow(share - mean, 2))"
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "company_stir",
        "rating_date",
        "segment",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
