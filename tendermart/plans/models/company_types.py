"""A naive Bayes classifier for company types.

Keyword rules only cover hand-picked terms. This model learns from labelled companies which name
tokens and deal sizes predict each type. It is a count-based table, trained with one aggregation
and applied with one join, so there is no limit on vocabulary or input size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.functions.text import build_search_text
from tendermart.operators.joins import lookup_join
from tendermart.operators.sizes import repartition_small_input
from tendermart.plans.enrich.classify import SERVICE_TYPES
from tendermart.sources.scratch import stage

TYPES = ("contractor", *SERVICE_TYPES)

# Pseudo-count, in companies, that shrinks each feature's class distribution towards the priors.
_SHRINKAGE = 2

_SPLIT = f"""CASE
    WHEN company_type IS NULL OR company_type NOT IN {TYPES} THEN 'unlabelled'
    WHEN right(stir, 1) IN ('0', '1') THEN 'test'
    ELSE 'train'
END"""


def _with_features(companies: DataFrame, deals: DataFrame) -> DataFrame:
    """Build each company's features: name tokens, a has-rating flag and a deal size bucket."""
    size_bands = (
        deals.filter("deal_cost > 0")
        .groupBy(F.expr("provider_stir AS stir"))
        .agg(F.expr("floor(avg(floor(log10(deal_cost) * 100)) / 50) AS size_band"))
    )
    tokens = F.regexp_extract_all(
        build_search_text("canonical_name"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    extra_features = F.expr(
        "array('size:' || size_band, IF(rating_score IS NULL, NULL, 'has:score'))"
    )
    enriched = repartition_small_input(companies, "stir").join(
        size_bands, "stir", "left"
    )
    return enriched.select(
        "stir",
        F.expr(_SPLIT).alias("split"),
        F.expr("company_type AS stored_type"),
        F.array_compact(F.array_union(tokens, extra_features)).alias("features"),
    )


def _class_priors(train: DataFrame) -> dict[str, float]:
    counts = dict(train.groupBy("stored_type").count().collect())
    return {
        label: (counts.get(label, 0) + 1) / (sum(counts.values()) + len(TYPES))
        for label in TYPES
    }


def _feature_log_ratios(train: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Compute the smoothed ``ln(P(type | feature) / P(type))`` for each feature and type."""
    log_ratios = [
        F.expr(
            f"ln((count_if(stored_type = '{label}') / {prior}D + {_SHRINKAGE})"
            f" / (count(*) + {_SHRINKAGE})) AS {label}"
        )
        for label, prior in priors.items()
    ]
    return (
        train.selectExpr("stored_type", "explode(features) AS feature")
        .groupBy("feature")
        .agg(*log_ratios)
    )


def predict_types(companies: DataFrame, deals: DataFrame) -> DataFrame:
    """Predict each company's most likely type, along with its probability.

    Labelled companies whose tax ID ends in 0 or 1 are held out as the test set.
    """
    dataset = stage(_with_features(companies, deals))
    train = dataset.filter("split = 'train'")
    priors = _class_priors(train)
    features = dataset.selectExpr(
        "stir", "split", "stored_type", "explode_outer(features) AS feature"
    )
    scores_sql = ", ".join(
        f"coalesce(sum({label}), 0) + {math.log(prior)}D"
        for label, prior in priors.items()
    )
    return (
        lookup_join(
            features, _feature_log_ratios(train, priors), "feature", spread_by="stir"
        )
        .groupBy("stir", "split", "stored_type")
        .agg(F.expr(f"array({scores_sql}) AS scores"))
        .withColumn("best", F.array_max("scores"))
        .selectExpr(
            "stir",
            "split",
            "stored_type",
            f"element_at(array{TYPES}, int(array_position(scores, best))) AS predicted_type",
            "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best)) AS confidence",
        )
    )
