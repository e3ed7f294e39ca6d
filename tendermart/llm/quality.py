"""A quality classifier: an additive model over text features, applied in one scan."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.llm.additive_model import AdditiveModel, BoostingConfig, fit
from tendermart.llm.tasks import select_id_and_text, make_text_udf
from tendermart.llm.text_features import FEATURES, extract_text_features

MAX_TRAINING_ROWS = 50_000


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, extract_text_features(texts).ravel())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Train the classifier on documents labelled 0 (low quality) or 1 (high quality).

    At most ``max_rows`` labelled documents are sampled by id hash; their features, not their texts,
    are collected to the driver. Null or non-binary labels, labels without a matching document and
    extra columns are ignored. Rows are deduplicated, and a document with both labels yields one
    example per class. If either table is empty, every text scores 0.5.
    """
    sampled_labels = (
        labels.select(
            labels[id_column].alias("id"),
            labels[label_column].cast("int").alias("good"),
        )
        .filter("id IS NOT NULL AND good IN (0, 1)")
        .distinct()
        .orderBy(F.xxhash64("id"), "good")
        .limit(max_rows)
    )
    features_udf = make_text_udf(_extract_feature_lists, "array<double>")
    examples = (
        select_id_and_text(docs, id_column, text_column)
        .join(F.broadcast(sampled_labels), "id")
        .select("id", "good", features_udf("text").alias("features"))
        .distinct()
        .orderBy(F.xxhash64("id"), "good", "features")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit(np.asfortranarray(features), examples["good"].to_numpy(), boosting)


def make_quality_scorer(model: AdditiveModel) -> Callable[..., Column]:
    """Return a UDF that predicts the probability that a text is high quality.

    The score depends only on the full text. A null text is scored as an empty string.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return make_text_udf(score_texts, "double")


def filter_by_quality(
    docs: DataFrame,
    model: AdditiveModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Empty input stays empty."""
    return docs.filter(make_quality_scorer(model)(docs[text_column]) >= threshold)
