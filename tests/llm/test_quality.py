from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tendermart.llm import queries
from tendermart.llm.additive_model import BoostingConfig, fit
from tendermart.llm.quality import (
    filter_by_quality,
    make_quality_scorer,
    train_quality_model,
)
from tendermart.llm.text_features import FEATURES, extract_text_features
from tests.llm.samples import generate_text, table, collect_row_counts

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_features_match_expected_values_regardless_of_batch():
    text = "Go go | 42!\nGo go | 42!\n"
    rows = extract_text_features(pa.array([None, "go", text, ""]))
    features = dict(zip(FEATURES, rows[2]))
    assert (
        not rows[[0, 3]].any()
        and (rows[2] == extract_text_features(pa.array([text]))[0]).all()
    )
    assert features["mean_word_bytes"] == 2 and features["letterless_words"] == 4 / 8
    assert features["distinct_words"] == 3 / 8 and features["doubled_words"] == 2 / 8
    assert features["distinct_lines"] == 1 / 2 and features["digits"] == 4 / 24


def test_learning_an_interaction_requires_a_pairwise_term():
    rows = np.random.default_rng(9).normal(size=(6_000, 4))
    labels = (rows[:, 1] * rows[:, 3] > 0).astype(int)

    def accuracy(model) -> float:
        return np.mean((model.probabilities(rows[4_000:]) >= 0.5) == labels[4_000:])

    pairwise_model = fit(rows[:4_000], labels[:4_000], BoostingConfig(pairs=1))
    assert (
        pairwise_model.terms[-1].features == (1, 3) and accuracy(pairwise_model) > 0.95
    )
    assert accuracy(fit(rows[:4_000], labels[:4_000], BoostingConfig(pairs=0))) < 0.6


def test_boosting_matches_exhaustive_tree_search():
    rng = np.random.default_rng(3)
    rows = rng.integers(5, size=(300, 2)).astype(float)
    labels = (rng.random(300) < (1 + rows[:, 0] * (rows[:, 1] > 1)) / 6).astype(int)
    log_odds = np.full(300, math.log((labels.sum() + 1) / (301 - labels.sum())))

    def compute_newton_step(leaves: np.ndarray) -> tuple[float, np.ndarray]:
        probabilities = 1 / (1 + np.exp(-log_odds))
        values = np.zeros(300)
        for leaf_mask in (leaves == leaf for leaf in set(leaves)):
            hessian = (probabilities * (1 - probabilities))[leaf_mask].sum()
            values[leaf_mask] = (labels - probabilities)[leaf_mask].sum() / (
                hessian + 1
            )
        return values @ (labels - probabilities), values

    stumps = [[column <= threshold for threshold in range(5)] for column in rows.T]
    pairwise_trees = [
        np.where(first <= root_split, second <= left_split, 2 + (second <= right_split))
        for first, second in (rows.T, rows.T[::-1])
        for root_split, left_split, right_split in product(range(5), repeat=3)
    ]
    for trees in [*stumps * 3, *[pairwise_trees] * 2]:
        log_odds += (
            0.5
            * max(map(compute_newton_step, trees), key=lambda candidate: candidate[0])[
                1
            ]
        )
    model = fit(
        rows,
        labels,
        BoostingConfig(cycles=3, pairs=1, pair_cycles=2, learning_rate=0.5),
    )
    assert model.probabilities(rows) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_scores_edge_cases_and_filters_low_quality_documents(spark):
    rng = random.Random(10)
    rows = [
        (i, generate_text(rng, 50) if i % 2 else f"{generate_text(rng, 1)} " * 50)
        for i in range(200)
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (None, generate_text(rng, 50)),
        rows[1],
        (202, "spam " * 1_000_000),
    ]
    docs = table(spark, rows + edge_cases)
    labels = [
        *((i, i % 2) for i in range(150)),
        (1, 1),
        (3, None),
        (None, 0),
        (5, 7),
        (999, 0),
    ]
    model = train_quality_model(docs, table(spark, labels, LABELS_SCHEMA), max_rows=100)
    scores = dict(docs.select("doc_id", make_quality_scorer(model)("text")).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[200] == scores[201]
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} - {200, 201} == {
        None,
        *range(1, 200, 2),
    }


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1)], 2 / 3)])
def test_predicts_smoothed_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = table(spark, [(1, "text")])
    model = train_quality_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert docs.select(make_quality_scorer(model)("text")).first()[0] == pytest.approx(
        score
    )


def test_conflicting_labels_cancel_out_and_empty_input_returns_no_rows(spark):
    docs = table(spark, [(1, "text")])
    model = train_quality_model(
        docs, table(spark, [(1, 0), (1, 1), (1, 1)], LABELS_SCHEMA)
    )
    assert docs.select(make_quality_scorer(model)("text")).first()[0] == 0.5
    assert filter_by_quality(table(spark, []), model).isEmpty()


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels = queries.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    scores = [
        collect_row_counts(queries.document_quality(spark, str(path)))
        for path in (sample_dir, tmp_path)
    ]
    assert scores[0] == scores[1]


def test_document_quality_is_accurate_on_both_held_out_classes(spark, large_dir):
    scored_df = queries.document_quality(spark, large_dir).filter("held_out")
    labeled_df = scored_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = dict(labeled_df.groupBy("quality").avg("predicted").collect())
    assert positive_rates[1] > 0.99 and positive_rates[0] < 0.05
