"""A naive Bayes model that scores a text's language from the byte n-grams of its words."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.llm.tasks import Columns, map_text_chunks
from tendermart.llm.words import (
    SPACE,
    TokenizedTexts,
    build_translation_table,
    flatten_bytes,
    split_words,
)
from tendermart.operators.sizes import repartition_small_input

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTERS_ONLY_TABLE = build_translation_table(string.punctuation + string.digits)
_BUCKET_BITS = 16
_NGRAM_ORDERS = (2, 3, 4)
# Probability mass spread uniformly over each language's n-grams to avoid zero probabilities.
_SMOOTHING = 0.01
# Assumed fraction of words that are names or quotations; caps the influence of any single word.
_FOREIGN_WORD_RATE = 0.05


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams that end at each byte of a word or at its trailing space.

    Words are padded with spaces. Returns the hash buckets, one row per n-gram order, and each
    word's offsets into those rows.
    """
    raw_bytes, offsets = flatten_bytes(vocabulary)
    padded = np.insert(np.frombuffer(raw_bytes, np.uint8), offsets[1:], SPACE).astype(
        np.uint32
    )
    offsets = offsets + np.arange(len(offsets))
    shifted, ngrams, buckets = padded, padded, []
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = SPACE
        ngrams = ngrams << 8 | shifted
        if order in _NGRAM_ORDERS:
            buckets.append(ngrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS))
    return np.array(buckets, np.intp), offsets


@dataclass(frozen=True)
class LanguageModel:
    """N-gram log-probabilities, one row per language; the last row is uniform, for ``und``."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def _word_evidence(self, words: TokenizedTexts) -> np.ndarray:
        buckets, offsets = _hash_ngrams(words.vocabulary)
        # Each byte appears in several n-grams, so average over the orders to limit overcounting.
        position_scores = (
            log_probs[buckets].mean(axis=0) for log_probs in self.log_probabilities
        )
        log_likelihoods = np.array(
            [np.add.reduceat(scores, offsets[:-1]) for scores in position_scores]
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        return np.log(
            (1 - _FOREIGN_WORD_RATE) * likelihoods
            + _FOREIGN_WORD_RATE * likelihoods.mean(axis=0)
        )

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words`` and language ``likelihoods``, normalized to sum to 1."""
        words = split_words(texts, _LETTERS_ONLY_TABLE)
        word_scores = self._word_evidence(words)
        log_likelihoods = np.column_stack(
            [words.sums(scores[words.codes]) for scores in word_scores]
        )
        likelihoods = np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        )
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        offsets = np.arange(len(texts) + 1) * len(self.languages)
        columns = [
            pa.array(words.counts),
            pa.ListArray.from_arrays(offsets, likelihoods.ravel()),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "likelihoods"])


def _count_ngrams(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for chunk in chunks:
        for language in chunk["language"].unique().to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["language"], language))
            words = split_words(texts, _LETTERS_ONLY_TABLE)
            buckets, offsets = _hash_ngrams(words.vocabulary)
            weights = np.repeat(np.bincount(words.codes), np.diff(offsets))
            for order_buckets in buckets:
                counts[language] += np.bincount(
                    order_buckets, weights, 1 << _BUCKET_BITS
                )
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield {
            "language": [language] * len(buckets),
            "bucket": buckets,
            "count": bucket_counts[buckets],
        }


def train_language_model(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model from the n-gram counts of labelled documents, ignoring unlabelled ones.

    The model is sent to every task and takes 256 KB per language, so more than ``max_languages``
    distinct labels raises ``ValueError``. A model trained on no data predicts ``und`` for all texts.
    """
    docs = docs.select(docs[id_column], docs[language_column], docs[text_column])
    labelled = docs.toDF("id", "language", "text").filter(
        ~F.col("language").isin("", UNDETERMINED)
    )
    language_rows = (
        labelled.select("language").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(
            f"{language_column} has more than max_languages = {max_languages} labels"
        )
    languages = (*sorted(row.language for row in language_rows), UNDETERMINED)
    texts = repartition_small_input(labelled, "id")
    ngram_counts = (
        map_text_chunks(
            texts, _count_ngrams, "language string, bucket long, count double"
        )
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    language_indices = pc.index_in(
        ngram_counts["language"], pa.array(languages)
    ).to_numpy()
    counts[language_indices, ngram_counts["bucket"].to_numpy()] = ngram_counts[
        "count"
    ].to_numpy()
    counts[-1] = 1
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING / counts.shape[1]
    return LanguageModel(languages, np.log(smoothed).astype(np.float32))
