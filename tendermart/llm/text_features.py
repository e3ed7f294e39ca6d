"""Language-agnostic, document-level features for text quality classification."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tendermart.llm.words import (
    TokenizedTexts,
    split_at_offsets,
    flatten_bytes,
    split_words,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "sentence_marks": b".,:;",
    "exclamations": b"!?",
    "symbols": bytes(set(string.punctuation.encode()) - set(b".,:;!?")),
    "beyond_ascii": bytes(range(128, 256)),
}
_LETTERS = string.ascii_letters.encode() + _BYTE_CLASSES["beyond_ascii"]
_LINE_END = ord("\n")
_SHORT_WORD_BYTES = 3

FEATURES = (
    "log_words",
    "mean_word_bytes",
    "short_words",
    "letterless_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "log_words_per_line",
    "distinct_lines",
    *_BYTE_CLASSES,
)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _compute_byte_class_ratios(texts: pa.Array) -> dict[str, np.ndarray]:
    raw, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    class_ids = sum(
        i * _build_byte_mask(byte_values)
        for i, byte_values in enumerate(_BYTE_CLASSES.values(), 1)
    )
    flat_indices = np.repeat(np.arange(len(texts)) * num_classes, lengths)
    flat_indices += np.frombuffer(
        raw.to_pybytes().translate(bytes(class_ids.tolist())), np.uint8
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return dict(zip(_BYTE_CLASSES, counts.T[1:] / np.maximum(lengths, 1)))


def _compute_lexical_diversity(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-word ratio and the repeat ratio of its most frequent word."""
    pairs, frequencies = np.unique(
        words.owners() << 32 | words.codes, return_counts=True
    )
    distinct_counts = np.bincount(pairs >> 32, minlength=len(words.counts))
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, pairs >> 32, frequencies - 1)
    total = np.maximum(words.counts, 1)
    return distinct_counts / total, max_repeats / total


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text; null or empty texts get all zeros."""
    words = split_words(texts)
    total = np.maximum(words.counts, 1)
    vocab_bytes, offsets = flatten_bytes(words.vocabulary)
    letter_cumsum = np.cumsum(
        np.append(
            False, _build_byte_mask(_LETTERS)[np.frombuffer(vocab_bytes, np.uint8)]
        )
    )
    lengths = np.diff(offsets)[words.codes]
    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    lines = split_at_offsets(
        texts, lambda data: (data[:-1] == _LINE_END) & (data[1:] != _LINE_END)
    )
    distinct_ratio, top_word_ratio = _compute_lexical_diversity(words)
    features = {
        "log_words": np.log1p(words.counts),
        "mean_word_bytes": words.sums(lengths) / total,
        "short_words": words.sums(lengths <= _SHORT_WORD_BYTES) / total,
        "letterless_words": words.sums(
            (np.diff(letter_cumsum[offsets]) == 0)[words.codes]
        )
        / total,
        "distinct_words": distinct_ratio,
        "commonest_word": top_word_ratio,
        "doubled_words": words.sums(repeats_previous) / total,
        "log_words_per_line": np.log1p(words.counts / np.maximum(lines.counts, 1)),
        "distinct_lines": _compute_lexical_diversity(lines)[0],
        **_compute_byte_class_ratios(texts),
    }
    return np.column_stack([features[name] for name in FEATURES])
