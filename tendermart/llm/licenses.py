"""Detects license text using MinHash LSH candidates verified by shingle containment.

Texts are scanned with sliding windows of several widths, and each template is matched at the
smallest width guaranteed to contain it. The containment threshold then gives a lower bound on the
Jaccard similarity of window and template, which determines the number of bands needed for the
requested false negative probability.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.llm.license_templates import TEMPLATES
from tendermart.llm.tasks import Columns, field, select_id_and_text, map_text_chunks
from tendermart.llm.words import (
    TokenizedTexts,
    build_translation_table,
    generate_hash_multipliers,
    split_words,
)

MAX_TEMPLATES = 10_000

_ALPHANUMERIC_TABLE = build_translation_table(string.punctuation)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
# Window width in strides. Any passage up to two strides long fits entirely in some window.
_STRIDES_PER_WINDOW = 3
# Inserted words, such as a name and a year, may make a passage this much longer than its template.
_WINDOW_SIZE_FACTOR = 1.25
_ROWS_PER_BAND = 2
_FILTER_BITS = 22
_WINDOWS_PER_BATCH = 512


def _words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    return split_words(normalized, _ALPHANUMERIC_TABLE)


def compute_num_bands(similarity: float, miss_probability: float) -> int:
    """Return the minimum number of LSH bands that meets ``miss_probability`` at ``similarity``."""
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**_ROWS_PER_BAND))
    )


@dataclass(frozen=True)
class _WindowScale:
    """A window width and the MinHash parameters for the templates assigned to it."""

    stride: int
    multipliers: np.ndarray
    wording: np.ndarray
    fewest_needed: int

    def windows(
        self, hashes: np.ndarray, offsets: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the start offsets of windows with enough template shingles to possibly match."""
        hits = candidates[np.isin(hashes[candidates], self.wording)]
        text_starts = offsets[np.searchsorted(offsets, hits, "right") - 1, None]
        strides = (hits[:, None] - text_starts) // self.stride - np.arange(
            _STRIDES_PER_WINDOW
        )
        starts = (text_starts + strides * self.stride)[strides >= 0]
        starts, counts = np.unique(starts, return_counts=True)
        return starts[counts >= self.fewest_needed]

    def band_keys(self, shingle_sets: np.ndarray) -> np.ndarray:
        """Compute the LSH band keys for each row of shingles, using this scale's hash functions."""
        signatures = shingle_sets[:, :1] * self.multipliers
        for shingles in shingle_sets.T[1:]:
            np.minimum(signatures, shingles[:, None] * self.multipliers, out=signatures)
        return (
            signatures.reshape(len(shingle_sets), -1, _ROWS_PER_BAND)
            .sum(axis=2)
            .view(np.int64)
        )


def _build_template_index(
    templates: Sequence[tuple[str, str]],
    words: int,
    threshold: float,
    miss_probability: float,
) -> tuple[list[_WindowScale], pa.Table]:
    """Build the window scales and a table of each template's shingles and band keys."""
    tokenized = _words(pa.array([text for _, text in templates]))
    if tokenized.counts.min() < words:
        raise ValueError(f"every template needs at least {words} words")
    hashes, offsets = tokenized.shingles(words)
    by_stride = defaultdict(dict)
    for template_id, (start, end) in enumerate(pairwise(offsets)):
        min_stride = (int(_WINDOW_SIZE_FACTOR * (end - start)) - 1) / (
            _STRIDES_PER_WINDOW - 1
        )
        by_stride[2 ** math.ceil(math.log2(max(min_stride, 1)))][template_id] = (
            np.unique(hashes[start:end])
        )
    scales, rows = [], []
    for stride, shingle_sets in by_stride.items():
        sizes = np.array([len(shingles) for shingles in shingle_sets.values()])
        min_overlap = np.ceil(np.round(threshold * sizes, 9))
        min_similarity = (
            min_overlap / (_STRIDES_PER_WINDOW * stride + sizes - min_overlap)
        ).min()
        num_hashes = _ROWS_PER_BAND * compute_num_bands(
            min_similarity, miss_probability
        )
        all_shingles = np.concatenate(list(shingle_sets.values()))
        scales.append(
            _WindowScale(
                stride,
                generate_hash_multipliers(num_hashes, stride),
                all_shingles,
                min_overlap.min(),
            )
        )
        rows += [
            {
                "template": template_id,
                "license": templates[template_id][0],
                "wording": shingles.view(np.int64),
                "bands": scales[-1].band_keys(shingles[None])[0],
            }
            for template_id, shingles in shingle_sets.items()
        ]
    return scales, pa.Table.from_pylist(rows)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _hash_windows(
    chunks: Iterator[pa.RecordBatch], scales: list[_WindowScale], words: int
) -> Iterator[Columns]:
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[
        np.concatenate([scale.wording for scale in scales]) >> (64 - _FILTER_BITS)
    ] = True
    for chunk in chunks:
        hashes, offsets = _words(chunk["text"]).shingles(words)
        candidates = np.flatnonzero(prefilter[hashes >> (64 - _FILTER_BITS)])
        for scale in scales:
            window_starts = scale.windows(hashes, offsets, candidates)
            for batch_start in range(0, len(window_starts), _WINDOWS_PER_BATCH):
                starts = window_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
                text_indices = np.searchsorted(offsets, starts, "right") - 1
                positions = starts[:, None] + np.arange(
                    _STRIDES_PER_WINDOW * scale.stride
                )
                # A window that runs past the end of its text is padded with the last shingle.
                windows = hashes[
                    np.minimum(positions, offsets[text_indices + 1, None] - 1)
                ]
                yield {
                    "id": chunk["id"].take(text_indices),
                    "start": starts - offsets[text_indices],
                    "shingles": _matrix_to_list_array(windows.view(np.int64)),
                    "bands": _matrix_to_list_array(scale.band_keys(windows)),
                }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    threshold: float = 0.8,
    miss_probability: float = 1e-6,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and matching (license, text) entry in ``templates``.

    A template matches if some window contains at least ``threshold`` of its distinct shingles,
    ignoring case and punctuation. The false negative probability is at most ``miss_probability``.
    Each row has the ``license``, the ``template`` index, the highest ``containment`` and the span
    of that match as ``first_word`` (zero-based) and ``last_word``; ties go to the earliest span.
    Related licenses share most of their text, so ``best`` is false if an overlapping match for
    another template has higher containment, or equal containment and a longer span.

    Texts are scanned in full. Texts with no match, including null and empty ones, produce no rows.
    Rows with the same id are treated as one document, as are all rows with a null id. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < len(templates) <= MAX_TEMPLATES:
        raise ValueError(f"between 1 and {MAX_TEMPLATES} templates are needed")
    if not (0 < threshold <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the threshold and the miss probability must lie between 0 and 1"
        )
    scales, index_table = _build_template_index(
        templates, shingle_words, threshold, miss_probability
    )
    index = docs.sparkSession.createDataFrame(index_table)
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "text", F.make_valid_utf8("text")
    )
    windows = map_text_chunks(
        texts,
        partial(_hash_windows, scales=scales, words=shingle_words),
        f"{field(texts, 'id')}, start long, shingles array<long>, bands array<long>",
    )
    candidates = (
        windows.select("id", "start", "shingles", F.explode("bands").alias("band"))
        .join(
            F.broadcast(index.select("template", F.explode("bands").alias("band"))),
            "band",
        )
        .drop("band")
        .distinct()
    )
    positions_sql = "filter(sequence(0, size(shingles) - 1), i -> array_contains(common, shingles[i]))"
    match_sql = f"""struct(
        -size(common) / size(wording) AS shortfall,
        start + array_min({positions_sql}) AS first_word,
        start + array_position(shingles, element_at(common, -1)) + {shingle_words - 2} AS last_word
    )"""
    matches = (
        candidates.join(F.broadcast(index.drop("bands")), "template")
        .withColumn("common", F.array_intersect("shingles", "wording"))
        .filter(F.size("common") / F.size("wording") >= threshold)
        .groupBy("id", "license", "template")
        .agg(F.expr(f"min({match_sql}) AS p"))
    )
    has_better_match_sql = """exists(
        collect_list(p) OVER (PARTITION BY id),
        o -> o.first_word <= p.last_word AND p.first_word <= o.last_word
            AND (o.shortfall, o.first_word - o.last_word)
                < (p.shortfall, p.first_word - p.last_word)
    )"""
    return matches.select(
        F.col("id").alias(id_column),
        "license",
        "template",
        (-F.col("p.shortfall")).alias("containment"),
        "p.first_word",
        "p.last_word",
        F.expr(f"NOT {has_better_match_sql} AS best"),
    )
