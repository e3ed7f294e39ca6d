from __future__ import annotations

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tendermart.llm.language_model import LanguageModel
from tendermart.llm.tasks import CHUNK_BYTES, compute_chunk_slices
from tendermart.llm.text_features import extract_text_features
from tendermart.llm.token_ids import TextEncoder
from tendermart.llm.words import split_at_offsets, split_words
from tests.llm.samples import get_tokenizer_path

TEXTS = st.lists(st.none() | st.text("aAbÉ \t\n\x0b\x00\xa0", max_size=30), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_and_shingles_match_regex_reference(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    actual = words.vocabulary.take(words.codes).to_pylist()
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == expected

    shingles = [
        tuple(doc[i : i + 3])
        for doc in expected
        for i in range(max(len(doc) - 2, bool(doc)))
    ]
    hashes = words.shingles(3)[0].tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_at_offsets_is_lossless(texts):
    words = split_at_offsets(
        pa.array(texts, pa.string()), lambda data: data[1:] == ord(" ")
    )
    assert words.rewritten(words.vocabulary).to_pylist() == [
        (t or "").encode() for t in texts
    ]


def test_handles_chunk_without_words():
    empty_texts = pa.array([None, ""], pa.string())
    assert not extract_text_features(empty_texts).any()
    evidence = LanguageModel(("en", "und"), np.zeros((2, 1))).evidence(empty_texts)
    assert evidence.to_pylist() == [{"n_words": 0, "likelihoods": [0.5, 0.5]}] * 2
    encoder = TextEncoder(Path(get_tokenizer_path("word_bpe_49k.json")).read_text())
    assert encoder.encode(empty_texts).to_pylist() == [b"", b""]


def test_oversized_row_ends_its_chunk():
    sizes = pa.array([1, None, 3 * CHUNK_BYTES, 5, 5])
    assert compute_chunk_slices(sizes) == [slice(0, 3), slice(3, 5)]
