"""Vectorised word tokenisation and shingling over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE = ord(" ")

# Maps a byte array to a mask of word boundaries, with one entry per pair of adjacent bytes.
SplitPointFn = Callable[[np.ndarray], np.ndarray]


def build_translation_table(separators: str = "", *, lower: bool = True) -> bytes:
    """Build a byte translation table that maps ASCII whitespace and ``separators`` to spaces.

    If ``lower`` is set, the table also lowercases A-Z.
    """
    delimiters = (string.whitespace + separators).encode()
    table = bytes.maketrans(delimiters, b" " * len(delimiters))
    return table.lower() if lower else table


LOWERCASE_TABLE = build_translation_table()


def generate_hash_multipliers(count: int, seed: int = 0) -> np.ndarray:
    """Generate pseudorandom 64-bit multipliers that are deterministic across machines."""
    multipliers = [xxhash.xxh3_64_intdigest(b"%d" % i, seed) | 1 for i in range(count)]
    return np.array(multipliers, np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return pa.py_buffer(b""), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: pa.Buffer | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the zero-copy inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        totals = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(
            word_values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return totals

    def rewritten(self, replacements: pa.Array) -> pa.Array:
        """Rebuild each text, replacing every word with the bytes given for its vocabulary entry."""
        data, offsets = flatten_bytes(replacements.take(self.codes))
        return to_binary_array(data, offsets[self.bounds])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all ``size``-word shingles and each text's offsets into them.

        A text with fewer than ``size`` words has one shingle, and a text with no words has none.
        """
        vocabulary = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        hashes = hashes[self.codes]
        remaining_words = np.repeat(self.bounds[1:], self.counts) - np.arange(
            len(hashes)
        )
        shingle_hashes = np.zeros_like(hashes)
        for position, multiplier in enumerate(generate_hash_multipliers(size)):
            weighted = hashes[position:] * multiplier
            acc = shingle_hashes[: len(weighted)]
            np.add(
                acc,
                weighted,
                out=acc,
                where=remaining_words[: len(weighted)] > position,
            )
        is_start = remaining_words >= size
        is_start[self.bounds[:-1][self.counts > 0]] = True
        shingle_counts = np.maximum(self.counts - size + 1, self.counts > 0)
        return shingle_hashes[is_start], lengths_to_offsets(shingle_counts)


def at_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Look up ``table[a, b]`` for each pair of adjacent bytes a and b."""
    return table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]


def _word_start_mask(
    data: np.ndarray, offsets: np.ndarray, split_fn: SplitPointFn | None
) -> np.ndarray:
    is_start = np.zeros(len(data), bool)
    if split_fn:
        is_start[1:] = split_fn(data)
    is_start[offsets[offsets < len(data)]] = True
    return is_start


def _words(
    data: np.ndarray, word_starts: np.ndarray, text_offsets: np.ndarray
) -> TokenizedTexts:
    encoded = to_binary_array(
        data, np.append(word_starts, len(data))
    ).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)


def split_words(
    texts: pa.Array,
    table: bytes = LOWERCASE_TABLE,
    split_fn: SplitPointFn | None = None,
) -> TokenizedTexts:
    """Translate texts with a table from ``build_translation_table``, then split them on spaces.

    If ``split_fn`` is given, also split at the boundaries it marks.
    """
    raw, byte_offsets = flatten_bytes(texts)
    data = np.frombuffer(raw.to_pybytes().translate(table), np.uint8)
    non_space = data != SPACE
    is_start = _word_start_mask(data, byte_offsets, split_fn)
    is_start[1:] |= ~non_space[:-1]
    is_start &= non_space
    text_offsets = np.searchsorted(np.flatnonzero(is_start), byte_offsets)
    return _words(
        data.compress(non_space),
        np.flatnonzero(is_start.compress(non_space)),
        text_offsets,
    )


def split_at_offsets(texts: pa.Array, split_fn: SplitPointFn) -> TokenizedTexts:
    """Split texts at the boundaries marked by ``split_fn``, preserving every byte."""
    raw, byte_offsets = flatten_bytes(texts)
    data = np.frombuffer(raw, np.uint8)
    word_starts = np.flatnonzero(_word_start_mask(data, byte_offsets, split_fn))
    return _words(data, word_starts, np.searchsorted(word_starts, byte_offsets))
