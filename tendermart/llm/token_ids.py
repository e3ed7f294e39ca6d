"""Token ids of many texts from a ``tokenizers`` file, asking the tokenizer once per word."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tendermart.llm.words import (
    LOWERCASE_TABLE,
    at_pairs,
    to_binary_array,
    lengths_to_offsets,
    split_words,
)

ID_BYTES = 4

_WORD_CACHE_SIZE = 1_000_000
_TEXTS_PER_BATCH = 256
# The Latin, Greek and Cyrillic letters, none of which combines with another.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x386, 0x482)])))
_PROBE_TEXT = "It's THE  tokenizer's\tjob, isn't it?!\n\nWe'll see:ÉTÉ Straße 12.5km (a-b)_c 語 . End "


def pack_token_ids(lists: list[list[int]]) -> pa.Array:
    """Each list as little-endian unsigned 32-bit integers in one binary value."""
    ids = np.fromiter(chain.from_iterable(lists), "<u4")
    return to_binary_array(
        ids, ID_BYTES * lengths_to_offsets([len(each) for each in lists])
    )


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.Array:
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    batches = batched((text.decode(errors="replace") for text in raw), _TEXTS_PER_BATCH)
    return pa.concat_arrays(
        [pack_token_ids([]), *(pack_token_ids(encode(list(some))) for some in batches)]
    )


class TextEncoder:
    """Gives exactly the tokenizer's ids, without added special tokens, as ``packed_ids``.

    Some tokenizers lower the case, drop white space and part letters from punctuation. Their ids
    can be put together from those of single words, which is many times faster. A probe finds out
    whether this is such a tokenizer; any other gets the whole texts.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, so the library's own threads would only get in each other's way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = "|".join(rf"\Q{token.content}\E" for token in added)
        self._cuts = np.zeros((256, 256), bool)
        letters = list(string.ascii_letters.encode())
        marks = list(string.punctuation.encode())
        self._cuts[np.ix_(letters, marks)] = True
        self._words = self._ids = pa.array([], pa.large_binary())
        self._spellings = self._letter_spellings()
        probe = pa.array([_PROBE_TEXT])
        self._by_words = self._spellings and self._from_words(probe).equals(
            self._whole(probe)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_words:
            return self._whole(texts)
        ids = self._from_words(texts)
        if not self._added_tokens:
            return ids
        # The spelling of a special token would not survive being cut into words.
        special = pc.match_substring_regex(
            texts.fill_null(""), f"(?i){self._added_tokens}"
        )
        return pc.replace_with_mask(ids, special, self._whole(texts.filter(special)))

    def _letter_spellings(self) -> dict[int, str]:
        """How each letter that stays inside a word looks by the time it reaches the model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        if normalizer is None or splitter is None:
            return {}
        seen = {
            c: splitter.pre_tokenize_str(normalizer.normalize_str(f"a{c}a"))
            for c in _LETTERS
        }
        return {
            ord(letter): parts[0][0][1:-1]
            for letter, parts in seen.items()
            if len(parts) == 1
        }

    def _whole(self, texts: pa.Array) -> pa.Array:
        def encode(some: list[str]) -> list[list[int]]:
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            return [encoding.ids for encoding in encodings]

        return _encode_in_batches(texts, encode)

    def _new_words(self, words: pa.Array) -> pa.Array:
        """Words of nothing but letters go straight to the model, in a third of the time."""
        tokenize = self._tokenizer.model.tokenize
        spellings = self._spellings

        def encode(some: list[str]) -> list[list[int]]:
            return [
                [token.id for token in tokenize(word.translate(spellings))]
                for word in some
            ]

        letters = "".join(map(chr, spellings))
        plain = pc.match_substring_regex(
            words.view(pa.large_string()), f"^[{letters}]+$"
        )
        other = pc.invert(plain)
        ids = pc.replace_with_mask(
            words, plain, _encode_in_batches(words.filter(plain), encode)
        )
        return pc.replace_with_mask(ids, other, self._whole(words.filter(other)))

    def _from_words(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, LOWERCASE_TABLE, partial(at_pairs, self._cuts))
        # The words met first are the common ones, so they are the ones worth remembering.
        known = self._words[:_WORD_CACHE_SIZE]
        ids = self._ids[:_WORD_CACHE_SIZE]
        merged = pa.concat_arrays([known, words.vocabulary]).dictionary_encode()
        self._words = merged.dictionary
        self._ids = pa.concat_arrays([ids, self._new_words(self._words[len(known) :])])
        return words.rewritten(self._ids.take(merged.indices[len(known) :]))
