"""A generalised word-level suffix automaton over multiple texts, stored in flat arrays.

For each position in a word sequence, it finds the longest suffix that occurs in one of the indexed
texts. It has at most two states per indexed word.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tendermart.llm.words import TokenizedTexts

ROOT = 0
NO_WINDOW = -1

_CURSOR_SPACING = 128
_LOW_32_BITS_MASK = (1 << 32) - 1
# Appended to sorted key arrays so that a binary search always returns a valid index.
_SENTINEL_KEY = np.iinfo(np.int64).max


def _pack_keys(states: np.ndarray, values: np.ndarray) -> np.ndarray:
    return states.astype(np.int64) << 32 | values


class _AutomatonBuilder:
    """Builds a suffix automaton online, one word at a time."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.longest = [-1], [0]

    def _new_state(self, longest: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.longest.append(longest)
        return len(self.moves) - 1

    def _exact_target(self, state: int, word: int) -> int:
        """Return the transition's target state, cloning it if it also covers longer sequences."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        transitions = dict(self.moves[target])
        clone = self._new_state(
            self.longest[state] + 1, self.links[target], transitions
        )
        self.links[target] = clone
        while state >= ROOT and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def extend(self, state: int, word: int) -> int:
        """Append ``word`` to the prefix represented by ``state`` and return the resulting state."""
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._new_state(self.longest[state] + 1, ROOT, {})
        while state >= ROOT and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._exact_target(state, word)
        return new_state


@dataclass(frozen=True)
class SuffixAutomaton:
    """An array-backed suffix automaton for vectorised matching.

    Each state represents a sequence of ``longest`` words and those of its suffixes that are longer
    than its suffix link's sequence. ``moves`` holds the sorted (state, vocabulary index) transition
    keys, and ``targets`` holds the corresponding target states.
    """

    vocabulary: pa.Array
    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, texts: TokenizedTexts) -> SuffixAutomaton:
        builder = _AutomatonBuilder()
        for start, end in pairwise(texts.bounds):
            state = ROOT
            for word in texts.codes[start:end].tolist():
                state = builder.extend(state, word)
        transitions = np.fromiter(
            (
                (state << 32 | word, target)
                for state, state_transitions in enumerate(builder.moves)
                for word, target in sorted(state_transitions.items())
            ),
            np.dtype((np.int64, 2)),
        )
        return cls(
            texts.vocabulary,
            moves=np.append(transitions[:, 0], _SENTINEL_KEY),
            targets=transitions[:, 1].astype(np.int32),
            links=np.array([ROOT, *builder.links[1:]], np.int32),
            longest=np.array(builder.longest, np.int32),
        )

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, words: np.ndarray
    ) -> None:
        """Extend each match in place by one known word, following suffix links on a mismatch."""
        pending = np.arange(len(words))
        while len(pending):
            keys = _pack_keys(states[pending], words[pending])
            indices = np.searchsorted(self.moves, keys)
            found = self.moves[indices] == keys
            states[pending[found]] = self.targets[indices[found]]
            pending = pending[~found]
            states[pending] = self.links[states[pending]]
            lengths[pending] = self.longest[states[pending]]
        lengths += 1

    def match(self, texts: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word of ``texts``.

        Evenly spaced cursors start in the root state and advance in lockstep. A cursor continues
        into the next cursor's range while its own match is longer, so no match is truncated.
        """
        vocab_indices = (
            pc.index_in(texts.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        words = vocab_indices[texts.codes]
        # Skip out-of-vocabulary words, since they can never match.
        known_positions = np.flatnonzero(words >= 0)
        can_extend = np.append(False, words >= 0)
        can_extend[texts.bounds] = False
        states, lengths = np.zeros((2, len(words)), np.int32)
        cursors = np.arange(0, len(known_positions), _CURSOR_SPACING)
        while len(cursors):
            pos = known_positions[cursors]
            state = states[pos - 1] * can_extend[pos]
            length = lengths[pos - 1] * can_extend[pos]
            self._advance(state, length, words[pos])
            longer = length > lengths[pos]
            states[pos[longer]], lengths[pos[longer]] = state[longer], length[longer]
            cursors = cursors[longer & (cursors < len(known_positions) - 1)] + 1
        return states, lengths

    def shortened(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the state for the last ``lengths`` words of each match of at least that length."""
        states, pending = states.copy(), np.arange(len(states))
        while len(
            pending := pending[
                self.longest[self.links[states[pending]]] >= lengths[pending]
            ]
        ):
            states[pending] = self.links[states[pending]]
        return states


@dataclass(frozen=True)
class WindowIndex:
    """An inverted index of the windows (word n-grams) that count as matching an automaton's texts.

    ``keys`` holds the sorted (state, size) keys of the distinct windows. Window ``w`` occurs in the
    texts ``owners[bounds[w]:bounds[w + 1]]``. ``inherited`` holds the longest window among each
    state's suffix-link ancestors.
    """

    keys: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    inherited: np.ndarray

    @classmethod
    def of(
        cls, automaton: SuffixAutomaton, texts: TokenizedTexts, sizes: np.ndarray
    ) -> WindowIndex:
        """Index all windows of the automaton's source texts, given a window size for each text."""
        states, lengths = automaton.match(texts)
        text_ids = texts.owners()
        is_full = lengths >= sizes[text_ids]
        text_ids = text_ids[is_full]
        window_keys = _pack_keys(
            automaton.shortened(states[is_full], sizes[text_ids]), sizes[text_ids]
        )
        order = np.argsort(window_keys, kind="stable")
        keys, starts = np.unique(window_keys[order], return_index=True)
        longest_window = np.full(len(automaton.links), NO_WINDOW, np.int32)
        np.maximum.at(longest_window, keys >> 32, np.arange(len(keys), dtype=np.int32))
        ancestors = automaton.links.copy()
        while (
            unresolved := (longest_window[ancestors] == NO_WINDOW) & (ancestors != ROOT)
        ).any():
            ancestors[unresolved] = ancestors[ancestors[unresolved]]
        offsets = np.append(starts, len(window_keys))
        return cls(
            np.append(keys, _SENTINEL_KEY),
            offsets,
            text_ids[order].astype(np.int32),
            longest_window[ancestors],
        )

    def sizes(self, windows: np.ndarray) -> np.ndarray:
        return self.keys[windows] & _LOW_32_BITS_MASK

    def ending(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the longest window that is a suffix of each match, or ``NO_WINDOW``."""
        windows = np.full(len(states), NO_WINDOW)
        candidates = np.flatnonzero(lengths >= (self.keys & _LOW_32_BITS_MASK).min())
        windows[candidates] = self._longest(states[candidates], lengths[candidates])
        return windows

    def _longest(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.keys, _pack_keys(states, lengths), "right") - 1
        return np.where(
            self.keys[indices] >> 32 == states, indices, self.inherited[states]
        )

    def texts_of(self, windows: np.ndarray) -> np.ndarray:
        """Return the ids of texts indexed under any of ``windows`` or any of their suffixes."""
        text_ids = self.owners[:0]
        while len(windows := np.unique(windows[windows != NO_WINDOW])):
            counts = self.bounds[windows + 1] - self.bounds[windows]
            shifts = np.repeat(self.bounds[windows + 1] - counts.cumsum(), counts)
            text_ids = np.union1d(
                text_ids, self.owners[np.arange(len(shifts)) + shifts]
            )
            windows = self._longest(self.keys[windows] >> 32, self.sizes(windows) - 1)
        return text_ids
