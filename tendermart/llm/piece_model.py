"""Load a SentencePiece model file into a piece table and pre-tokenization rules."""

from __future__ import annotations

import re
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from tendermart.llm.words import (
    TokenizedTexts,
    at_pairs,
    split_at_offsets,
    flatten_bytes,
)

MAX_PIECE_LENGTH = 64
# Merge priorities are single characters that sort above the lattice's own and below these two.
NEVER, _AT_ONCE = "\U0010ffff", "\U0010fffe"
_LOWEST_PRIORITY = 0xE000

_SPACE_MARK = "▁"
# Unigram scoring: an unknown character gets the lowest piece score minus the penalty, and a
# user-defined piece gets the bonus for every byte after the first.
_UNKNOWN_PENALTY = 10.0
_USER_DEFINED_BONUS = 0.1
_PIECE_TABLE_SCHEMA = pa.schema(
    {
        "piece": pa.string(),
        "ids": pa.binary(),
        "score": pa.float32(),
        "left_size": pa.int32(),
        "priority": pa.string(),
        "ready": pa.string(),
        "timing": pa.string(),
    }
)


class _LastMerge(NamedTuple):
    """The final BPE merge that produces a piece. Merges apply in descending priority order."""

    left_size: int
    priority: str
    # Priority at which the right part is complete, if lower than this merge's own priority.
    ready: str | None
    # Priorities until which other merges can take the right part, and at which the piece completes.
    timing: str


def _compute_merges(piece: str, priorities: dict[str, str]) -> list[tuple[str, int]]:
    """Return the (priority, boundary offset) of each merge within a piece, in merge order."""
    offsets, merges = list(range(len(piece) + 1)), []
    while candidates := [
        priorities.get(piece[a:b], "") for a, b in zip(offsets, offsets[2:])
    ]:
        if not (priority := max(candidates)):
            break
        merges.append((priority, offsets.pop(candidates.index(priority) + 1)))
    return merges


def _find_last_merge(piece: str, priorities: dict[str, str]) -> _LastMerge | None:
    """Return a piece's final merge, or None for a single character or an unreachable piece."""
    merges = _compute_merges(piece, priorities)
    if not merges or len(merges) < len(piece) - 1:
        return None
    priority, left_size = merges[-1]
    right_steps = [
        step for step, (_, offset) in enumerate(merges) if offset > left_size
    ]
    ready = min((merges[step][0] for step in right_steps), default=_AT_ONCE)
    timing = min(merges[max(right_steps, default=-1) + 1 :])[0] + min(merges)[0]
    return _LastMerge(left_size, priority, ready if ready < priority else None, timing)


class _SplitPointFinder:
    """Finds byte boundaries that no piece can span, using two bytes of context on either side.

    Splitting there preserves the segmentation and greatly reduces the number of distinct words.
    """

    _JOINED, _CUT, _DOUBTFUL = range(3)
    # Masks for the context bytes a piece covers: all four, all but the first, all but the last.
    _COVERED = {(2, 2): 0xFFFFFFFF, (1, 2): 0x00FFFFFF, (2, 1): 0xFFFFFF00}
    _HASH_BITS = 18

    def __init__(self, pieces: list[bytes]) -> None:
        interior = {
            (p[:pos][-2:], p[pos:][:2]) for p in pieces for pos in range(1, len(p))
        }
        self._pairs = np.full((256, 256), self._CUT, np.uint8)
        for left, right in interior:
            self._pairs[left[-1], right[0]] = self._DOUBTFUL
        for piece in pieces:
            if len(piece) == 2:
                self._pairs[tuple(piece)] = self._JOINED
        self._pairs[:, 0x80:0xC0] = self._JOINED
        self._contexts = np.zeros((len(self._COVERED), 1 << self._HASH_BITS), bool)
        for seen, shape in zip(self._contexts, self._COVERED):
            pairs = [
                (left, right)
                for left, right in interior
                if (len(left), len(right)) == shape
            ]
            padded = b"".join(
                left.rjust(2, b"\0") + right.ljust(2, b"\0") for left, right in pairs
            )
            seen[self._hashed(np.frombuffer(padded, ">u4"))] = True

    def _hashed(self, contexts: np.ndarray) -> np.ndarray:
        return contexts * np.uint32(0x9E3779B1) >> (32 - self._HASH_BITS)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a split mask. Bytes outside a text count as 0, so texts split independently."""
        states = at_pairs(self._pairs, data)
        ambiguous = np.flatnonzero(states == self._DOUBTFUL)
        padded = np.pad(data, 1)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        windows = np.column_stack([padded[ambiguous + i] for i in range(4)])
        windows[is_boundary[ambiguous], 0] = windows[is_boundary[ambiguous + 2], 3] = 0
        contexts = windows.view(">u4").ravel()
        may_span = np.zeros(len(ambiguous), bool)
        for seen, mask in zip(self._contexts, self._COVERED.values()):
            may_span |= seen[self._hashed(contexts & np.uint32(mask))]
        states[ambiguous[~may_span]] = self._CUT
        return states == self._CUT


class PieceModel:
    """A unigram or BPE model. Pieces are stored with plain spaces instead of the U+2581 marker."""

    def __init__(self, model_file: str) -> None:
        self._serialized = Path(model_file).read_bytes()
        model = model_format.ModelProto.FromString(self._serialized)
        norm_spec = model.normalizer_spec
        trainer_spec = model.trainer_spec
        if trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        if trainer_spec.treat_whitespace_as_suffix or not norm_spec.escape_whitespaces:
            raise ValueError(
                "only models that mark a space in front of a word are supported"
            )
        self.by_merges = trainer_spec.model_type == trainer_spec.BPE
        self._rewrites_text = (
            bool(norm_spec.precompiled_charsmap) or norm_spec.remove_extra_whitespaces
        )
        self.adds_space = norm_spec.add_dummy_prefix
        self._read_pieces(model)

    def _read_pieces(self, model: model_format.ModelProto) -> None:
        texts = [piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces]
        kind = model_format.ModelProto.SentencePiece

        def get_ids(*kinds: int) -> list[int]:
            return [i for i, piece in enumerate(model.pieces) if piece.type in kinds]

        self.unknown_id, self.silent_ids = get_ids(kind.UNKNOWN)[0], get_ids(
            kind.CONTROL
        )
        self.byte_ids = sorted(get_ids(kind.BYTE), key=texts.__getitem__)
        surfaces = dict.fromkeys(self.silent_ids, b"")
        surfaces |= {i: bytes([value]) for value, i in enumerate(self.byte_ids)}
        surfaces[self.unknown_id] = model.trainer_spec.unk_surface.encode()
        self.surfaces = pa.array(
            [surfaces.get(i, text.encode()) for i, text in enumerate(texts)],
            pa.large_binary(),
        )
        self.starts_word = np.array([text.startswith(" ") for text in texts])

        # BPE allows unused pieces as intermediate merges, then splits them again in the output.
        regular_ids = (
            get_ids(kind.NORMAL, kind.UNUSED)
            if self.by_merges
            else get_ids(kind.NORMAL)
        )
        scores = {texts[i]: model.pieces[i].score for i in regular_ids}
        user_pieces = [texts[i] for i in get_ids(kind.USER_DEFINED)]
        self.longest_piece = max(map(len, [*scores, *user_pieces]))
        if self.longest_piece > MAX_PIECE_LENGTH:
            raise ValueError(
                f"only pieces of up to {MAX_PIECE_LENGTH} characters are supported"
            )
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._seams = _SplitPointFinder(
            [piece.encode() for piece in (*scores, *user_pieces)]
        )
        longest_first = sorted(
            (piece.encode() for piece in user_pieces), key=len, reverse=True
        )
        self._unmergeable = (
            b"|".join(map(re.escape, longest_first)) if self.by_merges else b""
        )

        ids = {texts[i]: [i] for i in (*regular_ids, *get_ids(kind.USER_DEFINED))}
        if self.by_merges:
            attrs = self._by_merges(scores)
            attrs |= {
                piece: {"timing": _AT_ONCE if len(piece) > 1 else None}
                for piece in user_pieces
            }
            for piece in sorted((texts[i] for i in get_ids(kind.UNUSED)), key=len):
                if split := attrs.get(piece, {}).get("left_size"):
                    parts = piece[:split], piece[split:]
                    ids[piece] = [
                        i
                        for part in parts
                        for i in ids.get(part) or self._unknown(part)
                    ]
        else:
            scores |= {
                piece: _USER_DEFINED_BONUS * (len(piece.encode()) - 1)
                for piece in user_pieces
            }
            attrs = {piece: {"score": score} for piece, score in scores.items()}
        rows = [
            {
                "piece": piece,
                "ids": np.array(ids[piece], "<u4").tobytes(),
                **attrs[piece],
            }
            for piece in attrs
        ]
        self.table = pa.Table.from_pylist(rows, _PIECE_TABLE_SCHEMA)

    @staticmethod
    def _by_merges(scores: dict[str, float]) -> dict[str, dict]:
        """Map reachable pieces to their final merge, and single characters to an empty dict."""
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}
        priorities = {
            piece: chr(_LOWEST_PRIORITY + ranks[scores[piece]]) for piece in scores
        }
        merges = {piece: _find_last_merge(piece, priorities) for piece in scores}
        reachable = {piece: merge._asdict() for piece, merge in merges.items() if merge}
        return {piece: {} for piece in scores if len(piece) == 1} | reachable

    def _unknown(self, character: str) -> list[int]:
        if not self.byte_ids:
            return [self.unknown_id]
        return [self.byte_ids[value] for value in character.encode()]

    def __getstate__(self) -> dict:
        """Skip pickling the piece table, which tasks join, and the lazily loaded normaliser."""
        excluded = ("table", "_normaliser")
        return {
            name: value for name, value in vars(self).items() if name not in excluded
        }

    @cached_property
    def _normaliser(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._serialized)

    def _cuts(self, data: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return a mask of safe split points and both ends of unmergeable user-defined pieces."""
        _, offsets = flatten_bytes(texts)
        split_mask = np.pad(self._seams.cuts(data, offsets), 1)
        if self._unmergeable:
            pattern = re.compile(self._unmergeable)
            for start, end in pairwise(offsets):
                split_mask[
                    [
                        pos
                        for m in pattern.finditer(data, start, end)
                        for pos in m.span()
                    ]
                ] = 1
        return split_mask[1:-1]

    def words(self, texts: pa.Array) -> TokenizedTexts:
        """Normalise the texts and split them into words at boundaries that no piece can span."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self._rewrites_text:
            texts = pa.array(
                map(self._normaliser.normalize, texts.to_pylist()), pa.large_string()
            )
        elif self.adds_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        return split_at_offsets(texts, partial(self._cuts, texts=texts))
