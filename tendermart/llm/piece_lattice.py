"""Segments words into SentencePiece ids in Spark SQL.

A word's substrings are joined to the piece table, the resulting lattice edges are grouped by word,
and a higher-order ``aggregate`` folds them into the best path (Viterbi). The forward pass selects
the best edge ending at each position, and backtracking then recovers the path.

Unigram models select the path with the highest total score. In byte-pair encoding (BPE) models,
scores only define the merge order, and summing them would give a different segmentation. Instead,
an edge is selected if it merges the path's last piece with a symbol on its left before any other
merge would consume that symbol. Both reproduce the model's own segmentation exactly.

Words are processed in blocks, and most fit in one. The fold only looks back one block, and repeated
blocks within a word share their edges, so words of any length are supported.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.llm.piece_model import MAX_PIECE_LENGTH, NEVER, PieceModel
from tendermart.llm.token_ids import ID_BYTES

_BLOCK_SIZE = MAX_PIECE_LENGTH
# An edge key encodes (distinct block index within the word, end position, size) as digits in this
# base. Edges therefore sort by end position, with the single-character edge first at each one.
_BASE = 2 * _BLOCK_SIZE


class _FoldSpec(NamedTuple):
    """SQL fragments that define the forward pass for a model type."""

    # Edge fields in addition to ``key`` and ``ids``.
    merits: str
    # Initial value of ``carried`` for the first block.
    nothing: str
    # Initial state for a block, and the state update for each edge ``e``.
    opening: str
    step: str
    # Carry-over derived from a block's final state, and the selected piece sizes derived from that.
    closing: str
    sizes: str


def _unigram_fold(model: PieceModel) -> _FoldSpec:
    """Build the unigram fold, which tracks the best score and last piece size at each position."""
    position = "size(carried) + e.stop - 1"
    edge_score = f"coalesce(score, float({model.unknown_score}))"
    path_score = f"state[{position} - e.size].score + e.score"
    return _FoldSpec(
        merits=f"stop - lead AS stop, stop - start AS size, {edge_score} AS score",
        nothing="array(struct(0D AS score, 0 AS size))",
        opening="carried",
        step=f"""IF(get(state, {position}).score > {path_score},
            state,
            array_append(slice(state, 1, {position}), struct({path_score} AS score, e.size AS size)))""",
        closing=f"slice(state, size(carried) + 1, {_BLOCK_SIZE})",
        sizes="array_join(transform(closed, best -> chr(best.size)), '')",
    )


def _byte_pair_fold() -> _FoldSpec:
    """Build the BPE fold, whose state lists the ``timing`` and span of each edge selected so far.

    A symbol's span is therefore followed by the timing of the merge that consumes it or, if there
    is none, by ``chr(0)``, which starts the next position. The state is a string because Spark
    searches strings much faster than arrays.
    """

    def encode_span(start: str, stop: str) -> str:
        """Return SQL encoding a span as two characters: its end modulo two blocks, and its size."""
        return f"chr(128 + pmod(base + {stop} - lead, {2 * _BLOCK_SIZE})) || chr({stop} - {start})"

    split = "(start + left_size)"
    competing_merge = "substring_index(state, e.left, -1)"
    return _FoldSpec(
        merits=f"""coalesce(timing, chr(0)) || {encode_span("start", "stop")} AS entry,
            {encode_span("start", split)} AS left,
            {encode_span(split, "stop")} AS right,
            priority,
            ready""",
        nothing="''",
        opening=f"'{NEVER}' || carried",
        step=f"""IF(e.left IS NULL
                OR endswith(state, e.right) AND e.priority > {competing_merge}
                    AND (e.ready IS NULL OR e.ready > substring({competing_merge}, 2, 1)),
            state || e.entry,
            state)""",
        closing="substring(state, length(carried) + 2)",
        sizes=r"regexp_replace(closed, r'\x00[^\x00]*([^\x00])', '$1')",
    )


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _block_edges_sql(block: str) -> str:
    """Return SQL for a block's edges, using the offsets in ``bounds`` (null for a single block)."""
    block_edges = (
        f"slice(edges, bounds[{block}] + 1, bounds[{block} + 1] - bounds[{block}])"
    )
    return f"IF(bounds IS NULL, edges, {block_edges})"


def _best_piece_sizes_sql(fold: _FoldSpec) -> str:
    """Return SQL for the size of the last piece on the best path to each position, one byte each."""
    block_fold = f"""aggregate({_block_edges_sql("block")},
        {fold.opening}, (state, e) -> {fold.step}, state -> {fold.closing})"""
    next_state = (
        f"struct(closed AS carried, past.sizes || binary({fold.sizes}) AS sizes)"
    )
    step = _let("carried", "past.carried", _let("closed", block_fold, next_state))
    initial_state = f"struct({fold.nothing} AS carried, X'' AS sizes)"
    return f"aggregate(blocks, {initial_state}, (past, block) -> {step}).sizes"


def _backtrack_sql() -> str:
    """Return SQL that recovers a word's ids by backtracking through ``sizes``, last block first."""

    def build_state(stop: str, ids: str) -> str:
        """Return SQL for the state: a position in block k, its best edge and the ids after it."""
        size = f"ascii(string(substring(sizes, k * {_BLOCK_SIZE} + {stop}, 1)))"
        key = f"(bigint(blocks[k]) * {_BASE} + {stop}) * {_BASE} + {size}"
        return f"struct({stop} AS stop, {key} AS key, {ids} AS ids)"

    next_state = build_state(f"(part.stop - int(e.key % {_BASE}))", "e.ids || part.ids")
    block_fold = f"""aggregate(
        reverse({_block_edges_sql("blocks[k]")}),
        {build_state("path.stop", "X''")},
        (part, e) -> IF(e.key = part.key, {next_state}, part),
        part -> struct(part.stop + {_BLOCK_SIZE} AS stop, part.ids || path.ids AS ids))"""
    initial_state = (
        f"struct((length(sizes) - 1) % {_BLOCK_SIZE} + 1 AS stop, X'' AS ids)"
    )
    return f"aggregate(sequence(size(blocks) - 1, 0), {initial_state}, (path, k) -> {block_fold}).ids"


def _fallback_ids_sql(model: PieceModel) -> str:
    """Return SQL for an out-of-vocabulary ``piece``: its byte fallback ids, or the unknown id."""
    if not model.byte_ids:
        return f"X'{model.unknown_id.to_bytes(ID_BYTES, 'little').hex()}'"
    byte_ids_hex = np.array(model.byte_ids, "<u4").tobytes().hex()
    byte_values = (
        f"int(conv(substring(hex(piece), {2 * i + 1}, 2), 16, 10))" for i in range(4)
    )
    id_exprs = (
        f"substring(X'{byte_ids_hex}', {value} * {ID_BYTES} + 1, {ID_BYTES})"
        for value in byte_values
    )
    return " || ".join(f"coalesce({expr}, X'')" for expr in id_exprs)


def _distinct_blocks(words: DataFrame, lead: int) -> DataFrame:
    """Return one row per distinct ``block`` of a word, indexed by ``kind``.

    ``whole`` holds the input row and the order of its blocks. A block consists of a marker digit,
    the preceding ``lead`` characters and its own characters. The marker is 0 for a word's first
    block, which has no preceding characters, and then alternates between 2 and 1.
    """
    block = f"IF(k = 0, '0', string(k % 2 + 1) || right(parts[k - 1], {lead})) || part"
    parts = f"regexp_extract_all(word, '(?s).{{1,{_BLOCK_SIZE}}}', 0)"
    blocks = _let("parts", parts, f"transform(parts, (part, k) -> {block})")
    block_index = "IF(k = 0, 0, int(array_position(kinds, block)) - 1)"
    word_struct = f"struct({', '.join(words.columns)}, transform(blocks, (block, k) -> {block_index}) AS blocks)"
    distinct = _let(
        "kinds", "array_distinct(blocks)", f"array(struct(kinds, {word_struct}))"
    )
    return words.selectExpr(
        "number", f"inline_outer({_let('blocks', blocks, distinct)}) AS (kinds, whole)"
    ).selectExpr("number", "whole", "posexplode(kinds) AS (kind, block)")


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the packed ``ids`` to rows with a normalised ``word`` and a unique ``number``.

    The piece table is the size of the model's vocabulary and is broadcast. No shuffle is needed if
    the input is already partitioned by ``number``.
    """
    pieces = F.broadcast(words.sparkSession.createDataFrame(model.table))
    fold = _byte_pair_fold() if model.by_merges else _unigram_fold(model)
    key = f"(bigint(kind) * {_BASE} + stop - lead) * {_BASE} + stop - start AS key"
    edge = f"struct({key}, coalesce(ids, {_fallback_ids_sql(model)}) AS ids, {fold.merits})"
    word_if_first_edge = "IF(kind = 0 AND stop = 1, whole, NULL)"
    min_start = f"greatest(stop - {model.longest_piece}, 0)"
    block_offsets = f"""IF(size(blocks) = 1, NULL, filter(sequence(0, size(edges)),
        i -> i = size(edges) OR edges[i].key % {_BASE**2} = {_BASE + 1}))"""
    return (
        _distinct_blocks(words, lead=model.longest_piece - 1)
        .withColumns(
            {
                "base": F.expr(f"IF(startswith(block, '2'), {_BLOCK_SIZE}, 0)"),
                "lead": F.expr(
                    f"IF(startswith(block, '0'), 0, {model.longest_piece - 1})"
                ),
            }
        )
        .selectExpr("*", "explode(sequence(lead + 1, length(block) - 1)) AS stop")
        .selectExpr("*", f"explode(sequence({min_start}, stop - 1)) AS start")
        .selectExpr("*", "substring(block, start + 2, stop - start) AS piece")
        .join(pieces, "piece", "left")
        .filter("ids IS NOT NULL OR stop - start = 1")
        # Build edges in a generator to use codegen; inside the aggregate they would be interpreted.
        .selectExpr(
            "number",
            f"inline(array(struct({edge}, {word_if_first_edge}))) AS (edge, whole)",
        )
        .groupBy("number")
        .agg(
            F.expr("sort_array(collect_list(edge)) AS edges"),
            F.expr("max(whole) AS whole"),
        )
        .select("edges", "whole.*")
        .withColumn("bounds", F.expr(block_offsets))
        .selectExpr(
            *words.columns,
            f"{_let('sizes', _best_piece_sizes_sql(fold), _backtrack_sql())} AS ids",
        )
    )
