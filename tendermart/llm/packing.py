"""Hierarchical packing of documents into training sequences of several lengths.

Based on Yao et al., 2025. Each document is assigned to the shortest tier that fits it, so short
documents avoid the attention cost of a long window. Tiers are packed first-fit decreasing, longest
tier first. Remaining space is filled with whole documents from shorter tiers, and only then by
splitting one, so windows are exactly full and few documents are split. Windows with the same tier
and similar attention cost are then grouped into a training step and balanced across its devices.

Documents are hash-partitioned into pools of bounded size, which are planned in parallel using only
their lengths.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    Workspace,
    field,
    select_id_and_text,
    map_text_chunks,
    iter_text_chunks,
)
from tendermart.llm.token_ids import ID_BYTES, TextEncoder
from tendermart.llm.words import to_binary_array, lengths_to_offsets, flatten_bytes
from tendermart.operators.joins import lookup_join

_PLAN_COLUMNS = (
    "segment",
    "skip",
    "length",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "device",
)
# Sequence and step ids are per-pool counters, with the pool id in the high bits.
_POOL_SHIFT = 32


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: context lengths, devices per step and target pool size.

    The token budget per device and step equals the longest tier.
    """

    tiers: tuple[int, ...] = (256, 1024, 4096)
    devices: int = 8
    pool_size: int = 25_000

    def __post_init__(self) -> None:
        if not self.tiers or any(a >= b for a, b in pairwise((0, *self.tiers))):
            raise ValueError("the tiers must be positive and ascending")
        if min(self.devices, self.pool_size) < 1:
            raise ValueError("devices and pool_size must be positive")


class _Piece(NamedTuple):
    """A slice of ``length`` token ids at offset ``skip`` of the segment in pool row ``row``."""

    length: int
    row: int = 0
    skip: int = 0


def _tokenize_into_segments(
    chunks: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, longest: int
) -> Iterator[Columns]:
    """Tokenize each document, append ``end_id`` and split into segments of up to ``longest`` ids."""
    encoder = TextEncoder(tokenizer)
    # Use smaller chunks than other operators to leave memory for the tokenizer and its word cache.
    for chunk in iter_text_chunks(chunks, CHUNK_BYTES // 2):
        data, offsets = flatten_bytes(encoder.encode(chunk["text"]))
        ids = np.insert(np.frombuffer(data, "<u4"), offsets[1:] // ID_BYTES, end_id)
        doc_tokens = np.diff(offsets) // ID_BYTES + 1
        segment_counts = -(-doc_tokens // longest)
        doc_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
        start = (
            np.arange(len(doc_indices))
            - lengths_to_offsets(segment_counts)[doc_indices]
        ) * longest
        size = np.minimum(doc_tokens[doc_indices] - start, longest)
        yield {
            "id": chunk["id"].take(doc_indices),
            "start": start,
            "size": size,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids, ID_BYTES * lengths_to_offsets(size)),
        }


def _fill_window(pending: list[_Piece], capacity: int) -> list[_Piece]:
    """Greedily fill a window with the longest pieces that fit, then split one to fill the rest.

    ``pending`` is sorted by length, so the window's own tier is tried before shorter tiers.
    """
    window = []
    while capacity and pending:
        num_fitting = bisect.bisect_left(pending, _Piece(capacity + 1))
        piece = pending.pop(max(num_fitting - 1, 0))
        if piece.length > capacity:
            bisect.insort(
                pending,
                _Piece(piece.length - capacity, piece.row, piece.skip + capacity),
            )
            piece = piece._replace(length=capacity)
        window.append(piece)
        capacity -= piece.length
    return window


def _pack_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[_Piece]]]:
    def get_tier(num_tokens: int) -> int:
        return tiers[bisect.bisect_left(tiers, num_tokens)]

    pending = sorted(_Piece(length, row) for row, length in enumerate(lengths))
    windows_by_tier = {tier: [] for tier in reversed(tiers)}
    while pending:
        window = _fill_window(pending, get_tier(pending[-1].length))
        windows_by_tier[get_tier(sum(piece.length for piece in window))].append(window)
    return windows_by_tier


def _attention_cost(window: list[_Piece]) -> int:
    return sum(piece.length**2 for piece in window)


def _plan_pool(pool: pa.Table, layout: PackingConfig) -> pa.Table:
    pool = pool.sort_by(
        [("id", "ascending"), ("start", "ascending"), ("segment", "ascending")]
    )
    segment_ids = pool["segment"].to_numpy()
    sequence_id = step_id = pool["pool"][0].as_py() << _POOL_SHIFT
    zigzag_order = [*range(layout.devices), *reversed(range(layout.devices))]
    plan = []
    for tier, windows in _pack_windows(pool["size"].to_pylist(), layout.tiers).items():
        windows.sort(key=_attention_cost, reverse=True)
        for step_windows in batched(
            windows, layout.devices * (layout.tiers[-1] // tier)
        ):
            for i, window in enumerate(step_windows):
                device = zigzag_order[i % len(zigzag_order)]
                offset = 0
                for length, row, skip in window:
                    placement = (sequence_id, offset, tier, step_id, device)
                    plan.append((segment_ids[row], skip, length, *placement))
                    offset += length
                sequence_id += 1
            step_id += 1
    return pa.table(list(np.array(plan, np.int64).T), names=_PLAN_COLUMNS)


def _assign_pools(
    segments: DataFrame, pool_size: int, workspace: Workspace
) -> DataFrame:
    """Hash segments into pools by id and start, so the plan is independent of input partitioning.

    Only pools skewed by duplicate ids are redistributed, by hashing the unique segment id.
    """
    num_pools = segments.count() // pool_size + 1
    assigned = segments.withColumn(
        "pool", F.pmod(F.xxhash64("id", "start"), F.lit(num_pools))
    )
    skewed_pools = workspace.stage(
        assigned.groupBy("pool").count().filter(f"count > {2 * pool_size}")
    )
    rebalanced_pool = F.expr(
        f"IF(count IS NULL, pool, pmod(xxhash64(segment), {num_pools}))"
    )
    return lookup_join(assigned, skewed_pools, "pool", spread_by="segment").withColumn(
        "pool", rebalanced_pool
    )


def _build_packing_plan(
    texts: DataFrame, tokenizer_file: str, end_id: int, layout: PackingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the tokenized segments and a plan with the placement of each of their pieces."""
    workspace = Workspace(texts.sparkSession)
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenize = partial(
        _tokenize_into_segments,
        tokenizer=tokenizer,
        end_id=end_id,
        longest=layout.tiers[-1],
    )
    schema = f"{field(texts, 'id')}, start long, size long, doc_tokens long, ids binary"
    segments = workspace.stage(
        map_text_chunks(texts, tokenize, schema).withColumn(
            "segment", F.monotonically_increasing_id()
        )
    )
    plan_schema = ", ".join(f"`{name}` long" for name in _PLAN_COLUMNS)
    plan = workspace.stage(
        _assign_pools(
            segments.select("segment", "id", "start", "size"),
            layout.pool_size,
            workspace,
        )
        .groupBy("pool")
        .applyInArrow(lambda pool: _plan_pool(pool, layout), plan_schema)
    )
    return segments, plan


def _pieces(
    segments: DataFrame, plan: DataFrame, id_column: str, *extra_columns: str
) -> DataFrame:
    return segments.join(plan, "segment").select(
        F.col("id").alias(id_column),
        (F.col("start") + F.col("skip")).alias("start"),
        "length",
        "doc_tokens",
        *_PLAN_COLUMNS[3:],
        F.expr(
            f"substring(ids, int(skip) * {ID_BYTES} + 1, int(length) * {ID_BYTES}) AS ids"
        ),
        *extra_columns,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences and return one row per piece with its placement.

    Each document is tokenized and terminated with ``end_id``, for a total of ``doc_tokens`` tokens;
    null text is treated as empty. A piece holds ``length`` tokens from position ``start``, as
    little-endian 32-bit ``ids``, and every token belongs to exactly one piece. The piece is placed
    at ``offset`` in ``sequence_id``, a window of ``tier`` tokens assigned to ``device`` in
    ``step_id``. At most one window per pool is partially filled.

    All rows are packed, including duplicates and rows with a null id. Among equal lengths, the
    largest id is placed first and the smallest is split first. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    return _pieces(
        *_build_packing_plan(texts, tokenizer_file, end_id, layout), id_column
    )


def build_packing_manifest(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the same pieces as ``pack_documents``, with ``ids_crc32`` in place of ``ids``.

    Segments are checksummed before the shuffle. Packing always splits the shortest remaining
    segment, so token ids are shuffled only for segments no longer than the longest split one.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    segments, plan = _build_packing_plan(texts, tokenizer_file, end_id, layout)
    (max_split_size,) = (
        plan.filter("skip > 0").selectExpr("zeroifnull(max(skip + length))").first()
    )
    checksummed = segments.withColumns(
        {
            "uncut": F.crc32("ids"),
            "ids": F.when(F.col("size") <= max_split_size, F.col("ids")),
        }
    )
    pieces = _pieces(checksummed, plan, id_column, "uncut")
    return pieces.withColumn("ids_crc32", F.coalesce(F.crc32("ids"), "uncut")).drop(
        "ids", "uncut"
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Concatenate pieces into training sequences, with ``ids`` padded to ``tier`` tokens.

    ``lengths`` lists the piece lengths in order, for masking attention between pieces.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("parts")
    windows = pieces.groupBy("step_id", "device", "sequence_id", "tier").agg(
        sorted_pieces
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return windows.withColumns(
        {
            "ids": F.rpad(
                concatenated_ids, (F.col("tier") * ID_BYTES).cast("int"), padding
            ),
            "lengths": F.col("parts.length"),
        }
    ).drop("parts")
