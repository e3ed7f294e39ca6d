from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tendermart.llm import queries
from tendermart.llm.packing import (
    PackingConfig,
    pack_documents,
    build_packing_manifest,
    assemble_sequences,
)
from tendermart.llm.token_ids import TextEncoder
from tests.llm.samples import (
    generate_text,
    table,
    get_tokenizer_path,
    collect_row_counts,
)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SMALL_LAYOUT = PackingConfig(tiers=(16, 64, 256), devices=2, pool_size=300)


def encode_texts(
    texts: list, tokenizer_name: str = WORD_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(token_bytes: bytes) -> list[int]:
    return np.frombuffer(token_bytes, "<u4").tolist()


def group_pieces(chunks: list, group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[sort_key]):
        groups[chunk[group_key]].append(chunk)
    return groups


def assert_contiguous(chunks: list, offset_column: str) -> int:
    boundaries = np.cumsum([0, *(chunk.length for chunk in chunks)]).tolist()
    assert [chunk[offset_column] for chunk in chunks] == boundaries[:-1]
    return boundaries[-1]


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(3)
    fragments = [*"aBsTtdé'''..,!-<|>12 \n\t ̸́;Σİ語🦜\x1c\x00", "'ll", "<|endoftext|>"]
    texts = [
        None,
        "",
        "<|ENDOFTEXT|>",
        *("".join(rng.choices(fragments, k=12)) for _ in range(5_000)),
    ]
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())
    actual = [
        token_ids
        for batch in (texts[:99], texts[99:])
        for token_ids in encoder.encode(pa.array(batch))
    ]
    assert [
        unpack_token_ids(token_ids.as_py()) for token_ids in actual
    ] == encode_texts(texts, name)


def test_chunks_cover_documents_fill_sequences_and_balance_steps(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        generate_text(rng, 30_000),
        *(generate_text(rng, int(rng.expovariate(0.07))) for _ in range(900)),
    ]
    docs_df = table(spark, enumerate(texts))
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=2, layout=SMALL_LAYOUT
    )
    chunks = packed_df.collect()
    expected = encode_texts(texts)
    chunks_by_doc = group_pieces(chunks, "doc_id", "start")
    for doc_id, token_ids in enumerate(expected):
        doc_chunks = chunks_by_doc[doc_id]
        assert unpack_token_ids(b"".join(chunk.ids for chunk in doc_chunks)) == [
            *token_ids,
            2,
        ]
        assert assert_contiguous(doc_chunks, "start") == doc_chunks[0].doc_tokens
    assert sum(
        len(doc_chunks) == 1 for doc_chunks in chunks_by_doc.values()
    ) > 0.8 * len(texts)

    sequences = group_pieces(chunks, "sequence_id", "offset")
    padding_lengths = [
        sequence[0].tier - assert_contiguous(sequence, "offset")
        for sequence in sequences.values()
    ]
    assert min(padding_lengths) == 0 and np.count_nonzero(padding_lengths) <= len(
        {sequence_id >> 32 for sequence_id in sequences}
    )
    assert {chunk.tier for chunk in chunks} >= {64, 256}
    for step in group_pieces(chunks, "step_id", "offset").values():
        assert len({chunk.tier for chunk in step}) == 1
        tokens_per_device = [
            sum(c.length for c in device_chunks)
            for device_chunks in group_pieces(step, "device", "offset").values()
        ]
        assert max(tokens_per_device) <= 256 and len(tokens_per_device) <= 2

    for row in assemble_sequences(packed_df, pad_id=7).collect():
        token_ids = unpack_token_ids(
            b"".join(chunk.ids for chunk in sequences[row.sequence_id])
        )
        assert unpack_token_ids(row.ids) == token_ids + [7] * (
            row.tier - len(token_ids)
        )
    repacked_df = pack_documents(
        docs_df.repartition(3),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=2,
        layout=SMALL_LAYOUT,
    )
    assert collect_row_counts(repacked_df.drop("ids")) == collect_row_counts(
        packed_df.drop("ids")
    )


def brute_force_packing(doc_lengths: list[int], tiers: tuple[int, ...]) -> Counter:
    """Pack by brute-force best fit, returning sequences of ``(length, doc_id, start)`` chunks."""
    remaining_chunks = [
        (min(tiers[-1], doc_length - start), doc_id, start)
        for doc_id, doc_length in enumerate(doc_lengths)
        for start in range(0, doc_length, tiers[-1])
    ]
    sequences = Counter()
    while remaining_chunks:
        capacity, sequence = (
            min(tier for tier in tiers if tier >= max(remaining_chunks)[0]),
            [],
        )
        while capacity and remaining_chunks:
            length, doc_id, start = max(
                (c for c in remaining_chunks if c[0] <= capacity),
                default=min(remaining_chunks),
            )
            remaining_chunks.remove((length, doc_id, start))
            if length > capacity:
                remaining_chunks.append((length - capacity, doc_id, start + capacity))
            sequence.append((min(length, capacity), doc_id, start))
            capacity -= min(length, capacity)
        sequences[tuple(sequence)] += 1
    return sequences


def test_pool_packing_matches_brute_force_and_balances_attention_cost_across_devices(
    spark,
):
    rng = random.Random(5)
    doc_lengths = [
        rng.choice([300, 70, *[20, 30, 50] * 9, *range(1, 17)]) for _ in range(900)
    ]
    docs_df = table(
        spark,
        [
            (doc_id, "the " * (doc_length - 1))
            for doc_id, doc_length in enumerate(doc_lengths)
        ],
    )
    config = replace(SMALL_LAYOUT, pool_size=2_000)
    chunks = pack_documents(
        docs_df, get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=2, layout=config
    ).collect()
    sequences = group_pieces(chunks, "sequence_id", "offset").values()
    actual = Counter(
        tuple((c.length, c.doc_id, c.start) for c in sequence) for sequence in sequences
    )
    assert actual == brute_force_packing(doc_lengths, config.tiers)

    steps = group_pieces(chunks, "step_id", "start").values()
    attention_costs = [
        [sum(c.length**2 for c in step if c.device == device) for device in (0, 1)]
        for step in steps
    ]
    assert (
        np.max(attention_costs, axis=1).sum()
        < 1.05 * np.mean(attention_costs, axis=1).sum()
    )


def test_duplicate_rows_are_all_packed_and_distributed_across_pools(spark):
    docs_df = table(spark, [(1, "the same")] * 1_500 + [(None, "no id")])
    chunks = pack_documents(
        docs_df, get_tokenizer_path(WORD_TOKENIZER_FILE), end_id=2, layout=SMALL_LAYOUT
    ).collect()
    assert sum(chunk.length for chunk in chunks) == 3 * 1_501
    assert (
        max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values())
        < 2 * SMALL_LAYOUT.pool_size
    )


def test_manifest_has_correct_checksums_for_whole_and_split_chunks(spark):
    rng = random.Random(6)
    texts = [
        None,
        "",
        generate_text(rng, 3_000),
        *(generate_text(rng, rng.randint(5, 60)) for _ in range(200)),
    ]
    options = dict(
        tokenizer_file=get_tokenizer_path(WORD_TOKENIZER_FILE),
        end_id=2,
        layout=SMALL_LAYOUT,
    )
    docs_df = table(spark, [*enumerate(texts), (3, texts[3])])
    chunks = build_packing_manifest(docs_df, **options).collect()
    expected = [np.array([*token_ids, 2], "<u4") for token_ids in encode_texts(texts)]
    assert any(chunk.start % 256 for chunk in chunks)
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, [*expected, expected[3]])
    )
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            expected[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert build_packing_manifest(table(spark, []), **options).isEmpty()


def test_tiers_must_be_in_ascending_order():
    with pytest.raises(ValueError):
        PackingConfig(tiers=(64, 16))


def test_query_has_correct_checksums_and_minimal_padding(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [np.array([*token_ids, 2], "<u4") for token_ids in encode_texts(texts)]
    chunks = queries.packed_documents(spark, sample_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, expected))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            expected[chunk.doc_id][chunk.start :][: chunk.length]
        )
    sequences = group_pieces(chunks, "sequence_id", "offset").values()
    assert (
        sum(
            assert_contiguous(sequence, "offset") not in (256, 1024, 4096)
            for sequence in sequences
        )
        <= 1
    )
