from __future__ import annotations

import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tendermart.llm import statements
from tendermart.llm.queries import document_quality, read_table
from tests.llm.samples import run_duckdb_query, table, get_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def encode_texts(texts: list[str]) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def test_each_stage_filters_expected_documents(spark, sample_dir, tmp_path):
    high_quality_df = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    first, second = (
        row.text
        for row in high_quality_df.filter("n_chars > 2000").orderBy("doc_id").take(2)
    )
    # Simulate foreign-language text by replacing Latin letters with Cyrillic ones.
    cyrillic_text = second.translate(
        {code: code + 0x3CF for code in range(ord("a"), ord("z") + 1)}
    )
    texts = {
        1: first,
        2: second,
        3: first,
        4: first + " The end.",
        5: "Spam " * 500,
        6: cyrillic_text,
        7: None,
        8: "",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    docs_df = table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA)
    columns, doc_ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        doc_ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
    assert 5 not in doc_ids_by_stage["quality"]
    assert doc_ids_by_stage["language"] == [1, 2, 2, 3, 4]
    assert (
        doc_ids_by_stage["near_duplicates"]
        == sorted(set(doc_ids_by_stage["packing"]))
        == [1, 2]
    )


def test_long_document_passes_all_stages_without_truncation(spark, sample_dir):
    high_quality_df = document_quality(spark, sample_dir).filter("predicted = 1")
    english_df = (
        read_table(spark, sample_dir, "documents")
        .filter("lang = 'en'")
        .join(high_quality_df, "doc_id")
    )
    text = "\n".join(sorted({row.text for row in english_df.collect()}))
    docs_df = table(spark, [(1, text, None, None, None)], DOCUMENTS_SCHEMA)
    *filter_stages, packing_stage = (stage for _, stage in corpus_pipeline.STAGES)
    stage_outputs = [
        stage(spark, docs_df, sample_dir).select("text", "lang").collect()
        for stage in filter_stages
    ]
    assert len(text) > 500_000 and stage_outputs == [
        [(text, None)],
        [(text, "en")],
        [(text, None)],
    ]
    chunks = packing_stage(spark, docs_df, sample_dir).collect()
    assert sum(chunk.length for chunk in chunks) == len(encode_texts([text])[0])


def test_pipeline_packs_all_tokens_of_filtered_and_deduplicated_documents(
    spark, sample_dir, tmp_path
):
    high_quality_df = document_quality(spark, sample_dir).filter("predicted = 1")
    filtered_docs = read_table(spark, sample_dir, "documents").filter(
        "lang IN ('en', 'de')"
    )
    filtered_docs = filtered_docs.join(high_quality_df, "doc_id", "left_semi").toArrow()
    pq.write_table(filtered_docs, tmp_path / "documents.parquet")
    components = run_duckdb_query(
        statements.NEAR_DUPLICATE_COMPONENTS_SQL, str(tmp_path), "documents"
    )
    texts = {row["doc_id"]: row["text"] for row in filtered_docs.to_pylist()}
    expected_doc_ids = sorted({component_id for *_, component_id in components})
    assert 0 < len(expected_doc_ids) < len(texts) < high_quality_df.count()

    chunks_df = corpus_pipeline.run(spark, sample_dir, ("en", "de")).orderBy(
        "doc_id", "start"
    )
    chunks_by_doc = {
        doc_id: list(doc_chunks)
        for doc_id, doc_chunks in groupby(chunks_df.collect(), lambda row: row.doc_id)
    }
    assert list(chunks_by_doc) == expected_doc_ids
    for doc_chunks, token_ids in zip(
        chunks_by_doc.values(),
        encode_texts([texts[doc_id] for doc_id in expected_doc_ids]),
    ):
        assert [0, *accumulate(c.length for c in doc_chunks)] == [
            *(c.start for c in doc_chunks),
            len(token_ids),
        ]
        assert all(
            c.ids_crc32 == zlib.crc32(token_ids[c.start :][: c.length])
            for c in doc_chunks
        )


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
