"""Queries that run each operator on its full table, given a session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.llm import sentence_pieces, warc
from tendermart.llm.additive_model import AdditiveModel
from tendermart.llm.decontamination import BenchmarkIndex
from tendermart.llm.hard_negatives import mine_hard_negatives
from tendermart.llm.jaccard_join import JaccardJoin
from tendermart.llm.language_id import identify_page_languages
from tendermart.llm.language_model import train_language_model
from tendermart.llm.licenses import scan_licenses
from tendermart.llm.nearest import NeighbourIndex
from tendermart.llm.packing import pack_documents, build_packing_manifest
from tendermart.llm.piece_model import PieceModel
from tendermart.llm.quality import make_quality_scorer, train_quality_model
from tendermart.llm.sharding import with_shard
from tendermart.llm.top_k import exact_top_k
from tendermart.llm.vectors import quantize
from tendermart.llm.whitening import Moments, fit_whitening
from tendermart.sources.scratch import ScratchDir

END_OF_DOCUMENT = 2

_IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"
_IS_QUERY = "vec_id % 50 = 0"
_IS_ANCHOR = "vec_id % 100 = 0"
_PACKING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("give the tokenizers' folder, or name it in TOKENIZER_DIR")
    return os.path.join(directory, filename)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify page languages from text, markup and URL, training the text model on documents."""
    model = train_language_model(read_table(spark, data_dir, "documents"))
    return identify_page_languages(read_table(spark, data_dir, "pages"), model)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license text, returning one row per document and template with the matched passage."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ``ids`` and report whether decoding round-trips."""
    model = PieceModel(_get_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("checksum")).alias("doc"), "text"
    )
    decoded = sentence_pieces.decode("ids", model)
    return sentence_pieces.encode(docs, model, id_column="doc").select(
        "doc.doc_id",
        "ids",
        F.array_size("ids").alias("n_tokens"),
        (F.xxhash64(decoded) == F.col("doc.checksum")).alias("round_trip"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by 5-word shingle Jaccard similarity >= 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return exact_top_k(embeddings.filter(_IS_QUERY), embeddings, k=5, scale=256)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """Assign each document a ``shard`` based on its id."""
    return with_shard(read_table(spark, data_dir, "documents"), "doc_id", shards)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return each record's metadata."""
    archive_dir = archive_dir or ScratchDir(spark).new_path()
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        warc.extract_page_id("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").cast("long").alias("refers_to"),
        "error",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of every 50th embedding using cosine LSH."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings).search(embeddings.filter(_IS_QUERY), k=5)


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier, holding out one third of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {_IS_HELD_OUT}")
    return train_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score_udf = make_quality_scorer(quality_model(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select(
            "doc_id",
            F.expr(_IS_HELD_OUT).alias("held_out"),
            score_udf("text").alias("score"),
        )
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def _move_checksum_first(segments: DataFrame) -> DataFrame:
    leading_columns = ["doc_id", "start", "length", "ids_crc32"]
    return segments.select(*leading_columns, *segments.drop(*leading_columns).columns)


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of up to 4096 tokens and checksum each segment's ids."""
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, _PACKING_TOKENIZER)
    segments = pack_documents(docs, tokenizer_path, end_id=END_OF_DOCUMENT)
    return _move_checksum_first(segments.withColumn("ids_crc32", F.crc32("ids")))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    tokenizer_path = _get_tokenizer_path(tokenizer_dir, _PACKING_TOKENIZER)
    docs = read_table(spark, data_dir, "documents")
    return _move_checksum_first(
        build_packing_manifest(docs, tokenizer_path, end_id=END_OF_DOCUMENT)
    )


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine 5 positives for every 100th embedding, each with 5 negatives scoring up to 20% lower."""
    anchors = embeddings.filter(_IS_ANCHOR)
    return mine_hard_negatives(
        anchors, embeddings, positives=5, negatives=5, min_ratio=0.8
    )


def embedding_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine positives and hard negatives for every 100th embedding using the stored labels."""
    return training_triplets(read_table(spark, data_dir, "embeddings"))


def _scaled_squared_distance(vector_column: str, moments: Moments) -> Column:
    """Return the squared distance from the mean times the squared count; null on long overflow."""

    def square_deviation(x: Column, total: Column) -> Column:
        deviation = F.try_subtract(
            F.try_multiply(F.zeroifnull(x), F.lit(moments.count)), total
        )
        return F.try_multiply(deviation, deviation)

    squares = F.zip_with(
        vector_column, F.lit(moments.sums).cast("array<long>"), square_deviation
    )
    return F.aggregate(squares, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantised embedding's first four whitened components, with fit statistics."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", quantize("embedding", 256).alias("embedding")
    )
    model = fit_whitening(quantized, components=4)
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return (
        quantized.select(
            "vec_id",
            _scaled_squared_distance("embedding", model.fitted).alias("deviation"),
            model.whitened("embedding").alias("white"),
        )
        .selectExpr(
            "vec_id", "deviation", "posexplode_outer(white) AS (axis, whitened)"
        )
        .filter("axis IS NOT NULL")
        .select(
            "vec_id",
            (F.col("axis") + 1).alias("component"),
            F.lit(model.fitted.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained_variance, "axis").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    index = BenchmarkIndex(read_table(spark, data_dir, "benchmark"), min_words=10)
    return index.find(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
