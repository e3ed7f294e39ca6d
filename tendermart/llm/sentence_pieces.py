"""SentencePiece encoding through a relational lattice, and decoding.

``piece_lattice`` segments each distinct word in the corpus once. Each text is then encoded by
concatenating the token ids of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.llm.piece_lattice import segment_words
from tendermart.llm.piece_model import PieceModel
from tendermart.llm.tasks import (
    Columns,
    Workspace,
    compute_chunk_slices,
    field,
    select_id_and_text,
    map_text_chunks,
)
from tendermart.llm.token_ids import ID_BYTES
from tendermart.llm.words import (
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
)
from tendermart.session import setting_default

MAX_COMMON_WORDS = 300_000

_WORD_BYTES_PER_TASK = 100_000
_OCCURRENCES_PER_SALT = 1_000_000
_END_OF_WORD = b"\xff" * ID_BYTES

Chunks = Iterator[pa.RecordBatch]


def _count_words(chunks: Chunks, model: PieceModel) -> Iterator[Columns]:
    for chunk in chunks:
        words = model.words(chunk["text"])
        yield {"word": words.vocabulary, "uses": np.bincount(words.codes)}


def _build_lexicon(
    texts: DataFrame, model: PieceModel, workspace: Workspace
) -> DataFrame:
    """Return each distinct ``word`` with its frequency (``uses``) and token ``ids``."""
    temp_workspace = Workspace(texts.sparkSession, few_files=False)
    counts = map_text_chunks(
        texts, partial(_count_words, model=model), "word string, uses long"
    )
    words = counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    words = temp_workspace.stage(
        words.withColumn("number", F.monotonically_increasing_id())
    )
    num_partitions = (
        words.agg(F.sum(F.octet_length("word"))).first()[0] or 0
    ) // _WORD_BYTES_PER_TASK + 1
    # Partitions are small enough to aggregate lattice edges in memory, avoiding the sort fallback.
    fallback_conf = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
    with setting_default(texts.sparkSession, fallback_conf, str(_WORD_BYTES_PER_TASK)):
        segmented = segment_words(words.repartition(num_partitions, "number"), model)
        lexicon = workspace.stage(segmented.drop("number"))
    temp_workspace.discard()
    return lexicon


def _lookup_common_words(
    words: TokenizedTexts, common: Broadcast
) -> tuple[pa.Array, np.ndarray]:
    """Return each vocabulary entry's index in ``common``, and the positions of rare words."""
    common_indices = pc.index_in(words.vocabulary, common.value[0])
    is_rare = common_indices.is_null().to_numpy(zero_copy_only=False)
    return common_indices, np.flatnonzero(is_rare[words.codes])


def _extract_rare_words(
    chunks: Chunks, model: PieceModel, common: Broadcast
) -> Iterator[Columns]:
    for chunk in chunks:
        words = model.words(chunk["text"])
        _, rare_positions = _lookup_common_words(words, common)
        text_indices = np.searchsorted(words.bounds, rare_positions, "right") - 1
        yield {
            "key": chunk["key"].take(text_indices),
            "place": rare_positions - words.bounds[text_indices],
            "word": words.vocabulary.take(words.codes[rare_positions]),
        }


def _join_token_ids(
    occurrences: DataFrame, lexicon: DataFrame, max_frequency: int
) -> DataFrame:
    """Join rare word occurrences to their token ids, with enough salts for the hottest key."""
    num_salts = max_frequency // _OCCURRENCES_PER_SALT + 1
    if num_salts == 1:
        return occurrences.join(lexicon, "word")
    salted = occurrences.withColumn(
        "salt", F.expr(f"pmod(hash(key, place), {num_salts})")
    )
    replicated = lexicon.withColumn(
        "salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    return salted.join(replicated, ["word", "salt"])


def _split_ids_by_word(packed_ids: pa.Array) -> pa.Array:
    """Split packed token ids on the end-of-word delimiter, returning one entry per word."""
    ids = np.frombuffer(flatten_bytes(packed_ids)[0], "<u4")
    ends = np.flatnonzero(ids == int.from_bytes(_END_OF_WORD))
    return to_binary_array(
        np.delete(ids, ends), ID_BYTES * np.append(0, ends - np.arange(len(ends)))
    )


def _assemble_token_ids(
    chunks: Chunks, model: PieceModel, common: Broadcast
) -> Iterator[Columns]:
    for chunk in chunks:
        words = model.words(chunk["text"])
        common_indices, rare_positions = _lookup_common_words(words, common)
        sources = [
            common.value[1].take(common_indices),
            _split_ids_by_word(chunk["rare"]),
        ]
        indices = np.arange(len(common_indices))
        indices[words.codes[rare_positions]] = len(common_indices) + np.arange(
            len(rare_positions)
        )
        packed_ids = words.rewritten(pa.concat_arrays(sources).take(indices))
        data, offsets = flatten_bytes(packed_ids)
        ids = np.frombuffer(data, "<i4")
        offsets = offsets // ID_BYTES
        # Collapse consecutive unknown tokens within a text into one.
        unknown_positions = np.flatnonzero(ids == model.unknown_id)
        duplicates = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        offsets -= np.searchsorted(duplicates, offsets)
        null_mask = chunk["text"].is_null()
        id_lists = pa.ListArray.from_arrays(
            offsets, np.delete(ids, duplicates), mask=null_mask
        )
        yield {"id": chunk["id"], "ids": id_lists}


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    common_words: int = MAX_COMMON_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the SentencePiece token ``ids`` of its full text.

    Null text yields null and empty text an empty array. Duplicate rows and rows with a null id are
    encoded normally, extra columns are ignored, and empty input gives empty output. Ties go to the
    leftmost merge (BPE) or to the path with the longer last piece (unigram).

    Up to ``common_words`` of the most frequent words are broadcast with their ids. The rest are
    resolved through a join, whose skew is bounded because no remaining word exceeds
    1 / ``common_words`` of all occurrences. If a word still has a million or more, the join is
    salted. The result is the same either way.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column).withColumn(
        "text", F.make_valid_utf8("text")
    )
    workspace = Workspace(spark, few_files=False)
    lexicon = _build_lexicon(texts, model, workspace)
    histogram = (
        lexicon.groupBy("uses").count().orderBy(F.desc("uses")).limit(common_words + 1)
    )
    histogram = histogram.toArrow()
    fits_broadcast = np.cumsum(histogram["count"].to_numpy()) <= common_words
    max_rare_freq = histogram["uses"].to_numpy()[~fits_broadcast].max(initial=0)
    common_lexicon = (
        lexicon.filter(f"uses > {max_rare_freq}").select("word", "ids").toArrow()
    )
    common = spark.sparkContext.broadcast(
        [
            column.combine_chunks().cast(pa.large_binary())
            for column in common_lexicon.columns
        ]
    )
    if max_rare_freq:
        texts = texts.withColumn("key", F.xxhash64("id", "text"))
        extract_rare = partial(_extract_rare_words, model=model, common=common)
        rare_words = map_text_chunks(
            texts, extract_rare, "key long, place long, word string"
        )
        concat_expr = (
            f"listagg(ids || X'{_END_OF_WORD.hex()}') WITHIN GROUP (ORDER BY place)"
        )
        joined = _join_token_ids(
            rare_words.distinct(), lexicon, max_rare_freq
        ).repartition("key")
        # These ids share disk space with the shuffled texts, so compress them with zstd.
        with setting_default(spark, "spark.sql.parquet.compression.codec", "zstd"):
            rare_ids = Workspace(spark, few_files=False).stage(
                joined.groupBy("key").agg(F.expr(concat_expr).alias("rare"))
            )
        texts = texts.join(rare_ids, "key", "left")
    else:
        texts = texts.withColumn("rare", F.lit(b""))
    workspace.discard()
    schema = f"{field(texts, 'id')}, ids array<int>"
    encoded = map_text_chunks(
        texts, partial(_assemble_token_ids, model=model, common=common), schema
    )
    return encoded.withColumnRenamed("id", id_column)


def _decode_token_ids(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    row_offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    data, byte_offsets = flatten_bytes(model.surfaces.take(ids))
    texts = to_binary_array(data, byte_offsets[row_offsets])
    if model.adds_space and len(ids):
        first_nonempty = (
            np.searchsorted(byte_offsets, byte_offsets[row_offsets[:-1]], "right") - 1
        )
        has_dummy_prefix = model.starts_word[ids.take(first_nonempty, mode="clip")]
        texts = pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
    return pc.if_else(id_lists.is_null(), None, texts).cast(pa.binary())


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text. A null array decodes to null.

    Control ids are skipped, null and out-of-range ids decode to the unknown piece, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        sizes = pc.multiply(id_lists.value_lengths().cast(pa.int64()), ID_BYTES)
        return pa.concat_arrays(
            [
                _decode_token_ids(id_lists[rows], model)
                for rows in compute_chunk_slices(sizes)
            ]
        )

    return F.make_valid_utf8(F.arrow_udf(decode_batch, "binary")(ids).cast("string"))
