"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a word-level suffix automaton, and documents are matched against it
within their own partitions. A benchmark too large for one automaton is hash-partitioned into
shards. Executors build the automata in parallel and store them as table rows. Each pass over the
documents broadcasts a bounded number of shards. Reporting shuffles only the match results, and
removal needs no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import fields
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.llm.suffix_automaton import NO_WINDOW, SuffixAutomaton, WindowIndex
from tendermart.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    field,
    select_id_and_text,
    map_text_chunks,
    make_text_udf,
)
from tendermart.llm.words import (
    SPACE,
    build_translation_table,
    lengths_to_offsets,
    split_words,
)
from tendermart.operators.joins import union_all
from tendermart.sources.scratch import IterationCheckpointer, ScratchDir

# An automaton uses about 10x the size of its items in memory, and 60x during construction.
SHARD_BYTES = 4 << 20
SHARDS_PER_PASS = 4

_WINDOWS_PER_PART = 1_024
_ALPHANUMERIC_TABLE = build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)
_OFFSETS_TYPE = "array<struct<word: long, byte: long>>"
_MATCH_SCHEMA = (
    f"n_words long, longest_match int, starts {_OFFSETS_TYPE}, ends {_OFFSETS_TYPE}"
)
_BOUNDARY_COLUMNS = ("starts", "ends")
_ARRAY_COLUMNS = (*_BOUNDARY_COLUMNS, "item_ids")
_SHARD_SCHEMA = """shard long, vocabulary array<binary>, moves array<long>, targets array<int>,
    links array<int>, longest array<int>, keys array<long>, bounds array<long>, owners array<int>,
    inherited array<int>"""


def _parts(
    chunks: Iterator[pa.RecordBatch], min_words: int, min_coverage: Fraction
) -> Iterator[Columns]:
    """Normalise items and split long ones into overlapping parts so that no window is lost."""
    for chunk in chunks:
        item_indices, window_sizes, parts = [], [], []
        for item_idx, text in enumerate(
            chunk["text"].cast(pa.large_binary()).to_pylist()
        ):
            words = (text or b"").translate(_ALPHANUMERIC_TABLE).split()
            window_size = min(min_words, math.ceil(min_coverage * len(words))) or 1
            for start in range(0, len(words) - window_size + 1, _WINDOWS_PER_PART):
                item_indices.append(item_idx)
                window_sizes.append(window_size)
                parts.append(
                    b" ".join(
                        words[start : start + _WINDOWS_PER_PART + window_size - 1]
                    )
                )
        yield {
            "id": chunk["id"].take(np.array(item_indices, int)),
            "window": window_sizes,
            "text": parts,
        }


def _build_shard_row(parts: pa.Table, schema: pa.Schema) -> pa.Table:
    """Build a shard's automaton and window index, serialised with its item ids as one row."""
    words = split_words(parts["text"].combine_chunks())
    automaton = SuffixAutomaton.of(words)
    window_index = WindowIndex.of(automaton, words, parts["window"].to_numpy())
    arrays = (
        vars(automaton)
        | vars(window_index)
        | {"item_ids": parts["id"].combine_chunks()}
    )
    columns = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    return pa.table({"shard": parts["shard"][:1], **columns}).cast(schema)


def _deserialize_shard(row: pa.Table) -> tuple[SuffixAutomaton, WindowIndex]:
    def read_array(name: str) -> pa.Array | np.ndarray:
        values = row[name][0].values
        return values if name == "vocabulary" else values.to_numpy()

    classes = (SuffixAutomaton, WindowIndex)
    return tuple(
        cls(*(read_array(attr.name) for attr in fields(cls))) for cls in classes
    )


def _compute_span_offsets(
    text: pa.Scalar, last_words: np.ndarray, sizes: np.ndarray
) -> tuple[list, list]:
    """Return the start and end (word, byte) offsets of the spans covered by the given windows."""
    data = np.frombuffer(
        text.as_buffer().to_pybytes().translate(_ALPHANUMERIC_TABLE), np.uint8
    )
    byte_offsets = np.flatnonzero(
        np.diff(data != SPACE, prepend=False, append=False)
    ).reshape(-1, 2)
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(byte_offsets) + 1)
        for positions in (last_words + 1 - sizes, last_words + 1)
    )
    covered = np.cumsum(start_counts - end_counts) > 0
    starts, ends = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
    return list(zip(starts, byte_offsets[starts, 0])), list(
        zip(ends, byte_offsets[ends - 1, 1])
    )


def _search_shards(texts: pa.Array, shards: pa.Table) -> Columns:
    """Return one row per text with its matches across the given shards."""
    item_ids = shards["item_ids"].combine_chunks()
    words = split_words(texts, _ALPHANUMERIC_TABLE)
    longest_match = np.zeros(len(texts), np.int32)
    hits_by_doc = defaultdict(list)
    for shard in range(len(shards)):
        automaton, window_index = _deserialize_shard(shards[shard : shard + 1])
        item_offset = item_ids.offsets[shard].as_py()
        states, lengths = automaton.match(words)
        np.maximum.at(longest_match, words.owners(), lengths)
        windows = window_index.ending(states, lengths)
        for doc in np.flatnonzero(words.sums(windows != NO_WINDOW)):
            doc_windows = windows[words.bounds[doc] : words.bounds[doc + 1]]
            last_words = np.flatnonzero(doc_windows != NO_WINDOW)
            doc_windows = doc_windows[last_words]
            hits_by_doc[doc].append(
                (
                    last_words,
                    window_index.sizes(doc_windows),
                    item_offset + window_index.texts_of(doc_windows),
                )
            )
    starts = [[]] * len(texts)
    ends = [[]] * len(texts)
    item_indices = [np.zeros(0, int)] * len(texts)
    for doc, shard_hits in hits_by_doc.items():
        last_words, sizes, item_indices[doc] = map(np.concatenate, zip(*shard_hits))
        starts[doc], ends[doc] = _compute_span_offsets(texts[doc], last_words, sizes)
    matched_ids = item_ids.values.take(
        np.concatenate([np.zeros(0, int), *item_indices])
    )
    return {
        "n_words": words.counts,
        "longest_match": longest_match,
        "starts": starts,
        "ends": ends,
        "item_ids": pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, item_indices))), matched_ids
        ),
    }


def _match_chunks(
    chunks: Iterator[pa.RecordBatch], shards: Broadcast
) -> Iterator[Columns]:
    for chunk in chunks:
        yield {"doc": chunk["doc"], **_search_shards(chunk["text"], shards.value)}


def _build_match_column(text: Column, shards: Broadcast) -> Column:
    """Return a struct column with each text's matches against the broadcast shards."""
    schema = ddl_to_arrow_schema(_MATCH_SCHEMA)

    def search(texts: pa.Array) -> pa.Array:
        return pa.RecordBatch.from_pydict(
            _search_shards(texts, shards.value), schema
        ).to_struct_array()

    return make_text_udf(search, _MATCH_SCHEMA)(text)


def _with_merged_spans(found: DataFrame) -> DataFrame:
    """Add ``spans`` and ``n_hit`` from sorted offsets, merging overlapping or adjacent spans."""
    starts = "filter(starts, (start, i) -> i = 0 OR start.word > get(ends, i - 1).word)"
    ends = (
        "filter(ends, (stop, i) -> coalesce(get(starts, i + 1).word > stop.word, true))"
    )
    span = """struct(start.word AS first_word, stop.word - start.word AS words,
        start.byte AS first_byte, stop.byte - start.byte AS bytes)"""
    spans = F.expr(f"zip_with({starts}, {ends}, (start, stop) -> {span})")
    n_hit = F.expr("aggregate(spans, 0L, (total, span) -> total + span.words)")
    return found.withColumn("spans", spans).withColumn("n_hit", n_hit)


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Aggregate the matches from all passes into one row per document."""
    return (
        matches.groupBy("doc", "n_words")
        .agg(
            F.max("longest_match").alias("longest_match"),
            F.collect_set(F.struct(*_ARRAY_COLUMNS)).alias("found"),
        )
        .withColumns(
            {name: F.sort_array(F.flatten(f"found.{name}")) for name in _ARRAY_COLUMNS}
        )
        .transform(_with_merged_spans)
        .withColumn("item_ids", F.array_compact(F.array_distinct("item_ids")))
        .select("doc", "n_words", "n_hit", "longest_match", "item_ids", "spans")
    )


def _build_document_key(id_: Column, text: Column) -> Column:
    return F.struct(id_.alias("id"), F.xxhash64(text).alias("checksum")).alias("doc")


def _without(text: Column, spans: Column) -> Column:
    segment_starts = F.array_prepend(
        F.transform(spans, lambda span: span.first_byte + span.bytes), 0
    )
    segment_ends = F.array_append(spans.first_byte, F.octet_length(text).cast("long"))

    def concat_clean_segments(data: Column) -> Column:
        def slice_bytes(start: Column, stop: Column) -> Column:
            return data.substr(
                (start + 1).cast("int"), (stop - start).cast("int")
            ).cast("string")

        return F.array_join(F.zip_with(segment_starts, segment_ends, slice_bytes), "")

    # Wrap the bytes in a single-element array so they are evaluated once rather than per span.
    return F.transform(F.array(text.cast("binary")), concat_clean_segments)[0]


class BenchmarkIndex:
    """A reusable index of benchmark items for detecting contamination in documents.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A
    word sequence shared by a document and an item counts as contamination once it reaches either
    threshold: ``min_words`` words, or ``min_coverage`` of the item's words. By default, items
    shorter than ``min_words`` must therefore match in full.

    Items with no words never match. Items with a null id match but are omitted from ``item_ids``.
    Duplicate rows count once, items with identical text are all reported, and other columns are
    ignored. With an empty benchmark, every document is clean.

    Each automaton is built once, by a single task, from about ``shard_bytes`` of items. Each pass
    over the documents broadcasts ``shards_per_pass`` automata, trading memory for fewer passes.
    Neither setting affects the results.
    """

    def __init__(
        self,
        items: DataFrame,
        *,
        min_words: int = 10,
        min_coverage: float = 1.0,
        shard_bytes: int = SHARD_BYTES,
        shards_per_pass: int = SHARDS_PER_PASS,
        id_column: str = "item_id",
        text_column: str = "text",
    ) -> None:
        if min_words < 1 or not 0 < min_coverage <= 1:
            raise ValueError(
                "min_words must be at least 1, and min_coverage above 0 and up to 1"
            )
        if min(shard_bytes, shards_per_pass) < 1:
            raise ValueError("shard_bytes and shards_per_pass must be at least 1")
        items = select_id_and_text(items, id_column, text_column)
        split_items = partial(
            _parts, min_words=min_words, min_coverage=Fraction(str(min_coverage))
        )
        parts = map_text_chunks(
            items, split_items, f"{field(items, 'id')}, window long, text binary"
        )
        build_scratch = ScratchDir(items.sparkSession)
        self._scratch = ScratchDir(items.sparkSession)
        parts = build_scratch.stage(parts.distinct())
        (total_bytes,) = parts.selectExpr("zeroifnull(sum(length(text) + 1))").first()
        num_shards = total_bytes // shard_bytes + 1
        self._item_ids = f"item_ids array<{items.schema['id'].dataType.simpleString()}>"
        schema = f"{_SHARD_SCHEMA}, {self._item_ids}"
        row_schema = ddl_to_arrow_schema(schema)
        self._shards = self._scratch.stage(
            parts.withColumn("shard", F.expr(f"pmod(xxhash64(id, text), {num_shards})"))
            .repartition(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda shard_parts: _build_shard_row(shard_parts, row_schema), schema
            )
        )
        build_scratch.discard()
        self._passes = [
            F.col("shard").between(first_shard, first_shard + shards_per_pass - 1)
            for first_shard in range(0, num_shards, shards_per_pass)
        ]

    def _shards_by_pass(self) -> Iterator[Broadcast]:
        """Yield a broadcast of each pass's shards, destroying it when the iterator advances."""
        sc = self._shards.sparkSession.sparkContext
        for shard_filter in self._passes:
            shards = sc.broadcast(self._shards.filter(shard_filter).toArrow())
            yield shards
            shards.destroy()

    def _marked(self, df: DataFrame, text: Column) -> DataFrame:
        """Materialise ``df`` with ``n_words``, ``spans`` and ``n_hit`` computed for ``text``."""
        checkpointer = IterationCheckpointer()
        df = df.withColumns(
            dict.fromkeys(_BOUNDARY_COLUMNS, F.array().cast(_OFFSETS_TYPE))
        )
        boundaries = {
            name: F.sort_array(F.concat(name, f"found.{name}"))
            for name in _BOUNDARY_COLUMNS
        }
        for shards in self._shards_by_pass():
            with_matches = df.withColumn("found", _build_match_column(text, shards))
            with_matches = with_matches.withColumns(
                {"n_words": F.col("found.n_words"), **boundaries}
            )
            df = checkpointer.stage(_with_merged_spans(with_matches).drop("found"))
        return df

    def find(
        self, docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return a contamination report with one row per document.

        Each row has the document id, ``n_words``, ``n_hit`` (the contaminated word count),
        ``longest_match``, ``item_ids`` and ``spans``. A span is a maximal sequence of contaminated
        words, given as ``first_word``, ``words``, ``first_byte`` and ``bytes``, with zero-based
        offsets into the UTF-8 text. ``longest_match`` is the most consecutive words shared with a
        single item, even if below the thresholds, which is useful for tuning them. For this metric
        only, long items are treated as separate parts of about 1,000 words.

        Texts are searched in full regardless of length; null and empty texts have no words.
        Duplicate rows are reported once, while different texts with the same or a null id are
        reported separately. Other columns are ignored. Empty input gives an empty result.
        """
        texts = select_id_and_text(docs, id_column, text_column)
        texts = texts.select(_build_document_key(texts.id, texts.text), "text")
        schema = f"{field(texts, 'doc')}, {_MATCH_SCHEMA}, {self._item_ids}"
        matches_by_pass = [
            self._scratch.stage(
                map_text_chunks(texts, partial(_match_chunks, shards=shards), schema)
            )
            for shards in self._shards_by_pass()
        ]
        matches = _merge_matches(union_all(matches_by_pass))
        return matches.select(F.col("doc.id").alias(id_column), *matches.columns[1:])

    def remove(
        self,
        docs: DataFrame,
        *,
        max_share: float = 0.5,
        max_depth: int = 4,
        text_column: str = "text",
    ) -> DataFrame:
        """Remove contaminated spans from the documents. Every returned document is clean.

        Removing a span makes the surrounding words adjacent, which can create a new match, e.g.
        when one item is quoted inside another. Only modified documents are therefore rescanned. A
        document is dropped if more than ``max_share`` of its words would be removed in total, or
        if it is still contaminated after ``max_depth`` rounds of removal. A value of 0 drops every
        contaminated document.

        Everything else is preserved byte for byte: clean, null and empty texts, other columns, and
        duplicate rows. Matches are stored on each row, so no id is needed and no text is joined or
        shuffled, however many rows are contaminated. The result is read from a copy of the
        documents staged in the shared directory.
        """
        if max_depth < 0 or not 0 <= max_share <= 1:
            raise ValueError("max_depth must be at least 0, and max_share from 0 to 1")
        row = F.col("row")
        cleaned_row = row.withField(
            f"`{text_column}`", _without(row[text_column], F.col("spans"))
        )
        removed_share = F.expr("try_divide(n_cut + n_hit, n_cut + n_words)")
        pending_df = docs.select(F.struct("*").alias("row"), F.expr("0L AS n_cut"))
        clean_dfs = []
        for _ in range(max_depth + 1):
            annotated_df = self._marked(pending_df, row[text_column])
            clean_dfs.append(annotated_df.filter("n_hit = 0"))
            cleanable_df = annotated_df.filter("n_hit > 0").filter(
                removed_share <= max_share
            )
            if cleanable_df.isEmpty():
                break
            pending_df = cleanable_df.select(
                cleaned_row.alias("row"), F.expr("n_cut + n_hit AS n_cut")
            )
        return union_all(df.select("row.*") for df in clean_dfs)
