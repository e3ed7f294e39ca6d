"""An exact Jaccard self-join over word shingles, using adaptive multi-match prefix filtering.

Each document's shingles are sorted by ascending global frequency. If two documents need an overlap
of ``a`` shingles to meet the threshold, they share at least ``m`` among the first ``size - a + m``
of each. A larger ``m`` scans longer posting lists but yields fewer candidate pairs to verify, so
each document uses the ``m`` with the lowest estimated cost (Wang, Li and Feng, 2012).

Documents with identical shingle sets form an equivalence class and are joined only once. Shingles
are compared by 64-bit hashes and sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.llm.tasks import (
    Columns,
    Workspace,
    field,
    select_id_and_text,
    map_text_chunks,
)
from tendermart.llm.words import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    split_words,
)
from tendermart.operators.components import connected_components
from tendermart.operators.joins import lookup_join

MAX_MATCHES = 8

_SHINGLES_PER_BUCKET = 1_000_000
_POSTINGS_PER_LANE = 2_000
_MULTIPLE_OWNERS = 0

Chunks = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _JaccardThreshold:
    """Builds SQL for the minimum overlap a threshold requires, using exact integer arithmetic."""

    least: Fraction

    @staticmethod
    def _ceiling(ratio: Fraction, size_expr: str) -> str:
        numerator, denominator = ratio.as_integer_ratio()
        return f"(({numerator} * ({size_expr}) + {denominator - 1}) div {denominator})"

    def with_any(self, size: str) -> str:
        return self._ceiling(self.least, size)

    def between(self, size: str, other_size: str) -> str:
        return self._ceiling(self.least / (1 + self.least), f"{size} + {other_size}")


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def _build_shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes, offsets = split_words(texts).shingles(words)
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
    return [shingles[_find_run_starts(shingles)] for shingles in sorted_hashes]


def _hash_shingles(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _digest_to_owner_id(digest: bytes) -> int:
    return int.from_bytes(digest[:8], signed=True) | 1


def _summarize_shingle_sets(chunks: Chunks, words: int) -> Iterator[Columns]:
    for chunk in chunks:
        shingle_sets = _build_shingle_sets(chunk["text"], words)
        sizes, digests = [len(s) for s in shingle_sets], [
            _hash_shingles(s) for s in shingle_sets
        ]
        shingles = np.concatenate([np.empty(0, np.uint64), *shingle_sets]).view(
            np.int64
        )
        yield {
            "id": chunk["id"],
            "digest": digests,
            "owner": [_digest_to_owner_id(digest) for digest in digests],
            "size": sizes,
            "shingles": pa.ListArray.from_arrays(lengths_to_offsets(sizes), shingles),
        }


def _resolve_key_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's owner, or ``_MULTIPLE_OWNERS`` if shared."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = _find_run_starts(keys)
    min_owner = np.minimum.reduceat(owners, starts)
    max_owner = np.maximum.reduceat(owners, starts)
    return keys[starts], np.where(min_owner == max_owner, min_owner, _MULTIPLE_OWNERS)


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Pack entries already sorted by bucket into one row per bucket, each column as raw bytes."""
    starts = _find_run_starts(buckets)
    offsets = np.append(starts, len(buckets))
    packed = {
        name: to_binary_array(values, values.itemsize * offsets)
        for name, values in columns.items()
    }
    return {
        "bucket": pa.array(buckets[starts], pa.int64()),
        **{name: values.cast(pa.binary()) for name, values in packed.items()},
    }


def _unpack_column(bucket: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(flatten_bytes(bucket[name].combine_chunks())[0], dtype)


def _partition_shingles(chunks: Chunks, words: int, buckets: int) -> Iterator[Columns]:
    """Deduplicate each chunk's shingles and pack them by bucket, so each is shuffled once per chunk.

    Shingles use 32-bit keys within a bucket; a collision can only make an exclusive one look shared.
    """
    for chunk in chunks:
        sets_by_owner = {
            _digest_to_owner_id(_hash_shingles(s)): s
            for s in _build_shingle_sets(chunk["text"], words)
        }
        hashes = np.concatenate([np.empty(0, np.uint64), *sets_by_owner.values()])
        owners = np.repeat(
            np.array(list(sets_by_owner), np.int64),
            [len(s) for s in sets_by_owner.values()],
        )
        keys, owners = _resolve_key_owners(
            (hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF, owners
        )
        yield _pack_buckets(keys >> 32, keys=keys.astype(np.uint32), owners=owners)


def _count_exclusive_shingles(bucket: pa.Table, buckets: int) -> pa.Table:
    """Count each owner's exclusive shingles in a bucket and pack the counts by owner bucket."""
    keys = _unpack_column(bucket, "keys", np.uint32)
    owners = _unpack_column(bucket, "owners", np.int64)
    _, key_owners = _resolve_key_owners(keys, owners)
    owners, counts = np.unique(
        key_owners[key_owners != _MULTIPLE_OWNERS], return_counts=True
    )
    owner_buckets = (owners >> 1) % buckets
    order = np.argsort(owner_buckets, kind="stable")
    return pa.table(
        _pack_buckets(
            owner_buckets[order], owners=owners[order], counts=np.int32(counts[order])
        )
    )


def _sum_exclusive_counts(bucket: pa.Table) -> pa.Table:
    owners, owner_indices = np.unique(
        _unpack_column(bucket, "owners", np.int64), return_inverse=True
    )
    exclusive_counts = np.bincount(
        owner_indices, _unpack_column(bucket, "counts", np.int32)
    ).astype(np.int64)
    return pa.table({"owner": owners, "private": exclusive_counts})


class JaccardJoin:
    """Links all documents whose word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with
    fewer than ``shingle_words`` words yields one shingle; a null text or one without words yields
    none and matches nothing. Each input row is a document, so duplicate rows are preserved. A null
    id never represents a class or component that has a non-null id. Other columns are ignored, and
    empty input produces empty results.

    The constructor eagerly reads the texts and stages the index.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        threshold: float = 0.8,
        shingle_words: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        self._needs = _JaccardThreshold(
            Fraction(threshold).limit_denominator(1_000_000)
        )
        self._words = shingle_words
        self._id_column = id_column
        self._workspace = Workspace(docs.sparkSession)
        texts = select_id_and_text(docs, id_column, text_column)
        member_schema = f"{field(texts, 'id')}, digest binary, owner long, size long"
        self._members = self._workspace.stage(self._described(texts, member_schema))
        self._classes = self._workspace.stage(
            self._members.filter("size > 0")
            .groupBy("digest", "owner", "size")
            .agg(F.min("id").alias("class_id"))
        )
        self._sets = self._workspace.stage(
            self._sets_of(texts, self._linkable_classes(texts))
        )
        self._postings = self._workspace.stage(self._prefix_postings())

    def _described(self, texts: DataFrame, schema: str) -> DataFrame:
        return map_text_chunks(
            texts, partial(_summarize_shingle_sets, words=self._words), schema
        )

    def _linkable_classes(self, texts: DataFrame) -> DataFrame:
        """Return the id hashes of classes whose prefix has a shingle shared with another class.

        On a real corpus this prunes most classes before their shingles are exploded into rows.
        """
        total_shingles = self._members.agg(F.sum("size")).first()[0] or 0
        num_buckets = total_shingles // _SHINGLES_PER_BUCKET + 1
        partition_fn = partial(
            _partition_shingles, words=self._words, buckets=num_buckets
        )
        exclusive_counts = (
            map_text_chunks(
                texts, partition_fn, "bucket long, keys binary, owners binary"
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _count_exclusive_shingles(bucket, num_buckets),
                "bucket long, owners binary, counts binary",
            )
            .groupBy("bucket")
            .applyInArrow(_sum_exclusive_counts, "owner long, private long")
        )
        return self._workspace.stage(
            self._classes.selectExpr(
                "*", "count(*) OVER (PARTITION BY owner) > 1 AS clashes"
            )
            .join(exclusive_counts, "owner", "left")
            .filter(
                f"clashes OR size - zeroifnull(private) >= {self._needs.with_any('size')}"
            )
            .select(F.xxhash64("class_id").alias("id_hash"))
        )

    def _sets_of(self, texts: DataFrame, id_hashes: DataFrame) -> DataFrame:
        texts = texts.withColumn("id_hash", F.xxhash64("id"))
        selected_texts = lookup_join(
            texts, id_hashes, "id_hash", spread_by="text", how="left_semi"
        )
        shingle_sets = self._described(
            selected_texts, "digest binary, size long, shingles array<long>"
        )
        return shingle_sets.dropDuplicates(["digest"]).withColumn(
            "node", F.monotonically_increasing_id()
        )

    def _prefix_postings(self) -> DataFrame:
        """Index shared prefix shingles with their position (``place``) and required ``matches``.

        The cost of requiring m matches is a scan of the prefix's posting lists plus one set
        comparison per candidate. A candidate appears in at least m of those lists, and in at least
        one list of the shortest prefix. The estimate assumes that candidates are the same size as
        the document, as most near duplicates are.
        """
        shingles = self._sets.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shingle_counts = shingles.groupBy("shingle").agg(
            (F.count("*") - 1).alias("others")
        )
        shared_shingles = self._workspace.stage(shingle_counts.filter("others > 0"))

        def estimate_scan_cost(matches: str) -> str:
            length = f"size(shared) - {self._needs.between('size', 'size')} + {matches}"
            prefix = f"slice(shared, 1, int(greatest({length}, 0)))"
            return f"aggregate({prefix}, 0D, (n, s) -> n + s.others)"

        mean_log_frequency = (
            "float(aggregate(shared, 0D, (n, s) -> n + log1p(s.others)) / size)"
        )
        cost = f"{estimate_scan_cost('m')} + size * least({estimate_scan_cost('1')}, {estimate_scan_cost('m')} / m)"
        min_overlap = self._needs.with_any("size")
        match_counts = f"sequence(1, int(least({MAX_MATCHES}, {min_overlap})))"
        best_match_count = f"array_min(transform({match_counts}, m -> named_struct('cost', {cost}, 'm', m))).m"
        return (
            lookup_join(
                shingles, shared_shingles, "shingle", spread_by="node", how="inner"
            )
            .repartition("node")
            .groupBy("node", "size")
            .agg(F.expr("sort_array(collect_list(struct(others, shingle))) AS shared"))
            .withColumn("spare", F.expr(f"int(size(shared) - {min_overlap})"))
            .filter("spare >= 0")
            .withColumns(
                {
                    "matches": F.expr(best_match_count),
                    "typicality": F.expr(mean_log_frequency),
                }
            )
            .withColumn("private", F.expr("size - size(shared)"))
            .selectExpr(
                "*",
                "posexplode(slice(shared.shingle, 1, spare + matches)) AS (i, shingle)",
            )
            .selectExpr(
                "node",
                "size",
                "matches",
                "typicality",
                "private + i AS place",
                "shingle",
            )
        )

    def _hits(self, posting_pairs: DataFrame) -> DataFrame:
        """Apply the length and prefix filters to pairs of postings (x, y) for the same shingle."""
        min_overlap = self._needs.between("x.size", "y.size")
        return (
            posting_pairs.selectExpr("x", "y", "least(x.matches, y.matches) AS matches")
            .filter(f"x.node != y.node AND least(x.size, y.size) >= {min_overlap}")
            .filter(
                f"least(x.size - x.place, y.size - y.place) + matches > {min_overlap}"
            )
            .selectExpr("x.node AS a", "y.node AS b", "matches")
        )

    @staticmethod
    def _candidates(hits: DataFrame) -> DataFrame:
        return hits.groupBy("a", "b", "matches").count().filter("count >= matches")

    def _hub_candidates(self) -> DataFrame:
        """Return at most one candidate per class: the most frequent hub of its posting lists.

        A list's hub is the member with the highest mean log shingle frequency. In a group of near
        duplicates this is the most representative member, and most of the group links to it.
        """
        posting_expr = "struct(typicality, node, size, place, matches) AS x"
        postings = self._postings.selectExpr("shingle", posting_expr)
        hubs = postings.groupBy("shingle").agg(F.max("x").alias("y"))
        posting_pairs = lookup_join(
            postings, hubs, "shingle", "x", "inner", sized_like=self._postings
        )
        candidates = self._candidates(self._hits(posting_pairs))
        return candidates.groupBy("a").agg(F.expr("max(struct(count, b)).b AS b"))

    def _candidates_across(self, groups: DataFrame) -> DataFrame:
        """Return all cross-group candidate pairs; a node missing from ``groups`` is its own group.

        Every pair includes a node outside the posting list's largest group, which avoids
        self-joining that group. Long lists are salted (``lane``) to reduce skew.
        """
        postings = lookup_join(
            self._postings, groups, "node", spread_by="shingle"
        ).selectExpr(
            "shingle",
            "struct(place, node, size, matches, coalesce(component, node) AS grp) AS x",
        )
        multi_group_shingles = self._workspace.stage(
            postings.groupBy("shingle", "x.grp")
            .agg(F.expr("count(*) AS count"), F.expr("min(x.size) AS least_size"))
            .groupBy("shingle")
            .agg(
                F.expr("max(struct(count, grp)).grp AS main"),
                F.expr(f"sum(count) div {_POSTINGS_PER_LANE} + 1 AS lanes"),
                F.expr("min(least_size) AS least_size"),
                F.expr("count(*) AS groups"),
            )
            .filter("groups > 1")
        )

        def build_prefix_filter(other_size: str) -> str:
            return f"x.size - x.place + x.matches > {self._needs.between('x.size', other_size)}"

        postings = lookup_join(postings, multi_group_shingles, "shingle", "x", "inner")
        postings = self._workspace.stage(
            postings.filter(build_prefix_filter("least_size"))
        )
        salted_postings = postings.withColumn(
            "lane", F.expr("pmod(xxhash64(x.node), lanes)")
        )
        minority_postings = postings.filter("x.grp != main").selectExpr(
            "*", "explode(sequence(0L, lanes - 1)) AS lane"
        )

        def join_postings(smaller: DataFrame, larger: DataFrame) -> DataFrame:
            # A set of equal or greater size requires a larger overlap, so a shorter prefix suffices.
            return (
                smaller.filter(build_prefix_filter("x.size"))
                .join(
                    larger.selectExpr("shingle", "lane", "x AS y"), ["shingle", "lane"]
                )
                .filter("x.grp != y.grp AND (x.size, x.node) < (y.size, y.node)")
                .select("x", "y")
            )

        main_postings = salted_postings.filter("x.grp = main")
        pairs = join_postings(minority_postings, salted_postings).union(
            join_postings(main_postings, minority_postings)
        )
        return self._candidates(self._hits(pairs))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        pairs = self._workspace.stage(candidates.select("a", "b"))
        for side, other_side in ("ab", "ba"):
            shingle_sets = self._sets.selectExpr(
                f"node AS {side}", f"shingles AS {side}_set"
            )
            pairs = lookup_join(
                pairs, shingle_sets, side, spread_by=other_side, how="inner"
            )
        overlaps = self._workspace.stage(
            pairs.selectExpr(
                "a",
                "b",
                "bigint(size(a_set)) AS a_size",
                "bigint(size(b_set)) AS b_size",
                "size(array_intersect(a_set, b_set)) AS overlap",
            )
        )
        links = overlaps.filter(f"overlap >= {self._needs.between('a_size', 'b_size')}")
        return links.selectExpr(
            "a", "b", "overlap / (a_size + b_size - overlap) AS jaccard"
        )

    def _nodes(self) -> DataFrame:
        nodes = self._sets.select("node", "digest").join(self._classes, "digest")
        return nodes.select("node", "digest", "class_id")

    def _per_document(self, labels: DataFrame, name: str) -> DataFrame:
        labelled = lookup_join(
            self._members, labels.toDF("digest", "label"), "digest", spread_by="id"
        )
        return labelled.select(
            F.col("id").alias(self._id_column),
            F.col("size").alias("n_shingles"),
            F.coalesce("label", "id").alias(name),
        )

    def discard(self) -> None:
        """Release the index early. Results that have not been written become unreadable."""
        self._workspace.discard()

    def members(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``class_id`` (minimum id with the same set)."""
        return self._per_document(
            self._classes.select("digest", "class_id"), "class_id"
        )

    def links(self) -> DataFrame:
        """Return all similar class pairs as ``class_id``, a greater ``other_id``, and ``jaccard``.

        A group of mutually similar documents produces quadratically many links. To cluster
        documents, use ``components``, which avoids enumerating them.
        """
        empty_groups = self._sets.selectExpr("node", "node AS component").filter(
            "false"
        )
        links = self._verified(self._candidates_across(empty_groups))
        nodes = self._workspace.stage(self._nodes().drop("digest"))
        for side, other_side in ("ab", "ba"):
            links = lookup_join(
                links, nodes.toDF(side, f"{side}_id"), side, spread_by=other_side
            )
        return links.selectExpr(
            "least(a_id, b_id) AS class_id",
            "greatest(a_id, b_id) AS other_id",
            "jaccard",
        )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id`` (minimum id in its component).

        Hub links first group most near duplicates at linear cost. Only cross-group candidates are
        then verified, since links within a group cannot change the connected components.
        """
        groups = connected_components(self._verified(self._hub_candidates()))
        cross_group_links = self._verified(self._candidates_across(groups)).select(
            "a", "b"
        )
        if not cross_group_links.isEmpty():
            groups = connected_components(cross_group_links.union(groups))
        linked_nodes = self._workspace.stage(self._nodes().join(groups, "node"))
        min_ids = linked_nodes.groupBy("component").agg(
            F.min("class_id").alias("least")
        )
        labelled_nodes = lookup_join(
            linked_nodes,
            min_ids,
            "component",
            spread_by="node",
            sized_like=linked_nodes,
        )
        labels = self._workspace.stage(
            self._classes.join(
                labelled_nodes.select("digest", "least"), "digest", "left"
            ).selectExpr("digest", "coalesce(least, class_id) AS label")
        )
        return self._per_document(labels, "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Keep the document with the minimum id in each connected component of a ``JaccardJoin``.

    All columns are preserved. Texts without words match nothing and are kept. Rows with the same
    id (including null) are treated as duplicates of one document and deduplicated to a single row.
    """
    jaccard_join = JaccardJoin(docs, id_column=id_column, **options)
    components = jaccard_join.components()
    duplicate_keys = Workspace(docs.sparkSession).stage(
        components.groupBy(F.struct(components[id_column].alias("id")).alias("key"))
        .agg(
            F.bool_or(
                components[id_column].eqNullSafe(components["component_id"])
            ).alias("stays"),
            F.count("*").alias("repeats"),
        )
        .filter("NOT stays OR repeats > 1")
    )
    jaccard_join.discard()
    keyed_docs = docs.select(F.struct(docs[id_column].alias("id")), F.struct("*")).toDF(
        "key", "doc"
    )
    unique_docs = keyed_docs.join(duplicate_keys, "key", "left_anti").select("doc.*")
    repeated_keys = duplicate_keys.filter("stays")
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated_docs = keyed_docs.join(
        repeated_keys, "key", "left_semi"
    ).dropDuplicates(["key"])
    return unique_docs.union(deduplicated_docs.select("doc.*"))
