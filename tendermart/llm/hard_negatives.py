"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Each anchor first finds its positives among the rows of its own label; each positive sets a window
of scores. Anchors that lie close together are then gathered in blocks, and every block is joined
into a spanning tree. A tree meets the corpus block by block, and an anchor scores only those
candidates whose bounds, inherited from its parent, overlap one of its windows. The result is exact.

Rows with the same vector and label tie for every anchor, so only their first few ids can be chosen.
The rest of such a group is left out before anything is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.llm.anchor_tree import build_spanning_tree, traverse_tree
from tendermart.llm.tasks import Columns, field
from tendermart.llm.vectors import (
    BLOCK_ROWS,
    IS_FINITE,
    BlockJoin,
    iter_query_batches,
    select_valid_vectors,
)
from tendermart.llm.whole_scores import IntegerScorer, check_overflow
from tendermart.llm.words import lengths_to_offsets
from tendermart.operators.ranking import sum_over_greater_values, top_n_per_group
from tendermart.sources.scratch import ScratchDir

# Anchors are ordered by the signs of this many components, which bounds the number of cells.
_SIGN_BITS = 16


def _top_k_indices(scores: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """The places of the highest scores among those marked; ties go to the earlier place."""
    places = np.flatnonzero(among)
    if len(places) > count:
        marked = scores[places]
        places = places[marked >= np.partition(marked, -count)[-count]]
    return places[np.argsort(~scores[places], kind="stable")[:count]]


def _pairs(found: list[tuple], owners: pa.Array, ids: pa.Array) -> Columns:
    """Columns from each owner's number with the corpus rows that it chose and their scores."""
    numbers, rows, scores = zip(*found)
    return {
        "owner": owners.take(np.repeat(numbers, [len(chosen) for chosen in rows])),
        "id": ids.take(np.concatenate(rows)),
        "score": np.concatenate(scores),
    }


@dataclass(frozen=True)
class _HardNegativeMiner:
    """What a task does with a block of anchors, alone or against a block of the corpus."""

    scorer: IntegerScorer
    positives: int
    negatives: int

    def best_positives(self, anchors: pa.Table, corpus: pa.Table) -> Iterator[Columns]:
        candidates = self.scorer.matrix(corpus["vector"])
        for strip, others in iter_query_batches(anchors, corpus):
            scores = self.scorer.products(
                self.scorer.matrix(strip["vector"]), candidates
            )
            best = (
                _top_k_indices(row, other, self.positives)
                for row, other in zip(scores, others)
            )
            found = [
                (anchor, rows, scores[anchor, rows]) for anchor, rows in enumerate(best)
            ]
            yield _pairs(
                found, strip["id"].combine_chunks(), corpus["id"].combine_chunks()
            )

    def tree(self, anchors: pa.Table) -> pa.Table:
        anchors = anchors.sort_by("id")
        order, parents, edges = build_spanning_tree(
            self.scorer.matrix(anchors["vector"])
        )
        placed = dict(zip(anchors.column_names, anchors.take(order).columns))
        return pa.table(
            placed | {"place": np.arange(len(order)), "parent": parents, "edge": edges}
        )

    def best_negatives(self, tree: pa.Table, corpus: pa.Table) -> Iterator[Columns]:
        tree = tree.sort_by("place")
        windows = pc.list_flatten(tree["windows"]).combine_chunks()
        ends = lengths_to_offsets(pc.list_value_length(tree["windows"]).to_numpy())
        floors, ceilings = (
            windows.field(end).to_numpy() for end in ("floor", "ceiling")
        )
        own_labels, labels = (
            pc.index_in(rows["label"], corpus["label"]).fill_null(-1).to_numpy()
            for rows in (tree, corpus)
        )

        def overlapping(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            own = slice(ends[anchor], ends[anchor + 1])
            return (floors[own, None] <= high) & (low <= ceilings[own, None])

        def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return (labels != own_labels[anchor]) & overlapping(anchor, low, high).any(
                axis=0
            )

        anchors, candidates = (
            self.scorer.matrix(rows["vector"]) for rows in (tree, corpus)
        )
        links = (tree["parent"].to_numpy(), tree["edge"].to_numpy())
        found = []
        for anchor, rows, scores in traverse_tree(
            anchors, *links, candidates, wanted, self.scorer
        ):
            for window, inside in enumerate(
                overlapping(anchor, scores, scores), ends[anchor]
            ):
                best = _top_k_indices(scores, inside, self.negatives)
                found.append((window, rows[best], scores[best]))
        yield _pairs(found, windows, corpus["id"].combine_chunks())


def _compute_score_ranges(positives: DataFrame, min_ratio: float) -> DataFrame:
    """Per anchor, the scores that its negatives may have. A score below zero leaves none."""
    ratio = Fraction(str(min_ratio))
    scaled = f"CAST(score AS decimal(19,0)) * {ratio.numerator}"
    floor = f"({scaled} + {ratio.denominator - 1}) div {ratio.denominator} AS floor"
    window = f"struct(owner AS anchor_id, id AS positive_id, {floor}, score AS ceiling)"
    return (
        positives.filter("score >= 0")
        .withColumn("score", check_overflow("score"))
        .selectExpr("owner AS id", f"{window} AS window")
        .groupBy("id")
        .agg(F.collect_list("window").alias("windows"))
    )


def _assign_query_blocks(anchors: DataFrame, block_rows: int) -> DataFrame:
    """Add a ``query_block`` that about ``block_rows`` anchors with similar signs share.

    The cells of equal signs are laid end to end, and each spreads its anchors over its own stretch
    by hash. So a crowded cell fills several blocks.
    """
    signs = f"aggregate(slice(vector, 1, {_SIGN_BITS}), 0, (bits, x) -> 2 * bits + int(x > 0))"
    in_cells = anchors.withColumn("cell", F.expr(signs))
    stretches = (
        in_cells.groupBy("cell")
        .count()
        .withColumn("start", sum_over_greater_values("count", "cell"))
    )
    return in_cells.join(F.broadcast(stretches), "cell").selectExpr(
        *anchors.columns,
        f"(start + pmod(xxhash64(id), count)) div {block_rows} AS query_block",
    )


def mine_hard_negatives(
    anchors: DataFrame,
    corpus: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 5,
    min_ratio: float = 0.8,
    scale: float = 256,
    block_rows: int = BLOCK_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Triplets: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and the two scores.

    Every component x counts as floor(scale * x), and a row's score is the inner product with the
    anchor. An anchor's positives are its best ``positives`` other rows of the same label. Each gets
    the best ``negatives`` rows of another label that score from ``min_ratio`` of its score up to
    its score. Ties go to the smaller id, and if there are fewer rows, all are taken. An anchor or
    positive without any negative gives no row. A shorter vector is continued with zeros.

    Rows take no part if their id, label or vector is null, or if a component is null or not finite.
    Of rows that share an id, the one with the least vector and label counts. Other columns are
    ignored, and an empty table on either side gives an empty result. A positive whose score is too
    large for a long is an error.
    """
    if min(positives, negatives) < 1 or not 0 <= min_ratio < 1:
        raise ValueError(
            "ask for at least one positive and negative, and a ratio in [0, 1)"
        )
    scratch = ScratchDir(corpus.sparkSession)

    def prepared(rows: DataFrame) -> DataFrame:
        condition = f"label IS NOT NULL AND {IS_FINITE}"
        vector = rows[vector_column]
        label = rows[label_column]
        return select_valid_vectors(rows, id_column, vector, condition, label=label)

    def best(found: DataFrame, count: int) -> DataFrame:
        return top_n_per_group(found, "owner", [F.desc("score"), "id"], count)

    # One of the copies may be the anchor itself, which is no positive.
    eligible = max(positives + 1, negatives)
    first_copies = top_n_per_group(
        prepared(corpus), ["vector", "label"], ["id"], eligible
    )
    anchors, corpus = scratch.stage(prepared(anchors)), scratch.stage(
        first_copies.drop("place")
    )
    miner = _HardNegativeMiner(
        IntegerScorer.between(anchors, corpus, scale), positives, negatives
    )
    anchors, corpus = anchors.drop("norm"), corpus.drop("norm")
    scored = f"{field(corpus, 'id')}, score long"

    by_label = [rows.withColumnRenamed("label", "bucket") for rows in (anchors, corpus)]
    alike = BlockJoin(*by_label, block_rows).meet(
        *by_label, miner.best_positives, f"{field(anchors, 'id', 'owner')}, {scored}"
    )
    anchors = scratch.stage(
        anchors.join(_compute_score_ranges(best(alike, positives), min_ratio), "id")
    )

    blocked = _assign_query_blocks(anchors, block_rows)
    linked = (
        f"{', '.join(field(blocked, name) for name in blocked.columns)}, place long"
    )
    trees = scratch.stage(
        blocked.groupBy("query_block").applyInArrow(
            lambda block: miner.tree(block), f"{linked}, parent long, edge double"
        )
    )
    window = trees.schema["windows"].dataType.elementType.simpleString()
    unlike = BlockJoin(trees, corpus, block_rows).meet(
        trees, corpus, miner.best_negatives, f"owner {window}, {scored}"
    )
    return best(unlike, negatives).selectExpr(
        "owner.anchor_id",
        "owner.positive_id",
        "place AS rank",
        "id AS negative_id",
        "owner.ceiling AS positive_score",
        "score AS negative_score",
    )
