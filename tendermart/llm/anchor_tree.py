"""A spanning tree of anchor vectors that propagates score bounds from parent to child.

For any candidate c, ``|child · c - parent · c| <= |child - parent| * |c|``. The parent's score
bounds, widened by the edge length times the candidate's norm, therefore bound the child's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from tendermart.llm.whole_scores import IntegerScorer

# The root is the zero vector, so its scores are all zero and need no computation.
ORIGIN = -1
# Edge lengths are padded by this fraction of their endpoints' norms to absorb all rounding error.
_BOUND_TOLERANCE = 1e-9

# Maps an anchor and its score bounds to a mask of the candidates that need an exact score.
CandidateFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def build_spanning_tree(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the minimum spanning tree of the vectors and the origin using Prim's algorithm.

    Returns the row indices in insertion order and, for each, its parent's position in that order
    and the edge length. Parents precede their children.
    """
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    min_sq_dists = sq_norms.copy()
    parents = np.full(len(vectors), ORIGIN)
    unvisited = np.ones(len(vectors), bool)
    order = np.empty(len(vectors), np.int64)
    for position in range(len(vectors)):
        order[position] = nearest = np.argmin(np.where(unvisited, min_sq_dists, np.inf))
        unvisited[nearest] = False
        sq_dists = sq_norms + sq_norms[nearest] - 2 * (vectors @ vectors[nearest])
        is_closer = unvisited & (sq_dists < min_sq_dists)
        min_sq_dists[is_closer], parents[is_closer] = sq_dists[is_closer], position
    child_vectors = vectors[order]
    parents = parents[order]
    parent_vectors = np.where(parents[:, None] == ORIGIN, 0, child_vectors[parents])
    edge_lengths, *endpoint_norms = np.linalg.norm(
        [child_vectors - parent_vectors, child_vectors, parent_vectors], axis=2
    )
    return order, parents, edge_lengths + _BOUND_TOLERANCE * sum(endpoint_norms)


def _build_child_lists(parents: np.ndarray) -> list[list[int]]:
    """Return each anchor's children by descending subtree size; the origin's list comes last."""
    subtree_sizes = np.ones(len(parents) + 1, np.int64)
    for child in reversed(range(len(parents))):
        subtree_sizes[parents[child]] += subtree_sizes[child]
    children = [[] for _ in subtree_sizes]
    for child in np.argsort(-subtree_sizes[:-1], kind="stable").tolist():
        children[parents[child]].append(child)
    return children


def traverse_tree(
    anchors: np.ndarray,
    parents: np.ndarray,
    edge_lengths: np.ndarray,
    candidates: np.ndarray,
    candidate_filter: CandidateFilter,
    scorer: IntegerScorer,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor with the indices selected by ``candidate_filter`` and their exact scores.

    Exact scores replace the bounds propagated to the anchor's children. The largest subtree is
    visited last, so bounds for at most log2(anchors) ancestors are held in memory at a time.
    """
    children = _build_child_lists(parents)
    norms = np.linalg.norm(candidates, axis=1)
    stack = [(anchor, 0.0, 0.0) for anchor in children[ORIGIN]]
    while stack:
        anchor, lower, upper = stack.pop()
        margin = edge_lengths[anchor] * norms
        lower, upper = lower - margin, upper + margin
        indices = np.flatnonzero(candidate_filter(anchor, lower, upper))
        (scores,) = scorer.products(
            anchors[anchor, None], candidates.take(indices, axis=0)
        )
        lower[indices] = upper[indices] = scores
        stack.extend((child, lower, upper) for child in children[anchor])
        yield anchor, indices, scores
