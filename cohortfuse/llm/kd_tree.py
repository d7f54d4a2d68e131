"""KD-tree for maximum inner product search (MIPS) over one shard of integer vectors."""

from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1
# float64 represents every integer below this limit, so its much faster matrix multiplication is exact in that range.
_MAX_EXACT_DOUBLE_INT = 2.0**53


class KDTree(NamedTuple):
    """A complete binary tree where node i has children 2i + 1 and 2i + 2. Points are split evenly across leaves."""

    ids: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_size: int) -> KDTree:
    """Build a KD-tree with tight bounding boxes, splitting each node at the median of its widest dimension."""
    depth = min(((len(ids) - 1) // leaf_size).bit_length(), len(ids).bit_length() - 1)
    order, low, high = np.arange(len(ids)), [], []
    for level in range(depth + 1):
        child_offsets = _partition_bounds(len(ids), 2 << level)
        for (start, end), middle in zip(
            pairwise(child_offsets[::2]), child_offsets[1::2]
        ):
            node_points = points[order[start:end]]
            low.append(node_points.min(axis=0))
            high.append(node_points.max(axis=0))
            if level < depth:
                split_dim = (high[-1] - low[-1]).argmax()
                order[start:end] = order[start:end][
                    np.argpartition(node_points[:, split_dim], middle - start)
                ]
    return KDTree(ids[order], points[order], np.array(low), np.array(high))


def search_tree(
    tree: KDTree,
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
    exclude_ids: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each query's top ``k`` scores at or above its minimum, their IDs, and the total number of leaves scored.

    Uses best-first branch and bound: each query keeps a frontier and expands the node with the highest upper bound,
    stopping when that bound falls below its current kth score or its minimum score. Queries advance in lockstep, so
    those expanding the same node share one matrix multiplication. Unfilled result slots hold ``NO_SCORE``.
    """
    n_nodes = len(tree.low)
    first_leaf = n_nodes // 2
    leaf_offsets = _partition_bounds(len(tree.ids), n_nodes // 2 + 1)
    # A bounding box's upper bound uses its maximum where the query is positive and its minimum where it is negative.
    signed_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(
        np.float64
    )
    corners = np.hstack([tree.high, tree.low]).astype(np.float64)
    max_abs_score = np.abs(signed_parts).sum(axis=1).max() * np.abs(corners).max()
    dtype, tolerance = (
        (np.float64, 0)
        if max_abs_score < _MAX_EXACT_DOUBLE_INT
        else (np.int64, max_abs_score * 1e-9)
    )
    queries, points = queries.astype(dtype), tree.points.astype(dtype)

    scores = np.full((len(queries), k), NO_SCORE)
    ids = np.zeros((len(queries), k), np.int64)
    frontier = np.full((len(queries), n_nodes), -np.inf)
    frontier[:, 0] = signed_parts @ corners[0] + tolerance
    min_scores, active, n_scored_leaves = min_scores.copy(), np.arange(len(queries)), 0

    def score_leaf(rows: np.ndarray, leaf: slice) -> None:
        leaf_scores = (queries[rows] @ points[leaf].T).astype(np.int64)
        is_candidate = leaf_scores >= min_scores[rows, None]
        candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
        rows = rows[candidate_rows]
        is_candidate = is_candidate[candidate_rows]
        if exclude_ids is not None:
            is_candidate &= exclude_ids[rows, None] != tree.ids[leaf]
        all_scores = np.hstack(
            [
                scores[rows],
                np.where(is_candidate, leaf_scores[candidate_rows], NO_SCORE),
            ]
        )
        all_ids = np.hstack(
            [ids[rows], np.broadcast_to(tree.ids[leaf], is_candidate.shape)]
        )
        scores[rows], ids[rows] = _select_top_k(all_scores, all_ids, k)
        min_scores[rows] = np.maximum(min_scores[rows], scores[rows, -1])

    while len(active):
        best_nodes = frontier[active].argmax(axis=1)
        can_improve = frontier[active, best_nodes] >= min_scores[active]
        active = active[can_improve]
        best_nodes = best_nodes[can_improve]
        frontier[active, best_nodes] = -np.inf
        for node in np.unique(best_nodes).tolist():
            rows = active[best_nodes == node]
            if node < first_leaf:
                children = slice(2 * node + 1, 2 * node + 3)
                frontier[rows, children] = (
                    signed_parts[rows] @ corners[children].T + tolerance
                )
            else:
                score_leaf(
                    rows,
                    slice(*leaf_offsets[node - first_leaf : node - first_leaf + 2]),
                )
                n_scored_leaves += len(rows)
    return scores, ids, n_scored_leaves


def search_forest(
    trees: Iterable[KDTree],
    queries: np.ndarray,
    min_scores: np.ndarray,
    k: int,
    exclude_ids: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` scores and IDs across trees, pruning each ``search_tree`` call by the kth score so far."""
    scores = np.full((len(queries), k), NO_SCORE)
    ids = np.zeros((len(queries), k), np.int64)
    for tree in trees:
        new_scores, new_ids, _ = search_tree(
            tree, queries, np.maximum(min_scores, scores[:, -1]), k, exclude_ids
        )
        scores, ids = _select_top_k(
            np.hstack([scores, new_scores]), np.hstack([ids, new_ids]), k
        )
    return scores, ids


def _select_top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    top_k_idx = np.arange(len(scores))[:, None], np.lexsort((ids, -scores))[:, :k]
    return scores[top_k_idx], ids[top_k_idx]


def _partition_bounds(n_rows: int, n_partitions: int) -> np.ndarray:
    return np.arange(n_partitions + 1) * n_rows // n_partitions
