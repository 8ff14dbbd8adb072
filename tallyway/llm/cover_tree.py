"""Cover trees over blocks of integer vectors, with dual-tree maximum inner product search.

The tree follows Beygelzimer, Kakade and Langford (2006), with bucketed leaves. The bound on inner
products between two nodes follows Curtin and Ram (2014).
"""

from __future__ import annotations

import io
import math
from typing import NamedTuple

import numpy as np

from tallyway.llm.batches import lengths_to_offsets, concat_ranges

# Ratio between the covering radii of consecutive levels.
_EXPANSION_BASE = 1.3
_SENTINEL_SCORE = -(2**63) + 1
_SENTINEL_ID = 2**63 - 1
# Scores saturate at this magnitude, in either direction.
SCORE_LIMIT = 2**63 - 2


class CoverTree(NamedTuple):
    """Array-backed cover tree: points in tree order, plus per-node arrays with the root at index 0.

    A node contains `size` points beginning at index `start`, all within `radius` of its `centre`. Its
    children are the `n_children` nodes beginning at index `first_child`.
    """

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the tree for a binary column. Vectors are stored as int16 if all components fit."""
        buffer, arrays = io.BytesIO(), self._asdict()
        if np.abs(self.vectors.astype(float)).max(initial=0) < 2**15:
            arrays |= {
                name: arrays[name].astype(np.int16) for name in ("vectors", "centre")
            }
        np.savez(buffer, **arrays)
        return buffer.getvalue()

    def points(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of all points under the given nodes."""
        return concat_ranges(self.start[nodes], self.size[nodes])

    def refine(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Split multiple nodes into two halves, or expand a single node into its children. A leaf gives an empty list."""
        if len(nodes) > 1:
            return np.array_split(nodes, 2)
        children = concat_ranges(self.first_child[nodes], self.n_children[nodes])
        return [children] if len(children) else []


def deserialize_tree(serialized: bytes) -> CoverTree:
    """Deserialize a tree written by `CoverTree.to_bytes`."""
    tree = CoverTree(**np.load(io.BytesIO(serialized)))
    return tree._replace(
        vectors=tree.vectors.astype(np.int64), centre=tree.centre.astype(float)
    )


def sample_farthest_points(vectors: np.ndarray, max_centers: int) -> np.ndarray:
    """Select up to `max_centers` centers by farthest-point sampling. Return the origin if `vectors` is empty."""
    points = vectors.astype(float) if len(vectors) else np.zeros((1, vectors.shape[1]))
    center_idx = []
    distances = np.full(len(points), np.inf)
    while len(center_idx) < max_centers and distances.any():
        center_idx.append(distances.argmax())
        distances = np.minimum(
            distances, _euclidean_distances(points, points[center_idx[-1]])
        )
    return points[center_idx]


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> CoverTree:
    """Build a cover tree over at least one vector.

    A node's children cover it at the next level's radius and are separated by at least that distance.
    """
    points = vectors.astype(float)
    order = np.arange(len(ids))
    nodes = [(0, 0, len(ids))]
    radii = []
    first_children = []
    n_children = []
    for center, start, size in nodes:
        members = order[start : start + size]
        distances = _euclidean_distances(points[members], points[center])
        radii.append(distances.max())
        first_children.append(len(nodes))
        if size > leaf_size:
            centers, assignments = _build_greedy_cover(
                points[members], distances, leaf_size
            )
            sizes = np.bincount(assignments)
            nodes.extend(
                zip(members[centers], start + lengths_to_offsets(sizes), sizes)
            )
            members[:] = members[np.argsort(assignments, kind="stable")]
        n_children.append(len(nodes) - first_children[-1])
    centers, starts, sizes = np.array(nodes).T
    child_arrays = np.array(first_children), np.array(n_children)
    return CoverTree(
        ids[order],
        vectors[order],
        points[centers],
        np.array(radii),
        starts,
        sizes,
        *child_arrays,
    )


def _build_greedy_cover(
    points: np.ndarray, distances: np.ndarray, leaf_size: int
) -> tuple[list[int], np.ndarray]:
    """Add the farthest point as a center until all are covered. Return the centers and each point's nearest center."""
    if not distances.any():
        return (
            list(range(0, len(points), leaf_size)),
            np.arange(len(points)) // leaf_size,
        )
    cover_radius = _EXPANSION_BASE ** math.floor(
        math.log(distances.max(), _EXPANSION_BASE) - 1e-9
    )
    centers = [distances.argmin()]
    assignments = np.zeros(len(points), np.int64)
    while distances[farthest := distances.argmax()] > cover_radius:
        new_distances = _euclidean_distances(points, points[farthest])
        assignments[new_distances < distances] = len(centers)
        distances = np.minimum(distances, new_distances)
        centers.append(farthest)
    return centers, assignments


def _euclidean_distances(points: np.ndarray, center: np.ndarray | float) -> np.ndarray:
    deltas = points - center
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


class DualTreeSearch:
    """Find the top `k` points of `data` by inner product for each point of `queries`, excluding same-ID matches.

    Both trees are traversed together, with siblings batched for NumPy vectorization. A node pair is pruned
    when its upper bound is below the lowest k-th score among the queries in its query node. The remaining
    pairs are scored by brute force once they span at most `tile` point pairs; `n_scored` counts those.

    `floor` holds a previously known k-th score for each query, in tree order. Lower scores are ignored.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        tile: int = 1 << 16,
        floor: np.ndarray | int = _SENTINEL_SCORE,
    ) -> None:
        self.queries = queries
        self.data = data
        self.k = k
        self.tile = tile
        self.floor = np.broadcast_to(floor, len(queries.ids))[:, None]
        self.scores = self.floor.repeat(k, axis=1)
        self.found = np.full((len(queries.ids), k), _SENTINEL_ID)
        self.n_scored = 0

    def run(self) -> dict[str, np.ndarray]:
        """Run the search and return the top matches as the columns `query_id`, `vec_id` and `score`."""
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            query_nodes, data_nodes = self._prune(*stack.pop())
            n_queries = self.queries.size[query_nodes].sum()
            n_data = self.data.size[data_nodes].sum()
            query_splits = [
                (subset, data_nodes) for subset in self.queries.refine(query_nodes)
            ]
            data_splits = [
                (query_nodes, subset) for subset in self.data.refine(data_nodes)
            ]
            if n_queries * n_data > self.tile and (query_splits or data_splits):
                # Split the queries first so that each query group visits its most promising data nodes first.
                stack += (
                    query_splits
                    if query_splits and (n_queries**2 > self.tile or not data_splits)
                    else data_splits
                )
            elif n_queries:
                self._score(
                    self.queries.points(query_nodes), self.data.points(data_nodes)
                )
        query_idx, rank = np.nonzero(
            (self.scores > self.floor) | (self.found != _SENTINEL_ID)
        )
        matches = (
            self.queries.ids[query_idx],
            self.found[query_idx, rank],
            self.scores[query_idx, rank],
        )
        return dict(zip(("query_id", "vec_id", "score"), matches))

    def _prune(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the nodes in any pair that could still improve the top k, with the most promising data nodes last."""
        query_centers = self.queries.centre[query_nodes]
        query_radii = self.queries.radius[query_nodes]
        data_centers = self.data.centre[data_nodes]
        data_radii = self.data.radius[data_nodes]
        query_norms = _euclidean_distances(query_centers, 0)
        data_norms = _euclidean_distances(data_centers, 0)
        center_scores = query_centers @ data_centers.T
        # The tolerance prevents floating-point rounding from pruning a tie.
        max_norm_products = np.outer(
            query_norms + query_radii, data_norms + data_radii
        ) * (1 + 1e-9)
        upper_bounds = (
            center_scores + max_norm_products - np.outer(query_norms, data_norms)
        )

        kth_scores = self.scores[self.queries.points(query_nodes), -1]
        min_kth_scores = np.minimum.reduceat(
            kth_scores, lengths_to_offsets(self.queries.size[query_nodes])[:-1]
        )
        is_candidate = np.maximum(upper_bounds, -SCORE_LIMIT) >= min_kth_scores[:, None]
        order = np.argsort(center_scores.max(axis=0))
        return (
            query_nodes[is_candidate.any(axis=1)],
            data_nodes[order[is_candidate.any(axis=0)[order]]],
        )

    def _score(self, query_idx: np.ndarray, data_idx: np.ndarray) -> None:
        scores = _exact_inner_products(
            self.queries.vectors[query_idx], self.data.vectors[data_idx]
        )
        self.n_scored += scores.size
        ids = self.data.ids[data_idx]
        kth_scores = self.scores[query_idx, -1:]
        kth_ids = self.found[query_idx, -1:]
        is_better = (scores > kth_scores) | (scores == kth_scores) & (ids < kth_ids)
        rows, columns = np.nonzero(
            is_better & (ids != self.queries.ids[query_idx, None])
        )

        all_rows = np.append(np.repeat(np.arange(len(query_idx)), self.k), rows)
        all_scores = np.append(self.scores[query_idx], scores[rows, columns])
        all_ids = np.append(self.found[query_idx], ids[columns])
        top_k_idx = np.lexsort([all_ids, -all_scores, all_rows])[
            lengths_to_offsets(np.bincount(all_rows))[:-1, None] + np.arange(self.k)
        ]
        self.scores[query_idx], self.found[query_idx] = (
            all_scores[top_k_idx],
            all_ids[top_k_idx],
        )


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products, clipped to `SCORE_LIMIT` in magnitude.

    Uses float64 where possible, since it is much faster than integer arithmetic and exact below 2^53.
    """
    max_abs_score = (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
    )
    if max_abs_score < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    if max_abs_score < SCORE_LIMIT:
        return left @ right.T
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-SCORE_LIMIT, SCORE_LIMIT)
        .astype(np.int64)
    )
