"""Exact maximum-inner-product search over one query block and one data block, using cover trees.

The traversal follows Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014). Scores between
two nodes' points are bounded by the centres' inner product plus a margin from the covering radii.
A node pair is pruned if that bound is below the lowest k-th best score among the node's queries.
"""

from collections import deque

import numpy as np

from barhouse.llm.texts import lengths_to_offsets, concat_ranges

# The covering radius shrinks by this factor at each level.
BASE = 1.3
LEAF_POINTS = 16
SCORE_BATCH_SIZE = 1024**2
# Bounds are widened by this relative tolerance to allow for floating-point rounding error.
ROUNDING_TOLERANCE = 1e-6
NO_SCORE = np.iinfo(np.int64).min + 1


def build_greedy_net(
    points: np.ndarray, radius: float, max_centres: float = np.inf
) -> tuple[list[int], np.ndarray]:
    """Add centres by farthest-first traversal until every point is within `radius` of one.

    Returns the indices of the added points (at most `max_centres`) and each point's nearest centre.
    The traversal starts from the origin, which is centre 0.
    """
    sq_norms = np.square(points).sum(axis=1)
    centres = []
    nearest = np.zeros(len(points), np.int64)
    min_sq_dists = sq_norms.copy()
    while (
        len(centres) < max_centres
        and min_sq_dists[farthest := min_sq_dists.argmax()] > radius**2
    ):
        centres.append(farthest)
        sq_dists = sq_norms + sq_norms[farthest] - 2 * (points @ points[farthest])
        is_closer = sq_dists < min_sq_dists
        nearest[is_closer], min_sq_dists[is_closer] = len(centres), sq_dists[is_closer]
    return centres, nearest


class CoverTree:
    """Array-backed cover tree. Node `i` covers `order[start[i]:][:size[i]]` within `radius[i]`.

    A node's children are the `n_children[i]` consecutive nodes from `first_child[i]`. The first
    shares its parent's `centre`; child centres are further apart than their covering radius.
    """

    def __init__(self, points: np.ndarray):
        self.points = points.astype(np.float64)
        self.squares = np.square(self.points).sum(axis=1)
        self.order = np.arange(len(points))
        nodes, queue = [], deque([(0, 0, len(points))])
        while queue:
            centre, start, size = queue.popleft()
            members = self.order[start : start + size]
            radius = np.linalg.norm(
                self.points[members] - self.points[centre], axis=1
            ).max()
            first_child = len(nodes) + len(queue) + 1
            children = []
            if size > LEAF_POINTS and radius > 0:
                children = self._divide(centre, start, members, radius / BASE)
            queue.extend(children)
            nodes.append((centre, start, size, first_child, len(children), radius))
        *int_fields, self.radius = map(np.array, zip(*nodes))
        self.centre, self.start, self.size, self.first_child, self.n_children = (
            int_fields
        )
        self.norm = np.sqrt(self.squares[self.centre])

    def _divide(
        self, centre: int, start: int, members: np.ndarray, radius: float
    ) -> list[tuple[int, int, int]]:
        """Choose child centres that cover `members` within `radius`, and sort by centre in place."""
        new_centres, nearest = build_greedy_net(
            self.points[members] - self.points[centre], radius
        )
        centres = [centre, *members[new_centres]]
        members[:] = members[np.argsort(nearest, kind="stable")]
        sizes = np.bincount(nearest)
        return list(zip(centres, start + lengths_to_offsets(sizes), sizes))

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points under `nodes`, concatenated in node order."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def refined(self, nodes: np.ndarray, max_radius: float) -> np.ndarray:
        """Expand `nodes` into their descendants until each is a leaf or within `max_radius`."""
        while (
            to_expand := (self.radius[nodes] > max_radius)
            & (self.n_children[nodes] > 0)
        ).any():
            children = concat_ranges(
                self.first_child[nodes[to_expand]], self.n_children[nodes[to_expand]]
            )
            nodes = np.concatenate([nodes[~to_expand], children])
        return nodes


class DualTreeSearch:
    """Finds the top `k` data vectors for each integer query vector, excluding the query's own id.

    Ties are broken by the smaller id. Every inner product must fit in 63 bits. `min_scores` are
    known lower bounds on each query's k-th best score; lower scores are excluded from the results.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        data: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = NO_SCORE,
    ):
        self._query_ids = query_ids
        self._ids = ids
        self._k = k
        self._queries = CoverTree(queries)
        self._data = CoverTree(data)
        score_bound = np.sqrt(self._queries.squares.max() * self._data.squares.max())
        # Doubles are faster, and exact as long as every partial sum is a small enough integer.
        float_factors = (self._queries.points, self._data.points)
        self._factors = float_factors if score_bound < 2**52 else (queries, data)
        self._kth = np.full(len(queries), min_scores, np.int64)
        self._scores = np.full((len(queries), k), NO_SCORE)
        self._best = np.zeros((len(queries), k), np.int64)
        self.n_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query id, data id and score of every result."""
        root = np.zeros(1, np.int64)
        # The greedy first pass follows the best-scoring branches, only to seed the pruning thresholds.
        self._visit(root, root, greedy=True)
        self._scores[:] = NO_SCORE
        self._visit(root, root, greedy=False)
        rows, ranks = np.nonzero(self._scores != NO_SCORE)
        return self._query_ids[rows], self._best[rows, ranks], self._scores[rows, ranks]

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray, greedy: bool
    ) -> None:
        """Search the subtrees of the sibling `data_nodes` for the queries under `query_nodes`."""
        data = self._data
        is_leaf = data.n_children[data_nodes] == 0
        query_nodes = self._queries.refined(
            query_nodes, 0 if is_leaf.any() else data.radius[data_nodes].max()
        )
        n_batches = -(-len(query_nodes) * len(data_nodes) // SCORE_BATCH_SIZE)
        batches = np.array_split(query_nodes, min(n_batches, len(query_nodes)))
        is_candidate = np.vstack(
            [self._live_pairs(batch, data_nodes, greedy) for batch in batches]
        )

        is_leaf_candidate = is_candidate[:, is_leaf]
        if is_leaf_candidate.any():
            queries = self._queries.members(query_nodes[is_leaf_candidate.any(axis=1)])
            points = data.members(data_nodes[is_leaf][is_leaf_candidate.any(axis=0)])
            batch_size = max(SCORE_BATCH_SIZE // len(points), 1)
            for offset in range(0, len(queries), batch_size):
                self._score(queries[offset : offset + batch_size], points)
        for node, query_mask in zip(data_nodes[~is_leaf], is_candidate[:, ~is_leaf].T):
            if query_mask.any():
                children = data.first_child[node] + np.arange(data.n_children[node])
                self._visit(query_nodes[query_mask], children, greedy)

    def _live_pairs(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray, greedy: bool
    ) -> np.ndarray:
        queries, data = self._queries, self._data
        products = (
            queries.points[queries.centre[query_nodes]]
            @ data.points[data.centre[data_nodes]].T
        )
        if greedy and data.size[data_nodes].max() > self._k:
            products[:, data.size[data_nodes] <= self._k] = -np.inf
            return products == products.max(axis=1, keepdims=True)
        max_norm_products = np.outer(
            queries.norm[query_nodes] + queries.radius[query_nodes],
            data.norm[data_nodes] + data.radius[data_nodes],
        )
        margins = (1 + ROUNDING_TOLERANCE) * max_norm_products - np.outer(
            queries.norm[query_nodes], data.norm[data_nodes]
        )
        kth_scores = self._kth[queries.members(query_nodes)]
        thresholds = np.minimum.reduceat(
            kth_scores, lengths_to_offsets(queries.size[query_nodes])[:-1]
        )
        return products + margins >= thresholds[:, None]

    def _score(self, queries: np.ndarray, points: np.ndarray) -> None:
        """Score all pairs of `queries` and data `points`, and merge them into the running top k."""
        k, ids = self._k, self._ids[points]
        scores = (self._factors[0][queries] @ self._factors[1][points].T).astype(
            np.int64
        )
        self.n_scored += scores.size
        scores[self._query_ids[queries, None] == ids] = NO_SCORE
        thresholds = self._kth[queries]
        if len(points) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        updated = queries[np.unique(rows)]
        merged_queries = np.concatenate([np.repeat(updated, k), queries[rows]])
        merged_scores = np.concatenate(
            [self._scores[updated].ravel(), scores[rows, columns]]
        )
        merged_ids = np.concatenate([self._best[updated].ravel(), ids[columns]])
        order = np.lexsort([merged_ids, -merged_scores, merged_queries])
        top_k = order[
            np.searchsorted(merged_queries[order], updated)[:, None] + np.arange(k)
        ]
        self._scores[updated], self._best[updated] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
        self._kth[updated] = np.maximum(self._kth[updated], self._scores[updated, -1])
