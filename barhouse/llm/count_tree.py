"""An R-tree of count vectors for running a Jaccard similarity join within a single task.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts (Zhang et
al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes", 2017).
The overlap of two sets is at most the sum of their element-wise minima. Replacing one vector with
a bounding box's upper corner gives an upper bound on the overlap with every set in that box.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_POINTS, FAN_OUT = 8, 8
TOKENS_PER_GROUP = 2


@dataclass(frozen=True)
class _Box:
    """An R-tree node with its member indices, maximum count per bucket and minimum set size."""

    members: np.ndarray
    upper: np.ndarray
    least_size: int
    children: list["_Box"]


class CountTreeJoin:
    """Similarity join over sorted sets of token hashes.

    `sizes` also counts tokens known to be unique to a set. Sets are only compared if their `labels`
    differ. With `spanning`, each match merges the labels of its two sets, so a cluster of similar
    sets costs about one verification per member.
    """

    def __init__(
        self,
        token_sets: list[np.ndarray],
        sizes: np.ndarray,
        labels: np.ndarray,
        threshold_percent: int,
        spanning: bool,
    ):
        self._tokens = token_sets
        self._sizes = sizes.astype(np.int64)
        self._labels = labels.copy()
        self._percent = threshold_percent
        self._spanning = spanning
        n_buckets = 1 + sum(map(len, token_sets)) // (
            TOKENS_PER_GROUP * len(token_sets)
        )
        counts = np.array(
            [
                np.bincount(tokens % n_buckets, minlength=n_buckets)
                for tokens in token_sets
            ]
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))
        self.n_verified = 0

    def links(
        self, probes: np.ndarray, indexed: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each similar (probe set, indexed set) pair once, with its overlap size."""
        if len(probes) and len(indexed):
            on_both_sides = np.isin(
                np.arange(len(self._sizes)), np.intersect1d(probes, indexed)
            )
            yield from self._search(self._pack(indexed), probes, on_both_sides)

    def _pack(self, members: np.ndarray) -> _Box:
        """Bulk-load the tree top-down, splitting each node on its widest dimension or by set size."""
        points = self._points[members]
        sizes = self._sizes[members]
        upper, children = points.max(axis=0), []
        if len(members) > LEAF_POINTS:
            extents = upper - points.min(axis=0)
            sort_key = (
                sizes if np.ptp(sizes) > extents.max() else points[:, extents.argmax()]
            )
            n_slices = min(FAN_OUT, -(-len(members) // LEAF_POINTS))
            slices = np.array_split(
                members[np.argsort(sort_key, kind="stable")], n_slices
            )
            children = [self._pack(part) for part in slices]
        return _Box(members, upper, sizes.min(), children)

    def _suffices(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self._percent * (total_size - overlap)

    def _within_reach(
        self, probes: np.ndarray, upper: np.ndarray, min_size: int
    ) -> np.ndarray:
        bounds = np.minimum(self._points[probes], upper).sum(axis=1, dtype=np.int64)
        return probes[
            self._suffices(bounds, self._sizes[probes] + np.maximum(min_size, bounds))
        ]

    def _search(
        self, node: _Box, probes: np.ndarray, on_both_sides: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        labels = self._labels
        if not np.ptp(labels[node.members]):
            probes = probes[labels[probes] != labels[node.members[0]]]
        probes = self._within_reach(probes, node.upper, node.least_size)
        if not len(probes):
            return
        for child in node.children:
            yield from self._search(child, probes, on_both_sides)
        for member in () if node.children else node.members.tolist():
            is_duplicate_pair = (
                on_both_sides[member] & on_both_sides[probes] & (probes > member)
            )
            candidates = probes[(labels[probes] != labels[member]) & ~is_duplicate_pair]
            for probe in self._within_reach(
                candidates, self._points[member], self._sizes[member]
            ):
                if labels[probe] != labels[member]:
                    yield from self._verified(int(probe), member)

    def _verified(self, probe: int, member: int) -> Iterator[tuple[int, int, int]]:
        self.n_verified += 1
        overlap = len(
            np.intersect1d(
                self._tokens[probe], self._tokens[member], assume_unique=True
            )
        )
        if self._suffices(overlap, self._sizes[probe] + self._sizes[member]):
            if self._spanning:
                self._labels[self._labels == self._labels[probe]] = self._labels[member]
            yield probe, member, overlap
