"""Burkhard-Keller trees over 64-bit fingerprints, built and searched level by level."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rowtide.llm.kernels.arrays import expand_ranges, run_offsets

_VISIT_BATCH_SIZE = 2**16
# Entry n has one bit set for each of the distances from 1 to n.
_DISTANCE_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


class BKForest(NamedTuple):
    """A forest with one BK-tree per label. Node ``i`` is the root for ``labels[i]``.

    A node has at most one child at each Hamming distance ``d``, indicated by bit ``d - 1`` of
    ``child_distances``. Children are stored contiguously from ``first_child``, ordered by distance.
    """

    labels: np.ndarray
    fingerprints: np.ndarray
    child_distances: np.ndarray
    first_child: np.ndarray

    @classmethod
    def of(cls, labels: np.ndarray, fingerprints: np.ndarray) -> "BKForest":
        distinct_labels, subtree_ids = np.unique(labels, return_inverse=True)
        nodes, child_distances = np.zeros((2, len(labels)), np.uint64)
        num_nodes = 0
        while len(fingerprints):
            order = np.argsort(subtree_ids, kind="stable")
            fingerprints = fingerprints[order]
            offsets = run_offsets(subtree_ids[order])
            level_nodes = np.arange(
                num_nodes, num_nodes := num_nodes + len(offsets) - 1
            )
            nodes[level_nodes] = fingerprints[offsets[:-1]]
            parents = np.repeat(level_nodes, np.diff(offsets))
            distances = np.bitwise_count(fingerprints ^ nodes[parents])
            is_pending = distances > 0
            fingerprints = fingerprints[is_pending]
            parents = parents[is_pending]
            distances = distances[is_pending]
            np.bitwise_or.at(child_distances, parents, np.uint64(1) << (distances - 1))
            subtree_ids = parents * 65 + distances
        child_counts = np.bitwise_count(child_distances).astype(np.int64)
        first_child = len(distinct_labels) + np.cumsum(child_counts) - child_counts
        return cls(distinct_labels, nodes, child_distances, first_child)

    def within(
        self, labels: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, fingerprint) pairs within Hamming distance ``radius``.

        Each query searches the tree for its label. By the triangle inequality, only children whose
        distance to a node is within ``radius`` of the query's distance to it can lead to a match.
        """
        stack = [(queries, np.searchsorted(self.labels, labels))]
        while stack:
            queries, nodes = stack.pop()
            if len(nodes) > _VISIT_BATCH_SIZE:
                stack += zip(np.array_split(queries, 2), np.array_split(nodes, 2))
            elif len(nodes):
                candidates = self.fingerprints[nodes]
                distances = np.bitwise_count(candidates ^ queries).astype(np.int64)
                yield queries[distances <= radius], candidates[distances <= radius]
                child_starts, child_ends = (
                    np.bitwise_count(self.child_distances[nodes] & mask).astype(
                        np.int64
                    )
                    for mask in _DISTANCE_MASKS.take(
                        [distances - radius - 1, distances + radius], mode="clip"
                    )
                )
                counts = child_ends - child_starts
                children = expand_ranges(self.first_child[nodes] + child_starts, counts)
                stack.append((np.repeat(queries, counts), children))


def build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a ``(2, n)`` edge array to one edge from each non-root node to its root.

    The root is the smallest node in the connected component.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]
