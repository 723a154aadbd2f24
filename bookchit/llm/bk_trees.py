"""BK-trees (Burkhard and Keller, 1973) over 64-bit fingerprints, stored as a forest and searched in batches.

A node's children are keyed by their Hamming distance to it, and every node in a child's subtree is at that same
distance. By the triangle inequality, a query at distance ``d`` from a node only needs to follow the edges whose key is
within the search radius of ``d``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from bookchit.llm.batches import lengths_to_offsets

_BITS = 64
_VISITS_PER_BATCH = 1 << 15
# Entry d masks a node's keys to the children at distance d or less.
_MAX_DISTANCE_MASKS = np.array(
    [(1 << distance) - 1 for distance in range(_BITS + 1)], np.uint64
)


class Forest(NamedTuple):
    """One BK-tree per entry of the sorted ``cells`` array. All three arrays are unsigned.

    Nodes are stored in level order, so the roots come first, and each node's children are contiguous and sorted by
    distance. Bit ``d - 1`` of a node's ``keys`` is set if it has a child at distance ``d``.
    """

    cells: np.ndarray
    fingerprints: np.ndarray
    keys: np.ndarray

    @classmethod
    def build(cls, cells: np.ndarray, fingerprints: np.ndarray) -> "Forest":
        """Build each cell's tree level by level, deduplicating fingerprints within a cell."""
        cells, first_indices, parents = np.unique(
            cells, return_index=True, return_inverse=True
        )
        levels, keys = [fingerprints[first_indices]], []
        while True:
            distances = np.bitwise_count(fingerprints ^ levels[-1][parents])
            is_pending = distances > 0
            fingerprints = fingerprints[is_pending]
            edges = parents[is_pending] * _BITS + (distances[is_pending] - 1)
            edges, first_indices, parents = np.unique(
                edges, return_index=True, return_inverse=True
            )
            keys.append(np.zeros(len(levels[-1]), np.uint64))
            np.bitwise_or.at(
                keys[-1],
                edges // _BITS,
                np.uint64(1) << (edges % _BITS).astype(np.uint64),
            )
            if not len(edges):
                return cls(cells, np.concatenate(levels), np.concatenate(keys))
            levels.append(fingerprints[first_indices])

    def search(
        self, cells: np.ndarray, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indices, node indices) for matches within ``radius`` in each probe's cell."""
        first_child = len(self.cells) + lengths_to_offsets(np.bitwise_count(self.keys))
        probes_with_tree = np.flatnonzero(np.isin(cells, self.cells))
        stack = [
            (probes_with_tree, np.searchsorted(self.cells, cells[probes_with_tree]))
        ]
        while stack:
            probe_indices, nodes = stack.pop()
            if len(nodes) > _VISITS_PER_BATCH:
                stack.append(
                    (probe_indices[_VISITS_PER_BATCH:], nodes[_VISITS_PER_BATCH:])
                )
                probe_indices = probe_indices[:_VISITS_PER_BATCH]
                nodes = nodes[:_VISITS_PER_BATCH]
            distances = np.bitwise_count(
                probes[probe_indices] ^ self.fingerprints[nodes]
            ).astype(np.int64)
            yield probe_indices[distances <= radius], nodes[distances <= radius]
            keys = self.keys[nodes]
            n_skipped = np.bitwise_count(
                keys & _MAX_DISTANCE_MASKS.take(distances - radius - 1, mode="clip")
            )
            n_to_visit = (
                np.bitwise_count(
                    keys & _MAX_DISTANCE_MASKS.take(distances + radius, mode="clip")
                )
                - n_skipped
            )
            if (offsets := lengths_to_offsets(n_to_visit))[-1]:
                children = np.repeat(
                    first_child[nodes] + n_skipped - offsets[:-1], n_to_visit
                ) + np.arange(offsets[-1])
                stack.append((np.repeat(probe_indices, n_to_visit), children))
