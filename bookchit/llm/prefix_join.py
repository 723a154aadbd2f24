"""Prefix filtering bounds and the grouped set similarity join within a tile (Bouros, Ge and Mamoulis, 2012).

Shingles in a set are ordered by ascending frequency. Shingles unique to one set sort first and can never match,
so only their count is needed: each set is represented by its ``size`` and its ``shared`` shingles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

from bookchit.llm.batches import flatten_list_array, lengths_to_offsets


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold stored as ``part / whole``. Bounds are exact for both NumPy arrays and Spark columns."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a decimal similarity value."""
        if not 0 < similarity <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def reached(self, overlap, size, other_size):
        """Return whether two sets with the given overlap and sizes meet the threshold."""
        return self.whole * overlap >= self.part * (size + other_size - overlap)

    def probing_prefix(self, size):
        """Return the probing prefix length. Any matching set contains at least one shingle from this prefix."""
        return _integer_divide(size * (self.whole - self.part), self.whole) + 1

    def indexing_prefix(self, size):
        """Return the indexing prefix length. Any matching set of equal or greater size overlaps this prefix."""
        return (
            _integer_divide(size * (self.whole - self.part), self.whole + self.part) + 1
        )


def _integer_divide(dividend, divisor: int):
    return (
        call_function("div", dividend, lit(divisor))
        if isinstance(dividend, Column)
        else dividend // divisor
    )


def join_tile(
    tile: pa.Table, threshold: Threshold, spanning: bool
) -> dict[str, np.ndarray]:
    """Return edges (``a``, ``b``, ``overlap``) between a tile's similar sets, where one's ``side`` equals the other's ``facing``.

    With ``spanning``, already connected pairs skip verification, giving a spanning forest with fewer edges than sets.
    """
    tile = tile.combine_chunks().to_batches()[0]
    nodes, sizes, side, target_side = (
        tile[name].to_numpy() for name in ("node", "size", "side", "facing")
    )
    hashes, offsets = flatten_list_array(tile["shared"])
    unique_hashes, shingles = np.unique(hashes, return_inverse=True)
    in_probe = np.zeros(len(unique_hashes), bool)
    component = np.arange(len(nodes))
    edges = [np.zeros((3, 0), np.int64)]
    for probe, candidates in _generate_candidates(shingles, offsets, sizes, threshold):
        candidates = candidates[
            (side[candidates] == target_side[probe])
            & (component[candidates] != component[probe])
        ]
        if not len(candidates):
            continue
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        positions, lengths = _expand_ranges(offsets, candidates)
        in_probe[probe_shingles] = True
        overlaps = np.add.reduceat(
            in_probe[shingles[positions]],
            lengths_to_offsets(lengths)[:-1],
            dtype=np.int64,
        )
        in_probe[probe_shingles] = False
        matches = np.flatnonzero(
            threshold.reached(overlaps, sizes[probe], sizes[candidates])
        )
        if spanning:
            matched_components, first_indices = np.unique(
                component[candidates[matches]], return_index=True
            )
            component[np.isin(component, matched_components)] = component[probe]
            matches = matches[first_indices]
        edges.append(
            np.stack(
                [
                    np.full(len(matches), nodes[probe]),
                    nodes[candidates[matches]],
                    overlaps[matches],
                ]
            )
        )
    return dict(zip(("a", "b", "overlap"), np.concatenate(edges, axis=1), strict=True))


def _generate_candidates(
    shingles: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, threshold: Threshold
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each set with its candidates among earlier sets. Sets with the same size and prefix are filtered as a group."""
    shared_counts = np.diff(offsets)
    prefix_ends = (
        offsets[:-1] + threshold.probing_prefix(sizes) - (sizes - shared_counts)
    )

    def group_key(member: int) -> tuple[int, bytes]:
        return sizes[member], shingles[offsets[member] : prefix_ends[member]].tobytes()

    groups = [
        list(members)
        for _, members in groupby(sorted(range(len(sizes)), key=group_key), group_key)
    ]
    members = np.concatenate(groups)
    member_offsets = lengths_to_offsets([len(group) for group in groups])
    representatives = members[member_offsets[:-1]]

    # Inverted index: map each shingle to the groups whose prefix contains it, with the remaining set length at that position.
    positions = np.concatenate(
        [np.arange(offsets[rep], prefix_ends[rep]) for rep in representatives]
    )
    group_ids = np.repeat(
        np.arange(len(representatives)), (prefix_ends - offsets[:-1])[representatives]
    )
    sort_order = np.argsort(shingles[positions])
    positions = positions[sort_order]
    group_ids = group_ids[sort_order]
    remaining = offsets[representatives[group_ids] + 1] - positions
    posting_offsets = np.searchsorted(
        shingles[positions], np.arange(shingles.max() + 2)
    )

    for group, rep in enumerate(representatives):
        prefix = shingles[offsets[rep] : prefix_ends[rep]]
        postings, lengths = _expand_ranges(posting_offsets, prefix)
        max_overlap = np.minimum(
            remaining[postings],
            np.repeat(shared_counts[rep] - np.arange(len(prefix)), lengths),
        )
        hits = group_ids[postings]
        candidate_groups = np.unique(
            hits[
                (hits < group)
                & threshold.reached(
                    max_overlap, sizes[rep], sizes[representatives[hits]]
                )
            ]
        )
        candidates = members[_expand_ranges(member_offsets, candidate_groups)[0]]
        for position in range(member_offsets[group], member_offsets[group + 1]):
            yield members[position], np.concatenate(
                [candidates, members[member_offsets[group] : position]]
            )


def _expand_ranges(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all positions in the ``offsets`` ranges selected by ``indices``, and the length of each range."""
    lengths = offsets[indices + 1] - offsets[indices]
    return (
        np.arange(lengths.sum())
        + np.repeat(offsets[indices] - lengths_to_offsets(lengths)[:-1], lengths),
        lengths,
    )
