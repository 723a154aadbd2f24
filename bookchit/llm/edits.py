"""Deletion neighbourhoods of a line (Bocek, Hunt and Stiller, 2007), and a bounded edit distance check."""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np

from bookchit.llm.words import splitmix64_mix

_GAP_SENTINEL = np.uint64(0x110000)


def deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield ``(hashes, n_deleted, n_masked)`` for all variants with up to ``max_edits`` characters deleted or masked.

    A *deleted* character is removed entirely, which models an insertion. A *masked* character is replaced with a gap
    sentinel, which models a substitution. Two lines are within the edit distance bound if and only if they share a
    variant whose masked positions, plus the characters deleted from each line, total at most ``max_edits``.

    The hash is a sum over (character, position) terms, so the cost per variant is independent of line length.
    """
    code_points = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64)
    positions = np.arange(max_edits, len(code_points) + max_edits, dtype=np.uint64)

    def hash_characters(characters: np.ndarray, shift: int) -> np.ndarray:
        return splitmix64_mix(
            (positions - np.uint64(shift)) << np.uint64(32) | characters
        )

    shifted_hashes = [
        hash_characters(code_points, shift) for shift in range(max_edits + 1)
    ]
    suffix_sums = [
        np.append(np.cumsum(char_hashes[::-1])[::-1], np.uint64(0))
        for char_hashes in shifted_hashes
    ]
    delete_deltas = [
        suffix_sums[shift + 1][1:] - suffix_sums[shift][:-1]
        for shift in range(max_edits)
    ]
    mask_deltas = [
        hash_characters(_GAP_SENTINEL, shift) - shifted_hashes[shift]
        for shift in range(max_edits)
    ]

    def expand(
        hashes: np.ndarray, start: int, n_deleted: int, n_masked: int
    ) -> Iterator[tuple[np.ndarray, int, int]]:
        yield hashes.view(np.int64), n_deleted, n_masked
        if n_deleted + n_masked < max_edits:
            for pos, base_hash in enumerate(hashes, start):
                yield from expand(
                    base_hash + delete_deltas[n_deleted][pos:],
                    pos + 1,
                    n_deleted + 1,
                    n_masked,
                )
                yield from expand(
                    base_hash + mask_deltas[n_deleted][pos:],
                    pos + 1,
                    n_deleted,
                    n_masked + 1,
                )

    return expand(suffix_sums[0][:1], 0, 0, 0)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``left`` and ``right`` is at most ``max_edits``."""
    if left == right:
        return True
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
