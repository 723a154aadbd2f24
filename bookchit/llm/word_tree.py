"""The language model's vocabulary, stored as the leaves of a three-level tree.

In-vocabulary words are sorted in byte order, so words with the same script or stem share internal nodes. The first
leaf of each bottom-level node is shared by all rare or unknown (out-of-vocabulary, OOV) words in that node's key range.
When used as context, an OOV word is mapped to one of its range's 16 embeddings by a hash of the whole word.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bookchit.llm.words import Words, hashes_of

LEVELS = 3
# The end token is the empty string, which never occurs as a word and always sorts first.
END_WORD, END = "", 1
MAX_VOCAB_WORD_BYTES = 64
_RARE_VECTORS = 16


class Tokens(NamedTuple):
    """Concatenated token sequences, each left-padded with end tokens to provide context for its first words.

    ``inputs`` holds the context embedding index at each position. ``places`` holds the target positions to predict, and
    ``leaves`` their leaf indices.
    """

    inputs: np.ndarray
    places: np.ndarray
    leaves: np.ndarray

    def part(self, start: int, end: int, context: int) -> "Tokens":
        """Return the targets in ``start:end`` along with the inputs covering their context windows."""
        positions = self.places[start:end]
        context_start = positions[0] - context
        return Tokens(
            self.inputs[context_start : positions[-1]],
            positions - context_start,
            self.leaves[start:end],
        )


class WordTree:
    """Map any word, including OOV words, to a leaf and a context embedding. Each node has ``fan_out`` children."""

    def __init__(self, own_words: pa.Array):
        words = pa.concat_arrays([pa.array([END_WORD]), own_words.cast(pa.string())])
        self.words = words.sort().cast(pa.large_string())
        self.fan_out = 2
        while self.fan_out ** (LEVELS - 1) * (self.fan_out - 1) < len(self.words):
            self.fan_out += 1
        self.n_leaves = self.fan_out**LEVELS
        self.n_inputs = self.n_leaves + self.n_leaves // self.fan_out * _RARE_VECTORS
        self._stretches = _to_comparison_keys(self.words[:: self.fan_out - 1])

    def shared_leaves(self) -> np.ndarray:
        """Return the leaf indices reserved for OOV words."""
        return np.arange(len(self._stretches)) * self.fan_out

    def locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's leaf index and context embedding index. They are equal for in-vocabulary words."""
        vocab_indices = (
            pc.index_in(words.cast(pa.large_string()), self.words)
            .fill_null(-1)
            .to_numpy()
        )
        leaf_ids = vocab_indices + vocab_indices // (self.fan_out - 1) + 1
        input_ids = leaf_ids.copy()
        oov_indices = np.flatnonzero(vocab_indices < 0)
        oov_words = words.take(oov_indices)
        range_ids = (
            np.searchsorted(self._stretches, _to_comparison_keys(oov_words), "right")
            - 1
        )
        leaf_ids[oov_indices] = range_ids * self.fan_out
        input_ids[oov_indices] = (
            self.n_leaves
            + range_ids * _RARE_VECTORS
            + (hashes_of(oov_words) % _RARE_VECTORS).astype(int)
        )
        return leaf_ids, input_ids

    def tokens(self, words: Words, context: int) -> Tokens:
        """Encode each text's words and a final end token as targets, each predicted from ``context`` prior tokens."""
        leaf_ids, input_ids = self.locate(words.vocabulary)
        lengths = np.diff(words.bounds) + 1
        positions = np.arange(lengths.sum()) + np.repeat(
            np.arange(1, len(lengths) + 1) * context, lengths
        )
        sequence = np.full(positions[-1] + 1, END, np.int32)
        sequence[positions] = np.insert(input_ids[words.codes], words.bounds[1:], END)
        return Tokens(
            sequence, positions, np.insert(leaf_ids[words.codes], words.bounds[1:], END)
        )


def _to_comparison_keys(words: pa.Array) -> np.ndarray:
    """Return fixed-width sort keys. One byte beyond the maximum length orders any word against vocabulary words."""
    return (
        words.cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .astype(f"S{MAX_VOCAB_WORD_BYTES + 1}")
    )
