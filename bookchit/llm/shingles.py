"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from bookchit.llm.batches import to_list_array, lengths_to_offsets
from bookchit.llm.words import hashes_of, splitmix64_mix, split_words


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct ``width``-word shingle hashes. Shorter texts yield one; texts without words yield none."""
    words = split_words(texts)
    # Zero-pad each text so that a short one still fills a complete shingle.
    padded_offsets = words.bounds + width * np.arange(len(words.bounds))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + width * words.owners()] = hashes_of(
        words.vocabulary
    )[words.codes]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        hashes = splitmix64_mix(hashes ^ padded[shift : shift + len(hashes)])
    sets = []
    for offset, (word_start, word_end) in zip(
        padded_offsets[:-1].tolist(), pairwise(words.bounds.tolist()), strict=True
    ):
        n_shingles = (
            max(word_end - word_start - width + 1, 1) if word_end > word_start else 0
        )
        sets.append(_sorted_unique(hashes[offset : offset + n_shingles]))
    return to_list_array(
        np.concatenate(sets).view(np.int64),
        lengths_to_offsets([len(shingles) for shingles in sets]),
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
