"""Tokenise batches of texts without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bookchit.llm.batches import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
SPACE_AND_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ASCII_LOWER = bytes(range(256)).lower()


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text ``i`` spans ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def places_in(self, known_words: pa.Array) -> np.ndarray:
        """Return the index of each vocabulary word in ``known_words``, or -1 if it is missing."""
        return pc.index_in(self.vocabulary, known_words).fill_null(-1).to_numpy()

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word occurrence."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def from_utf8_buffer(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets. Inverse of :func:`to_utf8_buffer`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, keep_case: bool = False
) -> Words:
    """Split texts into words on the ASCII ``separators``, lowercasing A-Z unless ``keep_case`` is set."""
    data, offsets = to_utf8_buffer(texts)
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    word_ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    word_bytes = data.translate(None if keep_case else _ASCII_LOWER, separators)
    words = from_utf8_buffer(
        word_bytes, lengths_to_offsets(word_ends - word_starts + 1)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_starts, offsets),
    )


def hashes_of(texts: pa.Array) -> np.ndarray:
    """Return a uint64 hash of each text. This allocates a Python object per text, so pass only distinct words."""
    byte_strings = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(texts)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 output function to uint64 values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
