"""Tokenizer loading, and a chunk cache that lets any encoder process each distinct word only once.

Text is split into chunks before every space that is followed by a visible character. Common pre-tokenizers never cross
these boundaries, so a text's token ids are the concatenated ids of its chunks, most of which are already cached. Many
tokenizers also support fine-grained splits (``fine``): before a newline that is followed by a visible character, and
between a letter and a comma or full stop.
"""

import os
import re
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from bookchit.llm.batches import to_list_array, lengths_to_offsets
from bookchit.llm.words import hashes_of, from_utf8_buffer, to_utf8_buffer

MAX_TOKENIZER_BYTES = 64 << 20
_REMEMBERED_BYTES = 48 << 20
_CHUNKS_PER_CALL = 20_000
_CHUNKS_PER_TEXT = 128
# Bytes that cannot start UTF-8 whitespace or an added token. A space before an added token acts as trailing whitespace.
_VISIBLE_BYTE_MASK = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3<[" for byte in range(256)
)
_ADDED_TOKEN = re.compile(r"[<\[]\S*")
_PROBE_TEXT = "It's  one of the 12 345 tests ,\n or\t so . . é, a.\n\nNew line.\nfile.txt,...\n \nEnd "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer_json(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition to the executors. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def _safe_split_mask(data: bytes, offsets: np.ndarray, fine: bool) -> np.ndarray:
    """Return whether each byte offset in ``data``, including the end, is a safe split point for any preceding text."""
    raw = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = (raw == ord(" ")) | (raw == ord("\n")) & fine
    is_boundary[:-2] &= np.frombuffer(data.translate(_VISIBLE_BYTE_MASK), bool)[1:]
    is_boundary[offsets - 1] = False
    return is_boundary


def _split_into_chunks(texts: pa.Array, fine: bool) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_utf8_buffer(texts)
    is_boundary = _safe_split_mask(data, offsets, fine)
    if fine:
        raw = np.frombuffer(data, np.uint8)
        is_boundary[1:-1] |= (
            (raw[:-1] >= ord("a"))
            & (raw[:-1] <= ord("z"))
            & ((raw == ord(",")) | (raw == ord(".")))[1:]
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffer(data, boundaries), np.searchsorted(boundaries, offsets)


def _supports_chunking(tokenizer: Tokenizer, fine: bool) -> bool:
    """Check whether the pre-tokenizer splits a sample text into the same words with and without chunking."""
    if tokenizer.pre_tokenizer is None:
        return False
    normalise = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    texts = (
        _PROBE_TEXT,
        *_split_into_chunks(pa.array([_PROBE_TEXT]), fine)[0].to_pylist(),
    )
    expected, *chunks = (
        [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalise(text))]
        for text in texts
    )
    return expected == [word for chunk in chunks for word in chunk]


class ChunkedEncoder:
    """Encodes texts by passing only uncached chunks to ``encode``. The cache is cleared when it exceeds its size limit.

    ``encode`` takes a list of texts and returns their concatenated token ids and each token's end offset, measured in
    characters across the concatenated texts.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ):
        self._encode = encode
        self._fine = _supports_chunking(tokenizer, fine=True)
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        chunks, text_offsets = _split_into_chunks(texts, self._fine)
        dict_encoded = chunks.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._known_ids.take(cache_indices).take(dict_encoded.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[text_offsets])

    def _forget(self) -> None:
        """Reset the cache to the empty chunk, a sentinel with the maximum hash that keeps binary searches in bounds."""
        self._known, self._known_ids = pa.array([""], pa.large_string()), pa.array(
            [[]], pa.list_(pa.int32())
        )
        self._hashes, self._places = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, encoding and inserting cache misses. ``chunks`` must be distinct."""
        hashes = hashes_of(chunks)
        hash_order = np.argsort(hashes)
        cache_indices = np.empty(len(chunks), np.int32)
        slots = np.searchsorted(self._hashes, hashes[hash_order])
        cache_indices[hash_order] = self._places[slots]
        is_miss = pc.not_equal(self._known.take(cache_indices), chunks).to_numpy(
            zero_copy_only=False
        )[hash_order]
        misses = hash_order[is_miss]
        slots = slots[is_miss]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        batches = [
            chunks.take(misses[i : i + _CHUNKS_PER_CALL])
            for i in range(0, len(misses), _CHUNKS_PER_CALL)
        ]
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode_chunks, batches)]
        )
        self._known = pa.concat_arrays([self._known, *batches])
        self._hashes = np.insert(self._hashes, slots, hashes[misses])
        self._places = np.insert(self._places, slots, cache_indices[misses])
        return cache_indices

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks, concatenating them at safe split points to reduce the tokenizer's per-text overhead."""
        data, offsets = to_utf8_buffer(chunks)
        is_text_start = ~_safe_split_mask(data, offsets, self._fine)[offsets]
        is_text_start[::_CHUNKS_PER_TEXT] = True
        ids, end_offsets = self._encode(
            from_utf8_buffer(data, offsets[is_text_start]).to_pylist()
        )
        return to_list_array(
            ids,
            np.searchsorted(
                end_offsets,
                lengths_to_offsets(pc.utf8_length(chunks).to_numpy()),
                "right",
            ),
        )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Raises ``ValueError`` if its tokens can span spaces."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_chunking(tokenizer, fine=False):
        raise ValueError("only tokenizers that split text at spaces are supported")
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.rstrip or not _ADDED_TOKEN.fullmatch(token.content)
        for token in added_tokens
    ):
        raise ValueError(
            "added tokens must begin with a bracket, and neither hold nor swallow a following space"
        )
    return tokenizer


@lru_cache(maxsize=2)
def library_encoder(definition: str) -> ChunkedEncoder:
    """Return a chunked encoder backed by the ``tokenizers`` library, cached per worker."""
    tokenizer = load_tokenizer(definition)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, end_offsets, text_offset = [], [], 0
        for text in texts:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            end_offsets += [text_offset + end for _, end in encoding.offsets]
            text_offset += len(text)
        return np.array(ids, np.int32), np.array(end_offsets, np.int64)

    return ChunkedEncoder(tokenizer, encode)
