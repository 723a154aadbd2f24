"""Byte-pair encoding (BPE) by forced-boundary splitting, and the corresponding decoding.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can be split between them
without changing its encoding. The resulting fragments are independent, and nearly all are short. Short fragments are
merged with vectorised array operations; long ones are merged individually using a linked list and a priority queue.
The fragments' ids are then concatenated. Neither encoding nor decoding needs a shuffle.

The ``tokenizers`` library is used only for the normalisation and pre-tokenization declared in the tokenizer file.
"""

import json
import re
from functools import cached_property, lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import PreTokenizedString

from bookchit.llm.batches import (
    apply_arrow_udf,
    to_list_array,
    lengths_to_offsets,
    iter_slices,
    to_struct_array,
)
from bookchit.llm.columns import with_struct_fields
from bookchit.llm.tokenizing import (
    ChunkedEncoder,
    load_tokenizer,
    broadcast_tokenizer_json,
)

_IDS_PER_BATCH = 100_000
# Vectorised merging takes one pass over a fragment per merge, so it is only faster up to about this many bytes.
_SHORT_FRAGMENT_LENGTH = 64
# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, matching ``tokenizers`` with no special tokens added.

    Null and empty texts produce no ids. A special token that appears in the text is encoded as that token. The file
    must define a byte-level BPE, with or without an end-of-word suffix; anything else raises ``ValueError``. Tied
    merges are applied left to right. The output has one row per input row, including duplicates, so empty input gives
    empty output. An existing ``ids`` column is replaced; all other columns are preserved.
    """
    definition = broadcast_tokenizer_json(docs.sparkSession, tokenizer_path)
    fragment_encoder(definition.value)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return fragment_encoder(definition.value)(texts)

    return docs.withColumn(
        "ids",
        apply_arrow_udf(docs.sparkSession, encode_batch, col("text"), "array<int>"),
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``, matching ``tokenizers`` with special tokens kept.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8 becomes U+FFFD.
    If the file declares no decoder, tokens are joined with spaces. Rows and columns are preserved as in :func:`encode`.
    """
    definition = broadcast_tokenizer_json(encoded_df.sparkSession, tokenizer_path)
    _get_decoder(definition.value)
    text = apply_arrow_udf(
        encoded_df.sparkSession,
        lambda ids: _get_decoder(definition.value)(ids),
        col("ids"),
        "string",
    )
    return encoded_df.withColumn("decoded", text)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode`, using one Python worker instead of two."""
    definition = broadcast_tokenizer_json(docs.sparkSession, tokenizer_path)
    fragment_encoder(definition.value)
    _get_decoder(definition.value)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = fragment_encoder(definition.value)(texts)
        return to_struct_array(ids=ids, decoded=_get_decoder(definition.value)(ids))

    schema = "struct<ids: array<int>, decoded: string>"
    return with_struct_fields(
        docs, apply_arrow_udf(docs.sparkSession, round_trip_batch, col("text"), schema)
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


class MergeTable:
    """The merge rules of a byte-level BPE model. ``joinable`` flags the byte pairs that occur inside a token."""

    def __init__(self, model: dict):
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get("type") != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError(
                f"only BPE without {', '.join(unsupported_options)} is supported"
            )
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        alphabet = [
            chr(code_point)
            for code_point in sorted(_UNICODE_TO_BYTE, key=_UNICODE_TO_BYTE.get)
        ]
        self._byte_ids = np.array(
            [
                [vocabulary.get(char + suffix, -1) for char in alphabet]
                for suffix in ("", word_suffix)
            ]
        )
        if self._byte_ids.min() < 0:
            raise ValueError("the vocabulary must have a token for every byte")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        if any(
            rank_by_token.get(part, -1) >= rank
            for rank, merge in enumerate(merges)
            for part in merge
        ):
            raise ValueError("every merge must come after those that make its parts")
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        # Every adjacent byte pair in a token spans the boundary of one of the merges that built it.
        self.joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            self.joinable[tuple(_token_to_bytes(left[-1] + right[0]))] = True

    def encode_words(
        self, data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words at ``offsets`` in ``data``. Return the ids and each word's offset into them."""
        raw = np.frombuffer(data, np.uint8)
        symbols = self._byte_ids[0][raw]
        word_ends = offsets[1:] - 1
        symbols[word_ends] = self._byte_ids[1][raw[word_ends]]
        is_fragment_end = np.ones(len(raw), bool)
        is_fragment_end[:-1] = ~self.joinable[raw[:-1], raw[1:]]
        is_fragment_end[word_ends] = True
        token_ids = self._merge_fragments(symbols, is_fragment_end)
        token_starts = np.flatnonzero(token_ids >= 0)
        return token_ids[token_starts], np.searchsorted(token_starts, offsets)

    def _merge_fragments(
        self, symbols: np.ndarray, is_fragment_end: np.ndarray
    ) -> np.ndarray:
        """Return the token id starting at each byte, or -1. Each pass applies every active fragment's best merge."""
        no_merge = len(self._merged)
        token_ids = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        ends = np.flatnonzero(is_fragment_end) + 1
        lengths = np.diff(ends, prepend=0)
        for fragment in np.flatnonzero(lengths > _SHORT_FRAGMENT_LENGTH):
            span = slice(ends[fragment] - lengths[fragment], ends[fragment])
            token_ids[span] = self._merge_long_fragment(symbols[span])
        is_short = np.repeat(lengths <= _SHORT_FRAGMENT_LENGTH, lengths)
        symbols = symbols[is_short]
        is_fragment_end = is_fragment_end[is_short]
        positions = positions[is_short]
        while len(symbols):
            ranks = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            ranks[is_fragment_end | (ranks < 0)] = no_merge
            ends = np.flatnonzero(is_fragment_end) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks != no_merge
            token_ids[positions[~is_active]] = symbols[~is_active]
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_starts] = self._merged[ranks[pair_starts]]
            is_fragment_end[pair_starts] = is_fragment_end[pair_starts + 1]
            is_active[pair_starts + 1] = False
            symbols = symbols[is_active]
            is_fragment_end = is_fragment_end[is_active]
            positions = positions[is_active]
        return token_ids

    def _merge_long_fragment(self, symbols: np.ndarray) -> list[int]:
        """Merge a single fragment in roughly linear time, returning the token id starting at each byte, or -1.

        Pairs are queued by merge rank. A merge only creates pairs with later ranks, so each rank is processed once.
        """
        tokens = [*symbols.tolist(), -1]
        get_rank = self._rank_of.get
        positions_by_rank = {}
        rank_heap = []
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def enqueue_pair(pos: int, rank: int | None) -> None:
            if rank in positions_by_rank:
                positions_by_rank[rank].append(pos)
            elif rank is not None:
                positions_by_rank[rank] = [pos]
                heappush(rank_heap, rank)

        for pos in range(len(symbols) - 1):
            enqueue_pair(pos, get_rank(tokens[pos] << 32 | tokens[pos + 1]))
        while rank_heap:
            rank = heappop(rank_heap)
            (left, right), merged = divmod(int(self._pairs[rank]), 1 << 32), int(
                self._merged[rank]
            )
            for pos in sorted(positions_by_rank.pop(rank)):
                if tokens[pos] == left and tokens[right_pos := next_pos[pos]] == right:
                    before, after = prev_pos[pos], next_pos[right_pos]
                    tokens[pos], tokens[right_pos], next_pos[pos], prev_pos[after] = (
                        merged,
                        -1,
                        after,
                        pos,
                    )
                    enqueue_pair(before, get_rank(tokens[before] << 32 | merged))
                    enqueue_pair(pos, get_rank(merged << 32 | tokens[after]))
        return tokens[:-1]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting from the left, in runs of overlapping pairs such as ``aaaa``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) % 2 == 0]


class FragmentEncoder:
    """Encodes text chunks: extracts added tokens, normalises, pre-tokenizes, splits at forced boundaries and merges."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise ValueError("only added tokens that match literally are supported")
        self._table = MergeTable(config["model"])
        self._added_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        self.tokenizer = load_tokenizer(definition)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of all texts and, for each id, the character offset where its word ends."""
        words = []
        word_ends = []
        added_ids = {}
        char_offset = 0
        for part in (
            part for text in texts for part in self._around_added(text) if part
        ):
            if part in self._added_ids:
                added_ids[len(words)] = self._added_ids[part]
            for word, (_, end), _ in self._words(part):
                words.append(word)
                word_ends.append(char_offset + end)
            char_offset += len(part)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids, offsets = self._table.encode_words(
            _token_to_bytes("".join(words)), lengths_to_offsets(lengths)
        )
        ids[offsets[list(added_ids)]] = list(added_ids.values())
        return ids, np.repeat(np.array(word_ends, np.int64), np.diff(offsets))

    def _words(self, part: str) -> list[tuple]:
        if part in self._added_ids:
            # Use a one-byte placeholder word, since it encodes to exactly one id.
            return [("!", (0, len(part)), None)]
        pretokenized = PreTokenizedString(part)
        if self.tokenizer.normalizer is not None:
            pretokenized.normalize(self.tokenizer.normalizer.normalize)
        self.tokenizer.pre_tokenizer.pre_tokenize(pretokenized)
        return pretokenized.get_splits()


class Decoder:
    """Decodes arrays of token ids into strings."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._to_bytes = config["decoder"] is not None
        if self._to_bytes and config["decoder"]["type"] != "ByteLevel":
            raise ValueError("only the byte-level decoder is supported")
        tokens_by_id = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        tokens_by_id |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._ids = pa.array(list(tokens_by_id), pa.int32())
        self._pieces = pa.array(map(self._piece, tokens_by_id.values()), pa.binary())

    def _piece(self, token: str) -> bytes:
        is_byte_level = self._to_bytes and all(
            ord(char) in _UNICODE_TO_BYTE for char in token
        )
        return _token_to_bytes(token) if is_byte_level else token.encode()

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(self._texts(ids[batch]))
                for batch in iter_slices(ids, _IDS_PER_BATCH)
            ]
        )

    def _texts(self, ids: pa.ListArray) -> list[str]:
        indices = pc.index_in(pc.list_flatten(ids), self._ids)
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        offsets -= np.searchsorted(
            pc.indices_nonzero(indices.is_null()).to_numpy(), offsets
        )
        joined = pc.binary_join(
            to_list_array(self._pieces.take(indices.drop_null()), offsets),
            b"" if self._to_bytes else b" ",
        )
        return [data.decode(errors="replace") for data in joined.to_pylist()]


@lru_cache(maxsize=2)
def fragment_encoder(definition: str) -> ChunkedEncoder:
    """Return a full-text encoder for a tokenizer's JSON definition, cached per worker."""
    encoder = FragmentEncoder(definition)
    return ChunkedEncoder(encoder.tokenizer, encoder)


@lru_cache(maxsize=2)
def _get_decoder(definition: str) -> Decoder:
    return Decoder(definition)
