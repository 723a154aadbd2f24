"""Read and write a shard of token ids in the Zstandard seekable format.

    data frames | document index | seek table

Data frames are compressed independently and hold the concatenated little-endian ids of all documents. The index and seek
table are skippable frames, so ``zstd -d`` outputs only the ids. The seek table stores the compressed size, uncompressed size
and checksum of each frame, including the index. The index stores the bytes per token id, then each document's id and length.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from bookchit.llm.batches import lengths_to_offsets

# Magic numbers, flags and binary layouts of the seekable format.
_INDEX_FRAME = 0x184D2A50
_SEEK_TABLE_FRAME = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_FRAME = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])


class CorruptShardError(ValueError):
    """Raised when a file is truncated, corrupted, or not a token shard."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


class ShardWriter:
    """Appends documents to a stream in frames of ``frame_tokens`` ids, regardless of document boundaries."""

    def __init__(self, stream: BinaryIO, id_bytes: int, frame_tokens: int):
        self._stream = stream
        self._id_bytes = id_bytes
        self._frame_bytes = frame_tokens * id_bytes
        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self._frames = []
        self._index = bytearray([id_bytes])
        self._pending = b""

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append a batch of documents, given their concatenated ``token_ids``."""
        if (
            len(token_ids)
            and not 0 <= token_ids.min() <= token_ids.max() < 256**self._id_bytes
        ):
            raise ValueError(f"token ids must fit {self._id_bytes} unsigned bytes")
        index_columns = [
            doc_ids.fill_null(0).to_numpy(),
            doc_ids.is_valid().to_numpy(zero_copy_only=False),
            lengths,
        ]
        self._index += np.rec.fromarrays(index_columns, dtype=_DOCUMENT).tobytes()
        data = self._pending + token_ids.astype(f"<u{self._id_bytes}").tobytes()
        aligned_size = len(data) - len(data) % self._frame_bytes
        for start in range(0, aligned_size, self._frame_bytes):
            self._write_data(data[start : start + self._frame_bytes])
        self._pending = data[aligned_size:]

    def finish(self) -> None:
        """Write the last data frame, the index and the seek table."""
        if self._pending:
            self._write_data(self._pending)
        self._write_frame(
            _pack_skippable_frame(_INDEX_FRAME, self._compress(self._index)), plain=b""
        )
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._stream.write(
            _pack_skippable_frame(
                _SEEK_TABLE_FRAME, np.array(self._frames, _FRAME).tobytes() + footer
            )
        )

    def _write_data(self, plain: bytes) -> None:
        self._write_frame(self._compress(plain), plain)

    def _write_frame(self, compressed: bytes, plain: bytes) -> None:
        self._stream.write(compressed)
        self._frames.append((len(compressed), len(plain), _checksum(plain)))


class ShardReader:
    """Reads documents by their ordinal in the file, fetching and validating only the frames that contain them."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_frame = (-1, b"")
        self._frames = self._seek_table()
        self._stored_at, self._plain_at = lengths_to_offsets(
            self._frames["stored"]
        ), lengths_to_offsets(self._frames["plain"])
        index = self._decompressed(
            self._stored(len(self._frames) - 1)[_SKIPPABLE_HEADER.size :]
        )
        documents = np.frombuffer(index, _DOCUMENT, offset=1)
        self._id_bytes = index[0]
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.offsets = lengths_to_offsets(documents["n_tokens"])

    def document(self, ordinal: int) -> np.ndarray:
        """Return the token ids of the document at ``ordinal``."""
        start, end = (self.offsets[ordinal : ordinal + 2] * self._id_bytes).tolist()
        return np.frombuffer(b"".join(self._pieces(start, end)), f"<u{self._id_bytes}")

    def _pieces(self, start: int, end: int) -> Iterator[bytes]:
        while start < end:
            frame = int(self._plain_at.searchsorted(start, "right")) - 1
            frame_start = int(self._plain_at[frame])
            yield self._plain(frame)[start - frame_start : end - frame_start]
            start = int(self._plain_at[frame + 1])

    def _seek_table(self) -> np.ndarray:
        table_end = self._file.size() - _FOOTER.size
        if table_end >= 0:
            n_frames, flags, magic = _FOOTER.unpack(
                self._file.read_at(_FOOTER.size, table_end)
            )
            table_size = n_frames * _FRAME.itemsize
            if (flags, magic) == (
                _HAS_CHECKSUMS,
                _SEEKABLE_MAGIC,
            ) and 0 < table_size <= table_end:
                frames = np.frombuffer(
                    self._file.read_at(table_size, table_end - table_size), _FRAME
                )
                if (
                    frames["stored"].sum() + _SKIPPABLE_HEADER.size + table_size
                    == table_end
                ):
                    return frames
        raise CorruptShardError("the file does not end in its seek table")

    def _stored(self, frame: int) -> bytes:
        return self._file.read_at(
            int(self._frames["stored"][frame]), int(self._stored_at[frame])
        )

    def _plain(self, frame: int) -> bytes:
        if self._last_frame[0] != frame:
            decompressed = self._decompressed(self._stored(frame))
            if (len(decompressed), _checksum(decompressed)) != self._frames[
                frame
            ].item()[1:]:
                raise CorruptShardError(f"frame {frame} does not match its checksum")
            self._last_frame = frame, decompressed
        return self._last_frame[1]

    def _decompressed(self, compressed: bytes) -> bytes:
        try:
            return self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptShardError(str(error)) from error
