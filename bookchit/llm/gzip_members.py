"""Read multi-member gzip files, skipping corrupt members without losing the rest.

Each member is buffered until its checksum is verified. After a corrupt member, the reader scans for the next one that
decompresses successfully. Only members too large to buffer are streamed before verification.
"""

import io
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

HELD_BYTES = 16 << 20
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BUFFER_BYTES, _STEP_BYTES = 1 << 20, 1 << 13


class CorruptGzipError(Exception):
    """Raised after skipping ``n_bytes`` of corrupt input. The stream remains readable."""

    def __init__(self, n_bytes: int):
        super().__init__(f"{n_bytes} bytes of damaged gzip members were skipped")
        self.n_bytes = n_bytes


def open_decompressed(
    file: BinaryIO, is_record_start: Callable[[bytes], bool]
) -> BinaryIO:
    """Open a seekable gzip or uncompressed file. Reads raise :class:`CorruptGzipError` once per corrupt range.

    A record's payload may itself be gzipped, so reading resumes only at a member whose content satisfies
    ``is_record_start``, or that is followed by another member or EOF.
    """
    file = io.BufferedReader(file, _BUFFER_BYTES)
    head = file.peek(_BUFFER_BYTES)
    stream = _GzipMemberStream(file, is_record_start)
    if (
        head.startswith(_GZIP_MAGIC)
        or not is_record_start(head)
        and stream.next_sound(0) < stream.size
    ):
        return io.BufferedReader(stream, _BUFFER_BYTES)
    file.seek(0)
    return file


class _GzipMember:
    """Incremental decompressor for the member at offset ``start``. ``end`` is the offset consumed so far."""

    def __init__(self, file: BinaryIO, start: int):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)
        self.end = start
        self.is_cut = False

    @property
    def is_whole(self) -> bool:
        return self._inflater.eof

    def portion(self) -> bytes:
        """Decompress the next chunk, up to roughly ``HELD_BYTES``. Raise ``zlib.error`` if the member is corrupt."""
        parts, size = [], 0
        self._file.seek(self.end)
        while size < HELD_BYTES and not (self.is_whole or self.is_cut):
            data = self._file.read(_STEP_BYTES)
            parts.append(self._inflater.decompress(data))
            size, self.is_cut = size + len(parts[-1]), not data
            self.end += len(data) - len(self._inflater.unused_data)
        return b"".join(parts)


class _GzipMemberStream(io.RawIOBase):
    def __init__(self, file: BinaryIO, is_record_start: Callable[[bytes], bool]):
        self._file = file
        self._opens_record = is_record_start
        self.size = file.seek(0, io.SEEK_END)
        self._pieces = self._content_and_gaps()
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._unread and (chunk := next(self._pieces, None)) is not None:
            if isinstance(chunk, CorruptGzipError):
                raise chunk
            self._unread = memoryview(chunk)
        count = min(len(buffer), len(self._unread))
        buffer[:count], self._unread = self._unread[:count], self._unread[count:]
        return count

    def next_sound(self, start: int) -> int:
        """Return the first member offset at or after ``start`` where reading can resume, or the file size if none."""
        while start < self.size:
            if (
                magic_offset := self._bytes_at(
                    start, _STEP_BYTES + len(_GZIP_MAGIC) - 1
                ).find(_GZIP_MAGIC)
            ) < 0:
                start += _STEP_BYTES
            elif self._can_resume_at(start + magic_offset):
                return start + magic_offset
            else:
                start += magic_offset + 1
        return self.size

    def _content_and_gaps(self) -> Iterator[bytes | CorruptGzipError]:
        start = 0
        while start < self.size:
            member = _GzipMember(self._file, start)
            chunk = b""
            try:
                while not (member.is_whole or member.is_cut):
                    yield chunk
                    chunk = member.portion()
            except zlib.error:
                chunk = b""
            resume_at = member.end if member.is_whole else self.next_sound(start + 1)
            # If the file is only truncated, the data decompressed so far is still valid.
            if member.is_whole or resume_at == self.size:
                yield chunk
            if not member.is_whole and not self._is_padding(start, resume_at):
                yield CorruptGzipError(resume_at - start)
            start = resume_at

    def _can_resume_at(self, start: int) -> bool:
        member = _GzipMember(self._file, start)
        try:
            if self._opens_record(member.portion()):
                return True
        except zlib.error:
            return False
        return member.is_whole and self._bytes_at(member.end, len(_GZIP_MAGIC)) in (
            _GZIP_MAGIC,
            b"",
        )

    def _is_padding(self, start: int, end: int) -> bool:
        """Check for trailing zero padding, which tape storage adds to fill a file's last block."""
        return (
            end == self.size
            and end - start <= _STEP_BYTES
            and not any(self._bytes_at(start, end - start))
        )

    def _bytes_at(self, start: int, count: int) -> bytes:
        self._file.seek(start)
        return self._file.read(count)
