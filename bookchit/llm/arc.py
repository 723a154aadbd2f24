"""Read and write versions 1 and 2 of the ARC format, the predecessor of WARC.

A record consists of a header line ending in the content length, the content bytes, and a line break. The first record
of a file is the ``filedesc`` record. It declares the version, which determines the fields of all later header lines.
"""

import gzip
import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from bookchit.llm.gzip_members import CorruptGzipError, open_decompressed
from bookchit.llm.warc import MAX_LINE_BYTES, read_up_to

# Header patterns by version. Old crawlers left spaces in URLs, so the fields are matched from the right.
_HEADER_PREFIX = (
    rb"(?P<url>\S.*) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<content_type>\S*)"
)
_HEADER_SUFFIX = rb" (?P<length>\d{1,15})\r?\n"
_HEADER_PATTERNS = {
    b"2": re.compile(
        _HEADER_PREFIX
        + rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) \S+"
        + _HEADER_SUFFIX
    ),
    b"1": re.compile(_HEADER_PREFIX + _HEADER_SUFFIX),
}
FILEDESC_SCHEME = "filedesc:"


class ArcRecord(NamedTuple):
    """A parsed record or, if ``url`` is ``None``, a span of ``skipped_bytes`` and its ``problem``. Dates are ISO 8601."""

    url: str | None = None
    ip: str | None = None
    date: str | None = None
    content_type: str | None = None
    content: bytes = b""
    problem: str | None = None
    skipped_bytes: int = 0


def read_arc(file: BinaryIO) -> Iterator[ArcRecord]:
    """Stream records one at a time from a plain or compressed archive, or from several concatenated archives.

    Lines that are not valid headers are skipped up to the next header and reported as one ``bad header``. Content
    shorter than declared is kept and marked ``truncated``. Corrupt gzip members are skipped up to the next valid one
    and reported as one ``bad compression``, measured in compressed bytes.
    """
    stream = open_decompressed(file, _opens_record)
    patterns = list(_HEADER_PATTERNS.values())
    skipped_bytes = 0
    while True:
        try:
            line, record = stream.readline(MAX_LINE_BYTES), None
            is_filedesc = line.startswith(FILEDESC_SCHEME.encode())
            if fields := _parse_header(
                line, _HEADER_PATTERNS.values() if is_filedesc else patterns
            ):
                *metadata, length = fields
                content = read_up_to(stream, length)
                if (
                    is_filedesc
                    and (version := content.partition(b" ")[0]) in _HEADER_PATTERNS
                ):
                    patterns = [_HEADER_PATTERNS[version]]
                record = ArcRecord(
                    *metadata, content, "truncated" if len(content) < length else None
                )
            elif line:
                skipped_bytes += len(line) if skipped_bytes or line.strip() else 0
                continue
        except CorruptGzipError as error:
            record = ArcRecord(problem="bad compression", skipped_bytes=error.n_bytes)
            # The skipped data may include the filedesc record of another archive with a different version.
            patterns = list(_HEADER_PATTERNS.values())
        if skipped_bytes:
            yield ArcRecord(problem="bad header", skipped_bytes=skipped_bytes)
        if record is None:
            return
        skipped_bytes = 0
        yield record


def build_gzip_arc_record(
    version: int, url: str, date: str, content_type: str, content: bytes
) -> bytes:
    """Encode a record as a standalone gzip member. ``date`` must have 14 digits and ``url`` must have no whitespace."""
    v2_fields = " 200 - - - -" if version == 2 else ""
    header = f"{url} 0.0.0.0 {date} {content_type}{v2_fields} {len(content)}\n"
    return gzip.compress(header.encode() + content + b"\n", compresslevel=1, mtime=0)


def _opens_record(data: bytes) -> bool:
    return (
        _parse_header(
            data[: data.find(b"\n", 0, MAX_LINE_BYTES) + 1], _HEADER_PATTERNS.values()
        )
        is not None
    )


def _parse_header(line: bytes, patterns) -> tuple[str, str, str, str, int] | None:
    for pattern in patterns:
        if (match := pattern.fullmatch(line)) and (
            date := _to_iso_date(match["date"].decode())
        ):
            url, ip, content_type = (
                _percent_encode(match[name]) for name in ("url", "ip", "content_type")
            )
            return url, ip, date, content_type, int(match["length"])
    return None


def _percent_encode(field: bytes) -> str:
    return re.sub(rb"[^!-~]", lambda match: b"%%%02X" % match[0][0], field).decode()


def _to_iso_date(digits: str) -> str | None:
    try:
        timestamp = datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, len(digits), 2))
        )
    except ValueError:
        return None
    return f"{timestamp.isoformat()}Z"
