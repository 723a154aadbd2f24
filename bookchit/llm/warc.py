"""Read and write WARC (ISO 28500) records and compute their digests."""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 20
_HEADER_TERMINATOR = re.compile(rb"\r?\n\r?\n")


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: ``sha1:`` followed by uppercase base32."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header section (including the terminating blank line) and payload."""
    header_end = (
        match.end() if (match := _HEADER_TERMINATOR.search(message)) else len(message)
    )
    return message[:header_end], message[header_end:]


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes, or until EOF. Reading in chunks stops a corrupt length from causing a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def build_gzip_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, adding its length and block digest. Empty headers are omitted."""
    headers = {
        **headers,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": str(len(block)),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value
    )
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block),
        compresslevel=4,
        mtime=0,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (keyed by lowercase name) and block. Raises ``ValueError`` on a corrupt record."""
    while line := stream.readline(MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers, name = {}, ""
        while (
            line := stream.readline(2 * MAX_LINE_BYTES).decode(errors="replace")
        ).strip():
            if line[0] in " \t" and name:
                headers[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                headers[name := name.lower()] = value.strip()
        length = int(headers.get("content-length", ""))
        expected_digest = headers.get("warc-block-digest", "")
        block = read_up_to(stream, length)
        if (
            len(block) < length
            or re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest)
            and expected_digest != sha1_digest(block)
        ):
            raise ValueError(
                f"record {headers.get('warc-record-id')} does not match its length or digest"
            )
        yield headers, block
