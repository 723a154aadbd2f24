"""Write a DataFrame of web pages as ARC files, for tools that read only the legacy format."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract, spark_partition_id

from bookchit.filesystem import qualify_path
from bookchit.llm import files
from bookchit.llm.arc import FILEDESC_SCHEME, build_gzip_arc_record
from bookchit.llm.batches import map_arrow_partitions, iter_rows
from bookchit.llm.warc import MAX_LINE_BYTES
from bookchit.workspace import materialize

_PAGE_ID_HEADER = "X-Page-Id"
_UNKNOWN_HOST = "http://unknown.invalid/"


def write_pages_as_arc(
    pages: DataFrame,
    folder: str,
    version: int = 2,
    fetched_at: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Write each row (``page_id``, ``url``, ``html``) as an HTTP response, and return the ``path`` of each file.

    Each partition becomes one compressed file. The payload is the full ``html`` in UTF-8 (empty for null), and the page
    ID is stored in a header. URLs that are null, non-HTTP or too long for a header line use the placeholder host
    ``unknown.invalid``. Duplicate rows are preserved, other columns are ignored, and empty input produces no files.
    """
    if version not in (1, 2):
        raise ValueError("ARC has the versions 1 and 2")
    write_partition = partial(
        _write_arc_files,
        qualify_path(pages.sparkSession, folder),
        version,
        f"{fetched_at:%Y%m%d%H%M%S}",
    )
    pages_with_partition_id = pages.select(
        "page_id", "url", "html", spark_partition_id().alias("file")
    )
    return materialize(
        map_arrow_partitions(pages_with_partition_id, write_partition, "path string"),
        "arc-files",
    )


def extract_page_id() -> Column:
    """Extract the ``page_id`` of an archived page from the ``http_head`` column."""
    return regexp_extract("http_head", rf"{_PAGE_ID_HEADER}: (-?\d+)", 1).try_cast(
        "bigint"
    )


def _write_arc_files(
    folder: str, version: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for partition_id, pages in groupby(iter_rows(batches), itemgetter("file")):
        filename = f"pages-{partition_id:06}.arc"
        with files.created(f"{folder}/{filename}.gz") as stream:
            description = b"%d 0 bookchit\n" % version
            stream.write(
                build_gzip_arc_record(
                    version,
                    f"{FILEDESC_SCHEME}//{filename}",
                    date,
                    "text/plain",
                    description,
                )
            )
            for page in pages:
                stream.write(
                    build_gzip_arc_record(
                        version,
                        _normalize_url(page["url"]),
                        date,
                        "text/html",
                        _build_http_response(page),
                    )
                )
        yield {"path": [f"{folder}/{filename}.gz"]}


def _normalize_url(raw_url: str | None) -> str:
    url = quote(raw_url or "", safe=":/?#[]@!$&'()*+,;=%")
    if len(url) > MAX_LINE_BYTES // 2:
        return _UNKNOWN_HOST
    return url if url.startswith("http") else _UNKNOWN_HOST + url


def _build_http_response(page: dict) -> bytes:
    id_header = (
        "" if page["page_id"] is None else f"{_PAGE_ID_HEADER}: {page['page_id']}\r\n"
    )
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{id_header}\r\n{page['html'] or ''}".encode()
