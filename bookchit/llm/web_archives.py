"""Convert legacy ARC crawls to WARC and read WARC files into a DataFrame.

Conversion makes two passes over the archives, with one file per task. The first pass extracts record metadata and
digests, which Spark uses to deduplicate payloads. The second pass writes the WARC files. Payloads are never shuffled.
"""

import gzip
import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    octet_length,
    replace,
    struct,
    url_decode,
    when,
)

from bookchit.filesystem import qualify_path
from bookchit.llm import files
from bookchit.llm.arc import FILEDESC_SCHEME, ArcRecord, read_arc
from bookchit.llm.batches import SLICE_SIZE, map_arrow_partitions, iter_rows
from bookchit.llm.warc import build_gzip_record, read_records, sha1_digest, split_http
from bookchit.operators.joins import lookup, filter_not_null
from bookchit.operators.rows import union_by_name
from bookchit.sources.folders import list_data_files
from bookchit.workspace import materialize, scratch_scope

_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_METADATA_SCHEMA = "record_id string, record_type string, url string, date string, payload_digest string"
_LISTING_SCHEMA = f"source string, ordinal bigint, {_RECORD_METADATA_SCHEMA}, payload_bytes bigint, problem string, skipped_bytes bigint"


def list_archive_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return a DataFrame with the ``path`` of each non-empty file under a directory or matching a glob pattern."""
    files_df = list_data_files(spark, pattern).filter("n_bytes > 0")
    return files_df.select(
        url_decode(replace("uri", lit("+"), lit("%2B"))).alias("path")
    )


@scratch_scope()
def convert_arc_to_warc(
    archives: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    precedence: Column | str = "date",
) -> DataFrame:
    """Write one compressed WARC file per ``path`` in ``archives`` to a new ``folder`` and return the record catalog.

    ARC file descriptions map to ``warcinfo`` records, HTTP messages to ``response`` and all others to ``resource``.
    Record IDs derive from the archive path and record ordinal, so reruns produce byte-identical output.

    Complete responses with payloads of at least ``min_revisit_bytes`` are deduplicated by payload. The first in
    ``precedence`` order is kept, and the duplicates become ``revisit`` records that retain their own HTTP headers.
    ``precedence`` may reference ``url``, ``date`` and ``http_head``. Nulls sort last, and ties are broken by source
    file and ordinal.

    The catalog is also saved as ``catalog.parquet`` once all files are written. It has one row per record or unreadable
    byte range, including ``problem``, ``skipped_bytes`` and the WARC file's ``path``. Empty and very large payloads are
    preserved in full. Null paths, duplicate paths and all other input columns, regardless of name, are ignored. Empty
    input produces an empty catalog.
    """
    spark = archives.sparkSession
    folder = qualify_path(spark, folder)
    records_df = map_arrow_partitions(
        _distribute_paths(archives),
        _list_records,
        f"{_LISTING_SCHEMA}, http_head string, payload_key string",
    )
    rank = col(precedence) if isinstance(precedence, str) else precedence
    records_df = materialize(
        records_df.withColumn("rank", rank).drop("http_head"), "arc-records"
    )
    is_dedup_candidate = (col("record_type") == "response") & isnull("problem")
    is_dedup_candidate &= col("payload_bytes") >= min_revisit_bytes
    records_df = records_df.withColumn(
        "payload_key", when(is_dedup_candidate, col("payload_key"))
    )
    first_record = F.min(
        struct(isnull("rank"), "rank", "source", "ordinal", "record_id", "url", "date")
    )
    originals_df = filter_not_null(records_df, "payload_key").groupBy("payload_key")
    originals_df = originals_df.agg(
        *(
            first_record[name].alias(f"first_{name}")
            for name in ("record_id", "url", "date")
        )
    )
    is_revisit = col("first_record_id") != col("record_id")
    write_plan_df = lookup(
        records_df.drop("rank"), originals_df, "payload_key"
    ).withColumns(
        {
            "record_type": when(is_revisit, "revisit").otherwise(col("record_type")),
            "refers_to": when(is_revisit, col("first_record_id")),
        }
    )
    write_plan_df = files.repartition_by_file(
        write_plan_df, "source"
    ).sortWithinPartitions("source", "ordinal")
    catalog_df = map_arrow_partitions(
        write_plan_df,
        partial(_write_archives, folder),
        f"{_LISTING_SCHEMA}, refers_to string, path string",
    )
    catalog_df.write.parquet(f"{folder}/catalog.parquet")
    return spark.read.parquet(f"{folder}/catalog.parquet")


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the plain or gzipped WARC file at each distinct ``path`` in ``archives``, returning one row per record.

    For HTTP messages, ``payload`` is the body following ``http_head``. Revisit records have no payload; ``refers_to``
    holds the ``record_id`` of the original. A length or block digest mismatch fails the job.
    """
    schema = f"path string, {_RECORD_METADATA_SCHEMA}, refers_to string, http_head string, payload binary"
    return map_arrow_partitions(_distribute_paths(archives), _read_archives, schema)


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Join revisit records to their original responses and replace ``payload`` with its size, ``payload_bytes``.

    Each revisit gets the response's payload size and an ``original`` struct with the response's ``columns``. Both are
    null if the response is missing from ``records_df``. ``original`` is null for all other record types.
    """
    metadata_df = records_df.withColumn(
        "payload_bytes", octet_length("payload").cast("bigint")
    ).drop("payload")
    metadata_df = materialize(metadata_df, "warc-records")
    original = struct(*dict.fromkeys(["payload_bytes", *columns])).alias("original")
    responses_df = metadata_df.filter("record_type = 'response'").select(
        col("record_id").alias("refers_to"), original
    )
    revisits_df = lookup(
        metadata_df.filter("record_type = 'revisit'"),
        responses_df.dropDuplicates(["refers_to"]),
        "refers_to",
    )
    revisits_df = revisits_df.withColumn("payload_bytes", col("original.payload_bytes"))
    return union_by_name(
        revisits_df, metadata_df.filter("record_type IS DISTINCT FROM 'revisit'")
    )


def _distribute_paths(archives: DataFrame) -> DataFrame:
    return files.repartition_by_file(
        filter_not_null(archives.select("path"), "path"), "path"
    ).distinct()


@contextmanager
def _decompressed(path: str) -> Iterator[BinaryIO]:
    with files.open_input_file(path) as file:
        stream = io.BufferedReader(file, 1 << 20)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


def _batch_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(
            len(value) for value in row.values() if isinstance(value, str | bytes)
        )
        if size >= SLICE_SIZE:
            yield batch
            batch, size = [], 0
    yield batch


def _parts(record: ArcRecord) -> tuple[str, bytes, bytes]:
    """Return the WARC record type, HTTP headers and payload for an ARC record."""
    if record.url.startswith(FILEDESC_SCHEME):
        return "warcinfo", b"", record.content
    if record.content.startswith(b"HTTP/"):
        return "response", *split_http(record.content)
    return "resource", b"", record.content


def _list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for archive in iter_rows(batches):
        with files.open_input_file(archive["path"]) as stream:
            yield from _batch_rows(
                _build_listing_row(archive["path"], *indexed_record)
                for indexed_record in enumerate(read_arc(stream))
            )


def _build_listing_row(source_path: str, ordinal: int, record: ArcRecord) -> dict:
    row = {
        "source": source_path,
        "ordinal": ordinal,
        "url": record.url,
        "date": record.date,
        "problem": record.problem,
    }
    if record.url is None:
        return row | {"skipped_bytes": record.skipped_bytes}
    record_type, http_head, payload = _parts(record)
    digest = sha1_digest(payload)
    return row | {
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_path}#{ordinal}')}>",
        "record_type": record_type,
        "http_head": http_head.decode("latin-1"),
        "payload_digest": digest,
        "payload_bytes": len(payload),
        # SHA-1 collisions exist on the web, so the deduplication key includes a second hash.
        "payload_key": digest + xxhash.xxh3_64_hexdigest(payload),
    }


def _write_archives(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[dict]]:
    for source_path, plan_rows in groupby(iter_rows(batches), itemgetter("source")):
        stem = re.sub(r"(\.arc)?(\.gz)?$", "", posixpath.basename(source_path))
        path = (
            f"{folder}/{stem}-{xxhash.xxh3_64_hexdigest(source_path.encode())}.warc.gz"
        )
        yield from _batch_rows(_write_archive(source_path, path, plan_rows))


def _write_archive(
    source_path: str, path: str, plan_rows: Iterator[dict]
) -> Iterator[dict]:
    with files.open_input_file(source_path) as input_stream, files.created(
        path
    ) as output_stream:
        for record, plan_row in zip(read_arc(input_stream), plan_rows, strict=True):
            if record.url is not None:
                output_stream.write(_convert_to_warc(record, plan_row))
            yield plan_row | {"path": path}


def _convert_to_warc(record: ArcRecord, plan_row: dict) -> bytes:
    _, http_head, _ = _parts(record)
    headers = {
        "WARC-Type": plan_row["record_type"],
        "WARC-Record-ID": plan_row["record_id"],
        "WARC-Date": record.date,
        "Content-Type": (
            _HTTP_RESPONSE_CONTENT_TYPE if http_head else record.content_type
        ),
        "WARC-Truncated": record.problem and "unspecified",
    }
    if plan_row["record_type"] != "warcinfo":
        headers["WARC-Target-URI"] = record.url
        headers["WARC-IP-Address"] = (
            None if record.ip in ("-", "0", "0.0.0.0") else record.ip
        )
        headers["WARC-Payload-Digest"] = plan_row["payload_digest"]
    if plan_row["record_type"] != "revisit":
        return build_gzip_record(headers, record.content)
    headers["WARC-Profile"] = _SAME_PAYLOAD_PROFILE
    headers["WARC-Refers-To"] = plan_row["refers_to"]
    headers["WARC-Refers-To-Target-URI"] = plan_row["first_url"]
    headers["WARC-Refers-To-Date"] = plan_row["first_date"]
    return build_gzip_record(headers, http_head)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for archive in iter_rows(batches):
        with _decompressed(archive["path"]) as stream:
            yield from _batch_rows(
                archive | _build_record_row(*record) for record in read_records(stream)
            )


def _build_record_row(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, payload = split_http(block) if is_http else (b"", block)
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_digest": headers.get("warc-payload-digest"),
        "refers_to": headers.get("warc-refers-to"),
        "http_head": http_head.decode("latin-1"),
        "payload": payload,
    }
