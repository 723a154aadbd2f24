"""Read directory trees with very many files, such as one per student, per fetched page or per till and month.

Spark's built-in readers keep every file status on the driver, and silently skip subfolders, empty files and names that
begin with ``_`` or ``.``. Here the listing is a DataFrame of all files, regardless of depth or name, and tasks read
the listed files with Arrow. The compression codec is inferred from the file extension.
"""

import io
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    is_valid_utf8,
    length,
    lit,
    sequence,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookchit.filesystem import resolve_arrow_path, get_listing_root, write_listing
from bookchit.functions.numbers import zero_if_null, sum_where
from bookchit.operators.joins import lookup
from bookchit.operators.rows import union_by_name
from bookchit.shipping import ship_package
from bookchit.workspace import materialize, materialize_and_measure, new_scratch_path

NOT_TEXT = "not text"
DAMAGED_COMPRESSION = "damaged compression"
BLOCK_BYTES = 64 << 20
_BATCH_BYTES = 2 << 20
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|lz4|zst)$"
# Marker, checksum and thumbnail files created by Hadoop and file managers.
_METADATA_FILE_PATTERN = r"(\A|/)(_SUCCESS|\.[^/]*\.crc|\.DS_Store|Thumbs\.db)\z"


class TextFiles(NamedTuple):
    """Text lines and per-file statistics. Lines are split on LF only, and the trailing LF is optional.

    ``lines`` has ``path``, a 1-based ``line_no``, ``raw``, and ``crlf``: whether a CR was stripped before the LF.
    ``files`` has one row per ``path``, with its number of ``lines`` and its ``problem``, if any:
    ``damaged compression``, or ``not text`` if over half of its bytes are in lines that are not valid UTF-8.
    """

    files: DataFrame
    lines: DataFrame


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list a file, folder or glob pattern, returning each file's ``uri``, ``path`` and ``n_bytes``.

    The ``path`` column is relative to the folder, or to the last folder before a glob's first wildcard. The top level
    is streamed into a table; the folders at each deeper level are listed in parallel Spark tasks.
    """
    listing_path = f"{new_scratch_path(spark, 'listing')}/uris.txt"
    write_listing(spark, path, listing_path)
    entries = spark.read.text(listing_path).toDF("uri")
    root = get_listing_root(spark, path)
    levels = []
    while True:
        task = partial(_iter_column_batches, partial(_list_entry, root, bool(levels)))
        entries = _map_in_tasks(
            entries,
            ["uri"],
            task,
            "uri string, path string, n_bytes bigint, is_folder boolean",
        )
        entries, metrics = materialize_and_measure(
            entries, "files", folders=count_if("is_folder")
        )
        levels.append(entries.where("NOT is_folder").drop("is_folder"))
        if not metrics["folders"]:
            return union_by_name(*levels)
        entries = entries.where("is_folder")


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List files like :func:`list_files`, excluding known metadata files such as ``_SUCCESS``."""
    return list_files(spark, path).where(~col("path").rlike(_METADATA_FILE_PATTERN))


def extract_file_name(path: Column) -> Column:
    """Return the base name of a file path."""
    return substring_index(path, "/", -1)


def read_whole_files(files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``content`` of each listed file. The content is null for a corrupt compressed file."""
    return _map_in_tasks(
        files,
        ["uri"],
        partial(_iter_column_batches, _read_whole_file),
        "path string, content binary",
    )


def read_text_files(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> TextFiles:
    """Read the listed files as lines. A large file is split across tasks unless it is compressed.

    Lines are numbered within each block and offset by the line count of the preceding blocks, which avoids sorting them.
    """
    max_offset = when(col("path").rlike(_COMPRESSED_SUFFIX_PATTERN), 0).otherwise(
        greatest(col("n_bytes") - 1, lit(0))
    )
    blocks = files.withColumn(
        "block", explode(sequence(lit(0), max_offset, lit(block_bytes)))
    )
    schema = "path string, block bigint, place bigint, raw binary, crlf boolean, problem string"
    block_lines = materialize(
        _map_in_tasks(
            blocks, ["uri", "block"], partial(_read_blocks, block_bytes), schema
        ),
        "text-lines",
    )
    block_stats = block_lines.groupBy("path", "block").agg(
        count("raw").alias("lines"),
        F.sum(length("raw")).alias("bytes"),
        sum_where(~is_valid_utf8(col("raw").cast("string")), length("raw")).alias(
            "garbled"
        ),
        F.max("problem").alias("problem"),
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = materialize(
        block_stats.withColumn(
            "before", zero_if_null(F.sum("lines").over(preceding_window))
        ),
        "text-blocks",
    )
    lines = lookup(
        block_lines.where("raw IS NOT NULL"),
        block_stats.select("path", "block", "before"),
        ["path", "block"],
    )
    problem = coalesce(
        F.max("problem"), when(2 * F.sum("garbled") > F.sum("bytes"), NOT_TEXT)
    )
    by_file = union_by_name(files.select("path"), block_stats).groupBy("path")
    return TextFiles(
        by_file.agg(
            zero_if_null(F.sum("lines")).alias("lines"), problem.alias("problem")
        ),
        lines.selectExpr(
            "path", "before + place + 1 AS line_no", "string(raw) AS raw", "crlf"
        ),
    )


def _map_in_tasks(
    rows: DataFrame, keys: list[str], task: Callable[..., Iterator[dict]], ddl: str
) -> DataFrame:
    """Map rows to columnar batches with ``task``. Each row is expensive, so repartition first to spread the load."""
    spark = rows.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    ship_package(spark)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        return (
            pa.RecordBatch.from_pydict(columns, schema) for columns in task(input_rows)
        )

    return rows.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
    ).mapInArrow(map_partition, ddl)


def _iter_column_batches(
    each_row: Callable[[dict], Iterator[dict]], rows: Iterator[dict]
) -> Iterator[dict]:
    """Flat-map ``each_row`` over the rows and yield the results as columnar batches of bounded size."""
    columns, size = defaultdict(list), 0
    for result in chain.from_iterable(map(each_row, rows)):
        for name, value in result.items():
            columns[name].append(value)
            size += len(value) if isinstance(value, str | bytes) else 8
        if size >= _BATCH_BYTES:
            yield columns
            columns, size = defaultdict(list), 0
    if columns:
        yield columns


def _list_entry(root: str, open_folder: bool, entry: dict) -> Iterator[dict]:
    """Yield file metadata for the entry itself, or for its direct children if ``open_folder`` is set."""
    full_path = unquote(entry["uri"])
    file_system, location = resolve_arrow_path(full_path)
    for file_info in file_system.get_file_info(
        FileSelector(location) if open_folder else [location]
    ):
        if file_info.type in (FileType.File, FileType.Directory):
            uri = entry["uri"] + quote(file_info.path[len(location) :])
            path = file_info.path[len(resolve_arrow_path(root)[1]) :].lstrip("/")
            yield {
                "uri": uri,
                "path": path,
                "n_bytes": file_info.size,
                "is_folder": not file_info.is_file,
            }


def _is_corruption_error(error: OSError) -> bool:
    """Arrow has one exception for bad compression and for a failing store. The second must fail the task."""
    return (
        re.search(
            "inflate failed|decompress\\w* failed|Truncated compressed stream",
            str(error),
        )
        is not None
    )


def _read_whole_file(file: dict) -> Iterator[dict]:
    file_system, location = resolve_arrow_path(unquote(file["uri"]))
    with file_system.open_input_stream(location) as stream:
        try:
            content = stream.read()
        except OSError as error:
            if not _is_corruption_error(error):
                raise
            content = None
    yield {"path": file["path"], "content": content}


def _read_blocks(block_bytes: int, blocks: Iterator[dict]) -> Iterator[dict]:
    for block in blocks:
        file_system, location = resolve_arrow_path(unquote(block["uri"]))
        compressed = re.search(_COMPRESSED_SUFFIX_PATTERN, block["path"])
        lines_read = 0
        with (
            file_system.open_input_stream if compressed else file_system.open_input_file
        )(location) as file:
            chunks = _read_line_chunks(
                io.BufferedReader(file),
                block["block"],
                math.inf if compressed else block_bytes,
            )
            try:
                for lines in map(_split_after_line_feeds, chunks):
                    yield _build_line_columns(block, lines_read, lines, None)
                    lines_read += len(lines)
            except OSError as error:
                if not _is_corruption_error(error):
                    raise
                yield _build_line_columns(
                    block, lines_read, pa.nulls(1, pa.binary()), DAMAGED_COMPRESSION
                )


def _read_line_chunks(stream: BinaryIO, start: int, size: float) -> Iterator[bytes]:
    """Yield the lines that begin within ``size`` bytes from ``start``, in chunks of a few megabytes."""
    if start:
        stream.seek(start - 1)
        size -= len(stream.readline(size + 1)) - 1
    while size > 0 and (data := stream.read(min(size, _BATCH_BYTES))):
        data += b"" if data.endswith(b"\n") else stream.readline()
        size -= len(data)
        yield data


def _split_after_line_feeds(data: bytes) -> pa.Array:
    line_boundaries = (
        np.flatnonzero(np.frombuffer(data, np.uint8)[:-1] == ord("\n")) + 1
    )
    offsets = np.concatenate([[0], line_boundaries, [len(data)]]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _build_line_columns(
    block: dict, start_index: int, lines: pa.Array, problem: str | None
) -> dict:
    constants = {
        "path": block["path"],
        "block": block["block"],
        "problem": pa.scalar(problem, pa.string()),
    }
    has_crlf = pc.ends_with(lines, "\r\n")
    has_lf = pc.ends_with(lines, "\n")
    raw = pc.if_else(
        has_crlf,
        pc.binary_slice(lines, 0, -2),
        pc.if_else(has_lf, pc.binary_slice(lines, 0, -1), lines),
    )
    line_columns = {
        "place": np.arange(start_index, start_index + len(lines)),
        "raw": raw,
        "crlf": has_crlf,
    }
    return line_columns | {
        name: pa.repeat(value, len(lines)) for name, value in constants.items()
    }
