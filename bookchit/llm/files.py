"""Direct file I/O from Spark tasks on Arrow-supported filesystems: file, hdfs, s3a or gs."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame

from bookchit.filesystem import resolve_arrow_path


def repartition_by_file(df: DataFrame, file_column: str) -> DataFrame:
    """Repartition by file. Rows are small but expensive to process, so Spark must not coalesce the partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), file_column
    )


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, resolved_path = resolve_arrow_path(path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def created(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` on success, so a task can safely fail or run twice."""
    file_system, resolved_path = resolve_arrow_path(path)
    parent_dir = posixpath.dirname(resolved_path)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_unfinished-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)
