"""File system operations that Spark has no API for. They use Hadoop on the driver and Arrow inside tasks."""

import re
from functools import cache

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_GLOB_METACHAR_PATTERN = r"[\\{}\[\]*?]"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default scheme and working directory, so every task resolves it the same way."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a path from :func:`qualify_path` to an Arrow file system and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?)?(.*)", path
    ).groups("")
    fs, root = _arrow_store(
        f"{_ARROW_SCHEMES.get(scheme, scheme or 'file')}://{authority}/"
    )
    return fs, root.rstrip("/") + uri_path


@cache
def _arrow_store(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri)


def is_under_directory(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, folder).rstrip('/')}/"
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory or a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(f"({_GLOB_METACHAR_PATTERN})", r"\\\1", path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders directly under ``folder``; none if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the sorted values of the ``<column>=<number>`` partition directories directly under ``folder``."""
    matches = (
        re.fullmatch(f"{column}=(-?[0-9]+)", name)
        for name in list_directory(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def get_directory_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_listing_root(spark: SparkSession, pattern: str) -> str:
    """Return the directory that ``pattern`` names, or else the deepest directory containing all possible matches."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    qualified_path = qualify_path(spark, pattern)
    if fs.isDirectory(hadoop_path):
        return qualified_path
    if not fs.exists(hadoop_path):
        qualified_path = re.sub(
            r"\\(.)",
            r"\1",
            re.match(rf"(?s)(?:\\.|(?!{_GLOB_METACHAR_PATTERN}).)*", qualified_path)[0],
        )
    return qualified_path.rpartition("/")[0] + "/"


def write_listing(spark: SparkSession, pattern: str, target: str) -> None:
    """Write the URI of each file matching ``pattern``, and of each entry in a matching directory, one per line.

    Entries are streamed from Hadoop to ``target`` inside the JVM, without being collected or passing through Python.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    jvm, (target_fs, target_path) = spark._jvm, resolve_hadoop_path(spark, target)
    if jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(fs):
        fs = fs.getRawFileSystem()
    exists = fs.exists(hadoop_path)
    if not (
        statuses := (
            [fs.getFileStatus(hadoop_path)] if exists else fs.globStatus(hadoop_path)
        )
    ):
        raise FileNotFoundError(pattern)
    functional = jvm.org.apache.hadoop.util.functional
    writer = jvm.java.io.PrintWriter(target_fs.create(target_path))
    print_uri = jvm.java.beans.EventHandler.create(
        functional.ConsumerRaisingIOE._java_lang_class,
        writer,
        "println",
        "path.toUri.toASCIIString",
    )
    try:
        for status in statuses:
            functional.RemoteIterators.foreach(
                fs.listStatusIterator(status.getPath()), print_uri
            )
    finally:
        writer.close()
    if writer.checkError():
        raise OSError(f"could not write {target}")
