"""Make this package importable in Spark's Python workers, whether or not it is installed on the executors."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from bookchit.filesystem import resolve_hadoop_path
from bookchit.workspace import new_folder_path

_served_contexts, _lock = WeakSet(), Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors via shared storage, once per Spark application."""
    with _lock:
        if spark.sparkContext in _served_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(files(__package__), __package__):
                archive.writestr(name, source)
        path = f"{new_folder_path(spark, 'code')}.zip"
        file_system, location = resolve_hadoop_path(spark, path)
        stream = file_system.create(location)
        stream.write(zip_buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(path)
        _served_contexts.add(spark.sparkContext)


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
