"""Incrementally updated tables, stored as numbered batch folders of plain Parquet.

Appending to a single Parquet folder is not idempotent: a failed job leaves partial output that a retry
duplicates. Here each batch has its own folder and becomes visible only once Spark has committed it. Batch IDs are
contiguous from 0, and a table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from bookchit.filesystem import get_directory_size, is_file, list_partition_values

_BATCH_COLUMN = "batch"
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return is_file(spark, f"{folder}/_SUCCESS")


class BatchLog:
    """An append-only table of atomic, immutable batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self.columns = list(self._types)

    def batches(self, start: int = 0) -> list[int]:
        """Return the committed batch IDs from ``start`` onwards. Raises ``ValueError`` if there is a gap."""
        committed = list(takewhile(self.has, count(start)))
        missing = start + len(committed)
        later_batches = (
            batch
            for batch in list_partition_values(self.spark, self.folder, _BATCH_COLUMN)
            if batch > missing
        )
        # Recheck the missing batch, since a concurrent writer may have committed it in the meantime.
        if any(map(self.has, later_batches)) and not self.has(missing):
            raise ValueError(
                f"{self.folder} is damaged: batch {missing} is missing, but later ones are there"
            )
        return committed

    def size(self, batches: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            get_directory_size(self.spark, self._path(batch)) for batch in batches
        )

    def has(self, batch: int) -> bool:
        """Return whether a batch has been committed."""
        return _is_committed(self.spark, self._path(batch))

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` as the given batch, by default the next one. Does nothing if the batch is already committed.

        Columns are cast to their declared types, and those missing from ``df`` are filled with nulls.
        """
        batch = len(self.batches()) if batch is None else batch
        if self.has(batch):
            return
        quoted_cols = {name: f"`{name}`" for name in df.columns}
        cast_exprs = (
            f"CAST({quoted_cols.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in self._types.items()
        )
        df = df.selectExpr(*cast_exprs)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df.write.options(**_WRITE_OPTIONS).parquet(
            self._path(batch), "overwrite", self.partition_by
        )

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(self.batches() if batches is None else batches).drop(
            _BATCH_COLUMN
        )

    def read_numbered(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch ID column."""
        reader = self.spark.read.schema(f"{self.schema}, {_BATCH_COLUMN} bigint")
        if batches:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*map(self._path, batches)).select(
            *self.columns, _BATCH_COLUMN
        )

    def _path(self, batch: int) -> str:
        return f"{self.folder}/{_BATCH_COLUMN}={batch}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts. Keys must not be null.

    An upsert writes only its own rows, and :meth:`read` deduplicates by key, keeping the first row by ``precedence``,
    then the most recently written. Every ``snapshot_every`` upserts the merged table is saved as a snapshot, if the
    changes have reached a quarter of the last snapshot's size. This keeps reads cheap and snapshot cost proportional
    to the upserted data, not to the table size. Snapshots alternate between two folders, so one is always complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[Column | str] = (),
        snapshot_every: int = 32,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.snapshot_every = snapshot_every
        self._changes, *self._slots = (
            BatchLog(spark, f"{folder}/{name}", schema)
            for name in ("changes", "snapshot_a", "snapshot_b")
        )

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return self._changes.has(0) or bool(self._snapshots())

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert or update the rows of ``df``, whose keys must be unique. Idempotent per ``batch``."""
        snapshots = self._snapshots()
        snapshot_batch = max(snapshots, default=-1)
        if batch is None:
            batch = (
                max(self._changes.batches(snapshot_batch + 1), default=snapshot_batch)
                + 1
            )
        self._changes.append(df, batch)
        pending = range(snapshot_batch + 1, batch + 1)
        if not pending or len(pending) % self.snapshot_every:
            return
        if snapshot_batch < 0 or 4 * self._changes.size(pending) >= snapshots[
            snapshot_batch
        ].size([snapshot_batch]):
            target_slot = next(
                slot
                for slot in self._slots
                if slot is not snapshots.get(snapshot_batch)
            )
            snapshot = self.read(as_of=batch).withColumn(_BATCH_COLUMN, lit(batch))
            snapshot.write.options(**_WRITE_OPTIONS).parquet(
                target_slot.folder, "overwrite", _BATCH_COLUMN
            )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its state after batch ``as_of``."""
        max_batch = float("inf") if as_of is None else as_of
        snapshots = self._snapshots()
        snapshot_batch = max(
            (batch for batch in snapshots if batch <= max_batch), default=-1
        )
        pending = [
            batch
            for batch in self._changes.batches(snapshot_batch + 1)
            if batch <= max_batch
        ]
        changes = self._changes.read_numbered(pending)
        if snapshot_batch < 0:
            merged = self._winners(changes) if len(pending) > 1 else changes
        else:
            # Deduplicate only the changed keys, so the snapshot is not shuffled as long as the changes are small.
            snapshot = snapshots[snapshot_batch].read_numbered([snapshot_batch])
            candidates = snapshot.join(changes, self.keys, "left_semi").unionByName(
                changes
            )
            merged = snapshot.join(changes, self.keys, "left_anti").unionByName(
                self._winners(candidates)
            )
        return merged.select(*self._changes.columns)

    def _snapshots(self) -> dict[int, BatchLog]:
        """Return the committed snapshots, keyed by the last batch that each includes."""
        committed = (
            slot for slot in self._slots if _is_committed(self.spark, slot.folder)
        )
        return {
            batch: slot
            for slot in committed
            for batch in list_partition_values(self.spark, slot.folder, _BATCH_COLUMN)
        }

    def _winners(self, df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.keys).orderBy(
            *self.precedence, desc(_BATCH_COLUMN)
        )
        return (
            df.withColumn("_place", row_number().over(key_window))
            .filter("_place = 1")
            .drop("_place")
        )
