"""A streaming table partitioned by event day, so that a micro-batch reads only the partitions it needs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)
from pyspark.sql.types import StructType

from bookchit.filesystem import is_file, list_partition_values, touch
from bookchit.functions.numbers import floor_div
from bookchit.operators.joins import lookup
from bookchit.operators.rows import union_by_name
from bookchit.programme import DAY
from bookchit.workspace import checkpoint_and_measure

_METADATA_SCHEMA = (
    "since bigint, until bigint, removed boolean, day bigint, part bigint"
)


def _explode_by_day(df: DataFrame, since: Column, until: Column) -> DataFrame:
    """Explode each row into one row per ``day`` from ``since`` to ``until``, both in epoch seconds."""
    days = sequence(floor_div(col("since"), DAY), floor_div(col("until"), DAY))
    return df.withColumns({"since": since, "until": until}).withColumn(
        "day", explode(days)
    )


class DailyTable:
    """A table that stores each row in every day partition from ``since`` to ``until``, both in epoch seconds.

    Without ``keys`` it is append-only. With them, the latest row per key supersedes earlier versions and must cover
    their time range. Batch ``n`` writes ``part=2n`` under each affected day. Once a day has ``compact_every`` parts,
    it is compacted into ``part=2n+1``, and its earlier parts are never read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        since: Column,
        until: Column | None = None,
        keys: Sequence[str] = (),
        compact_every: int = 32,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.since = since
        self.until = since if until is None else until
        self.keys = list(keys)
        self.compact_every = compact_every
        self.columns = StructType.fromDDL(schema).names

    def write(
        self, df: DataFrame, batch_id: int, replaces: DataFrame | None = None
    ) -> None:
        """Write ``df`` and delete the stored rows in ``replaces`` whose keys are not in it. Idempotent per batch."""
        commit_marker = f"{self.folder}/finished/batch={batch_id}/_SUCCESS"
        if is_file(self.spark, commit_marker):
            return
        changes = df.select(*self.columns, lit(False).alias("removed"))
        if replaces is not None:
            changes = union_by_name(
                changes,
                replaces.join(df, self.keys, "left_anti").withColumn(
                    "removed", lit(True)
                ),
            )
        changes = _explode_by_day(changes, self.since, self.until).withColumn(
            "part", lit(2 * batch_id)
        )
        changes, metrics = checkpoint_and_measure(changes, days=collect_set("day"))
        if days_to_compact := [
            day
            for day in metrics["days"]
            if len(self._parts(day, batch_id - 1)) >= self.compact_every
        ]:
            needs_compaction = col("day").isin(days_to_compact)
            compacted = self._latest(
                union_by_name(
                    self._stored(days_to_compact, batch_id - 1),
                    changes.filter(needs_compaction),
                )
            )
            # Keep this batch's tombstones so that the new part is written even if all of a day's rows are deleted.
            compacted = compacted.filter(
                f"NOT removed OR part = {2 * batch_id}"
            ).withColumn("part", lit(2 * batch_id + 1))
            changes = union_by_name(changes.filter(~needs_compaction), compacted)
        writer = (
            changes.hint("rebalance", "day")
            .sortWithinPartitions("day", "part", "since")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.folder}/rows", "overwrite", ["day", "part"]
        )
        touch(self.spark, commit_marker)

    def around(
        self,
        df: DataFrame,
        since: Column,
        until: Column,
        join_keys: Sequence[str],
        as_of: int,
    ) -> DataFrame:
        """Return the stored rows, as of batch ``as_of``, that overlap the time range of ``df`` per ``join_keys`` group.

        Ranges are computed per day, so a late-arriving row adds only one day to the scan. A stored row is returned
        once per matching day.
        """
        requested = _explode_by_day(df, since, until)
        range_aggs = F.min("since").alias("first"), F.max("until").alias("last")
        day_ranges = (
            requested.groupBy("day").agg(*range_aggs).collect() if as_of >= 0 else []
        )
        overlap_filter = " OR ".join(
            f"day = {day} AND since <= {last} AND until >= {first}"
            for day, first, last in day_ranges
        )
        stored = self._stored([day for day, _, _ in day_ranges], as_of).filter(
            overlap_filter or "false"
        )
        candidates = lookup(
            stored,
            requested.groupBy("day", *join_keys).agg(*range_aggs),
            ["day", *join_keys],
            "inner",
        )
        return (
            self._latest(candidates.filter("since <= last AND until >= first"))
            .filter("NOT removed")
            .select(*self.columns)
        )

    def read(self) -> DataFrame:
        """Read the full table as of the last committed batch."""
        commits_path = f"{self.folder}/finished"
        batch_ids_desc = reversed(
            list_partition_values(self.spark, commits_path, "batch")
        )
        as_of = next(
            (
                n
                for n in batch_ids_desc
                if is_file(self.spark, f"{commits_path}/batch={n}/_SUCCESS")
            ),
            -1,
        )
        stored = self._stored(
            list_partition_values(self.spark, f"{self.folder}/rows", "day"), as_of
        )
        start_day_rows = stored.filter(col("day") == floor_div(col("since"), DAY))
        return (
            (self._latest(start_day_rows) if as_of else start_day_rows)
            .filter("NOT removed")
            .select(*self.columns)
        )

    def _parts(self, day: int, as_of: int) -> list[str]:
        folder = f"{self.folder}/rows/day={day}"
        parts = [
            part
            for part in list_partition_values(self.spark, folder, "part")
            if part // 2 <= as_of
        ]
        last_compacted = max((part for part in parts if part % 2), default=0)
        return [f"{folder}/part={part}" for part in parts if part >= last_compacted]

    def _stored(self, days: Iterable[int], as_of: int) -> DataFrame:
        paths = [path for day in days for path in self._parts(day, as_of)]
        reader = self.spark.read.schema(f"{self.schema}, {_METADATA_SCHEMA}")
        return (
            reader.option("basePath", f"{self.folder}/rows") if paths else reader
        ).parquet(*paths)

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            return df
        key_window = Window.partitionBy("day", *self.keys).orderBy(desc("part"))
        return (
            df.withColumn("_place", row_number().over(key_window))
            .filter("_place = 1")
            .drop("_place")
        )
