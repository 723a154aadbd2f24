"""Shared streaming utilities: the file source, micro-batch processing and restart handling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bookchit.filesystem import escape_glob, is_file
from bookchit.operators.rows import union_by_name
from bookchit.schemas import TABLE_SCHEMAS
from bookchit.sources.daily import DailyTable
from bookchit.sources.tables import table_path
from bookchit.workspace import materialize, scratch_scope

# State grows with every row seen, so store it on disk. These defaults apply unless the session overrides them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MAX_BATCH_BYTES = 256 * 1024**3
# By default Spark skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from the data directory as a Parquet file stream, using its declared schema."""
    path = table_path(data_dir, table_name)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{escape_glob(path[:-1])}[{path[-1]}]"
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": _MAX_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table_name])
        .options(maxFileAge=_MAX_FILE_AGE, **rate_limit)
        .parquet(path)
    )


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting each row on first arrival. Only the keys are stored in state.

    Duplicates within an Arrow batch are dropped before the shuffle, so a hot key does not overload one task.
    """

    # Nested so that Spark serializes it by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_place", pa.array(np.arange(len(batch)))
            )
            yield batch.take(
                indexed_keys.group_by(keys)
                .aggregate([("_place", "min")])["_place_min"]
                .combine_chunks()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: an input stream, a micro-batch handler (``absorb``) and an output table reader (``result``).

    Checkpoints, state and tables are stored in ``folder``, so a job recreated with the same folder resumes. On restart
    Spark may replay the last micro-batch with the same batch id, so ``absorb`` must write idempotently using that id.
    """

    stream: DataFrame
    folder: str
    absorb: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``. Without one, process available files and stop."""
        spark = self.stream.sparkSession
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._take)
            .trigger(**trigger)
        )
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_SETTINGS[key])
            return writer.start(checkpointLocation=f"{self.folder}/progress")
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available files and return the output table."""
        self.start().awaitTermination()
        return self.result()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the micro-batch runs its stateful operators exactly once. Reading it back in the job's own
        # session restores adaptive query execution, which handles skewed joins but is disabled for streams.
        with scratch_scope():
            self.absorb(
                materialize(batch_df, "micro-batch", spark=self.stream.sparkSession),
                batch_id,
            )


def merge_totals(
    totals: DailyTable,
    increments: DataFrame,
    batch_id: int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate ``increments`` with the rows stored in ``totals`` for the same keys before ``batch_id``."""
    if batch_id == 0:
        return increments
    increments = materialize(increments, "increments")
    combined_df = union_by_name(
        totals.around(
            increments, totals.since, totals.until, totals.keys, batch_id - 1
        ),
        increments,
    )
    return combined_df.groupBy(*totals.keys).agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregations.items())
    )
