"""Helpers for running NumPy and Arrow code inside Spark tasks, on slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from bookchit.shipping import ship_package

SLICE_SIZE = 4 << 20


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | list],
    values: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of a string or array column, returning a column of ``return_type``."""
    ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                result = func(batch[batch_slice])
                yield (
                    pa.array(result, arrow_type)
                    if isinstance(result, list)
                    else result.cast(arrow_type)
                )
        release_memory()

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it again there.
    return arrow_udf(apply_to_slices, spark_type).asNondeterministic()(values)


def map_arrow_partitions(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterable[dict | list]],
    ddl: str,
) -> DataFrame:
    """Run ``task`` on each partition. It must yield batches of the schema ``ddl``, as column dicts or row lists."""
    ship_package(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (_to_record_batch(data, schema) for data in task(batches))
        release_memory()

    return rows.mapInArrow(run, ddl)


def mapped_groups(
    rows: DataFrame, keys: list[str], task: Callable[[pa.Table], dict | list], ddl: str
) -> DataFrame:
    """Run ``task`` on each group of ``keys``, like :func:`map_arrow_partitions`. The caller must bound the group size."""
    ship_package(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def run(group: pa.Table) -> pa.Table:
        result = pa.Table.from_batches([_to_record_batch(task(group), schema)])
        release_memory()
        return result

    return rows.groupBy(*keys).applyInArrow(run, ddl)


def release_memory() -> None:
    """Release unused memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(data: dict | list, schema: pa.Schema) -> pa.RecordBatch:
    return (
        pa.RecordBatch.from_pydict
        if isinstance(data, dict)
        else pa.RecordBatch.from_pylist
    )(data, schema=schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of a partition as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def iter_slices(values: pa.Array, target_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of strings or arrays totalling about ``target_size`` bytes or elements. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    return iter_slices_by_size(lengths.fill_null(0).to_numpy(), target_size)


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size, excluding the first item of each, is less than ``limit``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if end > start
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(arrays: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists to values and offsets, the inverse of :func:`to_list_array`. Null lists count as empty."""
    return pc.list_flatten(arrays).to_numpy(), lengths_to_offsets(
        pc.list_value_length(arrays).fill_null(0).to_numpy()
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
