"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

SMALL_TABLE_BYTES = 8 * 1024 * 1024
FEW_ROWS = 250_000
_MIN_PARTITION_ROWS = 20_000


def is_small(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast, using Spark's size estimate from its source files."""
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SMALL_TABLE_BYTES
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table, such as shops or tariffs, if it is small. Larger tables are shuffled."""
    return broadcast(table) if is_small(table) else table


def broadcast_if_few_rows(table: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count, ``rows``, is small. Larger tables are shuffled."""
    return broadcast(table) if rows <= FEW_ROWS else table


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``rows``, whose join keys may be skewed, to ``table``. Null keys never match.

    Adaptive query execution splits a skewed partition across tasks, but only if the join has its own shuffle
    on both sides and no downstream operator relies on its partitioning. A plain join to a table just aggregated
    by the same key reuses that aggregation's shuffle and so cannot be split. Null-safe equality partitions by
    a different expression than an aggregation does, which keeps the join splittable anywhere in the plan.
    Spark still broadcasts ``table`` if its statistics show it is small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    existing_columns, prefix = {
        name.lower() for name in (*rows.columns, *table.columns)
    }, "_their_"
    while any(f"{prefix}{key}".lower() in existing_columns for key in keys):
        prefix = f"_{prefix}"
    key_aliases = {key: f"{prefix}{key}" for key in keys}
    if how in ("inner", "left_semi"):
        rows = filter_not_null(rows, *keys)
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in key_aliases.items()
    ]
    return rows.join(
        filter_not_null(table, *keys).withColumnsRenamed(key_aliases),
        join_conditions,
        how,
    ).drop(*key_aliases.values())


def prefilter_by_keys(
    table: DataFrame, key: str, rows: DataFrame, column: str
) -> DataFrame:
    """Filter a large ``table`` to the keys in a small batch of ``rows``, to avoid shuffling the whole table.

    Returns ``table`` unchanged if it is already small or if ``rows`` is too large to broadcast.
    """
    if is_small(table) or not is_small(rows):
        return table
    return table.join(
        broadcast(rows.select(col(column).alias(key)).distinct()), key, "left_semi"
    )


@contextmanager
def kept_partitioned(
    table: DataFrame, keys: Sequence[str], rows: int
) -> Iterator[DataFrame]:
    """Cache ``table``, of about ``rows`` rows, partitioned and sorted by ``keys`` for all joins within the context."""
    max_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cached = (
        table.repartition(min(rows // _MIN_PARTITION_ROWS + 2, max_partitions), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        # Materialize the cache first: the planner only uses a cached table's partitioning once it is populated.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the file scan."""
    return rows.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
