"""Skew-tolerant row numbers and running aggregates over ordered groups of any size.

A window function processes each group in a single task, and here one group (the master account, a chain of shops,
or the whole table) can contain most of the rows. Skewed groups are therefore range-partitioned by group key *and*
sort order into evenly sized partitions, called slices. Each slice is scanned independently, and a group that spans
a boundary carries over a one-row aggregate of its earlier slices. Slice boundaries are sampled, so the slices are
checkpointed first to keep them stable across later steps and retries.

Each running aggregate defines how to partially aggregate a group's rows in one slice (``of_slice``), how to combine
rows or partial aggregates in order (``fold``), and how to merge in the value carried from earlier slices (``resume``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from bookchit.functions.numbers import zero_if_null
from bookchit.workspace import checkpoint_and_measure

_SLICE_COLUMN = "_slice"
_OFFSET_COLUMN = "_offset"
# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
_OFFSET_MASK = (1 << 33) - 1
# Groups with at most this many rows always use a regular window function.
WINDOW_ROWS_SETTING = "spark.bookchit.windowRows"
_WINDOW_ROWS = "250000"
_SAMPLED_ROWS_PER_GROUP = 50


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of ``value`` up to and including the current row; 0 until the first non-null value."""

    value: Column
    frame_end = Window.currentRow

    def of_slice(self) -> Column:
        return F.sum(self.value)

    def fold(self, values: Column) -> Column:
        return F.sum(values)

    def resume(self, carried: Column, local: Column) -> Column:
        return zero_if_null(carried) + zero_if_null(local)


@dataclass(frozen=True)
class LastValue:
    """The last non-null ``value`` up to and including the current row."""

    value: Column
    frame_end = Window.currentRow

    def of_slice(self) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), col(_OFFSET_COLUMN)))

    def fold(self, values: Column) -> Column:
        return last(values, ignorenulls=True)

    def resume(self, carried: Column, local: Column) -> Column:
        return coalesce(local, carried)


class PreviousValue(LastValue):
    """The last non-null ``value`` before the current row."""

    frame_end = -1


WindowStep = Mapping[str, RunningSum | LastValue]
Deduplicator = Callable[[DataFrame], DataFrame]


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in ``order_by`` order as ``output_col``. Tied rows get consecutive numbers."""
    sliced, metrics = checkpoint_and_measure(
        _range_partition(df, order_by), last=zero_if_null(F.max(_SLICE_COLUMN))
    )
    # Only one count per slice is collected to the driver.
    slice_sizes = (
        dict(sliced.groupBy(_SLICE_COLUMN).count().collect()) if metrics["last"] else {}
    )
    slice_starts = accumulate(
        (slice_sizes.get(index, 0) for index in range(metrics["last"])), initial=1
    )
    first_row_number = expr(f"array({_bigint_list(slice_starts)})")[col(_SLICE_COLUMN)]
    return sliced.withColumn(output_col, first_row_number + col(_OFFSET_COLUMN)).drop(
        _SLICE_COLUMN, _OFFSET_COLUMN
    )


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *steps: WindowStep,
    size: int | None = None,
    drop_copies: Deduplicator | None = None,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and ordered by ``order_by``. Null is a regular key value.

    Each step maps new column names to a :class:`RunningSum`, :class:`LastValue` or :class:`PreviousValue`, and may
    reference columns from earlier steps. All steps share one sort. Rows that tie on ``order_by`` stay in the same
    slice, so end it with a tie-breaker column.

    If ``df`` is already checkpointed, pass its approximate row count as ``size`` to avoid a second checkpoint.
    ``drop_copies`` deduplicates after the shuffle, when duplicates are co-located, and must not repartition the rows.
    """
    if not keys:
        return _running_in_slices(df, keys, order_by, steps, drop_copies)
    if size is None:
        df, metrics = checkpoint_and_measure(df, rows=count("*"))
        size = metrics["rows"]
    if not (skewed_hashes := _find_skewed_groups(df, keys, size)):
        return _running_in_windows(df, keys, order_by, steps, drop_copies)
    is_skewed = _is_in_groups(keys, skewed_hashes)
    small_groups = _running_in_windows(
        df.filter(~is_skewed), keys, order_by, steps, drop_copies
    )
    skewed_groups = (
        reduce_duplicate_skew(df.filter(is_skewed), size)
        if drop_copies
        else df.filter(is_skewed)
    )
    return small_groups.unionByName(
        _running_in_slices(skewed_groups, keys, order_by, steps, drop_copies)
    )


def reduce_duplicate_skew(df: DataFrame, size: int) -> DataFrame:
    """Deduplicate the rows that are repeated often enough to skew a shuffle, keeping all other duplicates.

    ``size`` is the approximate row count of the source table. ``df`` is scanned several times.
    """
    if not (skewed_hashes := _find_skewed_groups(df, df.columns, size)):
        return df
    is_skewed = _is_in_groups(df.columns, skewed_hashes)
    return df.filter(~is_skewed).unionByName(df.filter(is_skewed).distinct())


def prune_skewed_groups(df: DataFrame, size: int, keep: DataFrame) -> DataFrame:
    """Drop skewed groups whose keys are not in ``keep``. ``df`` has about ``size`` rows and is scanned twice.

    There can be only a few skewed groups per task, so a filter drops them without a join. Small groups are always kept.
    """
    keys = keep.columns
    if not (skewed_hashes := _find_skewed_groups(df, keys, size)):
        return df
    retained_groups = (
        keep.filter(_is_in_groups(keys, skewed_hashes))
        .selectExpr(_group_hash(keys))
        .distinct()
        .collect()
    )
    hashes_to_drop = set(skewed_hashes) - {
        group_hash for (group_hash,) in retained_groups
    }
    return df.filter(~_is_in_groups(keys, hashes_to_drop)) if hashes_to_drop else df


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"


def _is_in_groups(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    return expr(f"{_group_hash(keys)} IN ({_bigint_list(hashes)})")


def _find_skewed_groups(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> list[int]:
    """Return the hashes of groups larger than a quarter of a shuffle partition (at most about four per partition).

    Group sizes are estimated from a sample. This affects only a group's execution strategy, never its results.
    """
    conf = df.sparkSession.conf
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(
        int(conf.get(WINDOW_ROWS_SETTING, _WINDOW_ROWS)),
        row_count // (4 * num_partitions),
    )
    if row_count <= skew_threshold:
        return []
    fraction = min(_SAMPLED_ROWS_PER_GROUP / skew_threshold, 1.0)
    sample_counts = df.sample(fraction, seed=0).groupBy(expr(_group_hash(keys))).count()
    return [
        group_hash
        for group_hash, _ in sample_counts.filter(
            col("count") > fraction * skew_threshold
        ).collect()
    ]


def _running_in_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    steps: Sequence[WindowStep],
    drop_copies: Deduplicator | None,
) -> DataFrame:
    if drop_copies:
        df = drop_copies(df.repartition(*keys))
    for step in steps:
        df = df.withColumns(
            _window_expressions(
                step, Window.partitionBy(*keys).orderBy(*order_by), carried=False
            )
        )
    return df


def _running_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    steps: Sequence[WindowStep],
    drop_copies: Deduplicator | None,
) -> DataFrame:
    group_hash = _group_hash(keys)
    is_slice_boundary = (col(_OFFSET_COLUMN) == 0) & (col(_SLICE_COLUMN) > 0)
    sliced, metrics = checkpoint_and_measure(
        _range_partition(df, [*keys, *order_by], drop_copies),
        last=zero_if_null(F.max(_SLICE_COLUMN)),
        openers=collect_set(when(is_slice_boundary, expr(group_hash))),
    )
    result = sliced.repartitionById(metrics["last"] + 1, _SLICE_COLUMN)
    # Only the first group in a slice can have started in an earlier slice.
    boundary_groups = (
        sliced.filter(f"{group_hash} IN ({_bigint_list(metrics['openers'])})")
        if metrics["openers"]
        else None
    )
    for step in steps:
        carry = (
            None
            if boundary_groups is None
            else _compute_carry(boundary_groups, keys, step)
        )
        result = _prefix_scan(result, keys, step, carry)
        if boundary_groups is not None and step is not steps[-1]:
            boundary_groups = _prefix_scan(boundary_groups, keys, step, carry)
    return result.drop(_SLICE_COLUMN, _OFFSET_COLUMN)


def with_rank(df: DataFrame, score: Column, id_col: str, output_col: str) -> DataFrame:
    """Add the rank as ``output_col``: 1 plus the number of rows with a higher ``score``. ``id_col`` orders tied rows."""
    return with_running_values(
        df,
        [],
        [score.desc(), id_col],
        {"_place": RunningSum(lit(1)), "_score_above": PreviousValue(score)},
        {
            output_col: LastValue(
                when(~score.eqNullSafe(col("_score_above")), col("_place"))
            )
        },
    ).drop("_place", "_score_above")


def _range_partition(
    df: DataFrame,
    order_by: Sequence[Column | str],
    drop_copies: Deduplicator | None = None,
) -> DataFrame:
    position_cols = {
        _SLICE_COLUMN: spark_partition_id(),
        _OFFSET_COLUMN: monotonically_increasing_id().bitwiseAND(_OFFSET_MASK),
    }
    partitioned = df.repartitionByRange(*order_by)
    if drop_copies:
        partitioned = drop_copies(partitioned)
    return partitioned.sortWithinPartitions(*order_by).withColumns(position_cols)


def _bigint_list(values: Iterable[int]) -> str:
    return ", ".join(f"{value}L" for value in values)


def _compute_carry(
    boundary_groups: DataFrame, keys: Sequence[str], step: WindowStep
) -> DataFrame:
    """Compute a group's running values at the start of each slice that continues it from an earlier slice."""
    partials = boundary_groups.groupBy(_SLICE_COLUMN, *keys).agg(
        *(agg.of_slice().alias(name) for name, agg in step.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = [
        agg.fold(col(name)).over(preceding_window).alias(f"_carried_{name}")
        for name, agg in step.items()
    ]
    is_continuation = count(_SLICE_COLUMN).over(preceding_window) > 0
    return (
        partials.select(
            _SLICE_COLUMN, *keys, *carried, is_continuation.alias("_continues")
        )
        .filter("_continues")
        .drop("_continues")
    )


def _prefix_scan(
    df: DataFrame, keys: Sequence[str], step: WindowStep, carry: DataFrame | None
) -> DataFrame:
    if carry is not None:
        # The carry has at most one row per slice, so it is always small enough to broadcast.
        key_aliases = {key: f"_carried_{key}" for key in (_SLICE_COLUMN, *keys)}
        join_condition = [
            col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
        ]
        df = df.join(
            broadcast(carry.withColumnsRenamed(key_aliases)), join_condition, "left"
        ).drop(*key_aliases.values())
    running_cols = _window_expressions(
        step,
        Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(_OFFSET_COLUMN),
        carried=carry is not None,
    )
    return df.withColumns(running_cols).drop(*(f"_carried_{name}" for name in step))


def _window_expressions(
    step: WindowStep, window: WindowSpec, carried: bool
) -> dict[str, Column]:
    columns = {}
    for name, agg in step.items():
        local = agg.fold(agg.value).over(
            window.rowsBetween(Window.unboundedPreceding, agg.frame_end)
        )
        columns[name] = agg.resume(
            col(f"_carried_{name}") if carried else lit(None), local
        )
    return columns
