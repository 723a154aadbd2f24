"""DataFrame helpers shared across jobs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, inline, lit, max_by, struct

from bookchit.operators.joins import filter_not_null


def latest_per_key(
    df: DataFrame, key: str, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest values by ``line_no`` for each non-null ``key``, plus ``first_line`` and any ``aggregates``."""
    latest_values = (max_by(column, "line_no").alias(column) for column in columns)
    return (
        filter_not_null(df, key)
        .groupBy(key)
        .agg(*latest_values, F.min("line_no").alias("first_line"), *aggregates)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column behind a predicate pushdown barrier so that it is evaluated once per row.

    Spark pushes filters below a projection by inlining its expressions, which would re-parse a document
    for every predicate on it. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, expr).withColumn(name, explode_outer(array(name)))


def make_struct(**fields: Column | str | int | bool | None) -> Column:
    """Build a struct from ``fields``. Strings are column names; numbers, booleans and ``None`` are literals."""
    return struct(
        *(
            (col(v) if isinstance(v, str) else lit(v)).alias(name)
            for name, v in fields.items()
        )
    )


def explode_structs(*structs: Column) -> Column:
    """Return a generator expression for ``select`` that emits one row per struct, with its fields as columns."""
    return inline(array(*structs))
