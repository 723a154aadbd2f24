"""Native expressions and table helpers that several text operators share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from bookchit.operators.joins import lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that no column of ``rows`` has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns. They replace columns of the same names."""
    name = unique_column_name(rows, "fields")
    return _flatten_struct(rows.withColumn(name, fields), name)


def left_join_lookup(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Add the columns of the row of ``table`` whose column ``key`` matches, or nulls. A hot key can be split."""
    key_name = unique_column_name(rows, "key")
    name = unique_column_name(rows, "fields")
    packed = table.select(
        col("key").alias(key_name), F.struct(*table.drop("key").columns).alias(name)
    )
    return _flatten_struct(
        lookup(rows.withColumn(key_name, key), packed, key_name).drop(key_name), name
    )


def _flatten_struct(rows: DataFrame, struct: str) -> DataFrame:
    return rows.withColumns(
        {name: col(struct)[name] for name in rows.schema[struct].dataType.names}
    ).drop(struct)


def text_or_empty() -> Column:
    """The column ``text``, with the empty text for null."""
    return coalesce("text", lit(""))


def fingerprint(*values: Column | str) -> Column:
    """128 bits, ``high`` and ``low``, that stand for ``values`` in shuffles. Never null."""
    return F.struct(
        xxhash64(*values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row even where ``body`` uses it inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """The array 0, 1, ... of ``count`` elements; empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )
