"""Parse CSV records, preserving raw text and line numbers for jobs that must account for every line.

Spark's CSV reader either does not support quoted line breaks or, in multiline mode, reads each file in one task and
lets an unmatched quote consume the rest of it. Here files are read in blocks, and an unmatched quote invalidates only
its own line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    is_valid_utf8,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from bookchit.operators.joins import lookup
from bookchit.operators.ordered import PreviousValue, RunningSum, with_running_values
from bookchit.operators.rows import union_by_name, with_pushdown_barrier
from bookchit.workspace import materialize, materialize_and_measure

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\n]*+'
_MAX_LINES_PER_RECORD = 1000


def parse_csv_records(lines: DataFrame, width: int) -> DataFrame:
    """Parse text lines into CSV records with ``path``, starting ``line_no``, ``raw`` text and ``fields``.

    ``fields`` is null unless the record is valid CSV with ``width`` fields. An empty field is null, and a quoted empty
    field is an empty string. Empty lines and a byte order mark are dropped. Lines spanned by a quoted field are merged
    if they form a valid record of at most 1,000 lines; otherwise each line is parsed separately.
    """
    without_bom = when(
        col("raw").startswith("\ufeff") & (col("line_no") == 1), substr("raw", lit(2))
    )
    lines = lines.withColumn("raw", coalesce(without_bom, "raw"))
    unbalanced = lines.filter(
        col("raw").contains('"') & (regexp_count("raw", lit('"')) % 2 == 1)
    )
    unbalanced, metrics = materialize_and_measure(
        unbalanced.select("path", "line_no"), "quotes", lines=count("*")
    )
    records = (
        _merge_multiline_records(lines, unbalanced, width)
        if metrics["lines"]
        else lines
    )
    records = records.filter("raw != ''").select("path", "line_no", "raw")
    return with_pushdown_barrier(records, "fields", _fields(col("raw"), width))


def _fields(raw: Column, width: int) -> Column:
    def parse_field(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unquoted).when(field != "", field)

    is_valid = raw.rlike(
        rf"\A(?:(?:{_FIELD_PATTERN}),){{{width - 1}}}(?:{_FIELD_PATTERN})\z"
    )
    regex_tokens = regexp_extract_all(
        concat(raw, lit(",")), lit(rf"\G({_FIELD_PATTERN}),")
    )
    tokens = when(~raw.contains('"'), split(raw, ",")).when(is_valid, regex_tokens)
    return when(
        is_valid_utf8(raw) & (size(tokens) == width), transform(tokens, parse_field)
    )


def _merge_multiline_records(
    lines: DataFrame, unbalanced: DataFrame, width: int
) -> DataFrame:
    """Merge multiline records, pairing successive lines with an odd quote count as a record's first and last line."""
    paired = with_running_values(
        unbalanced,
        ["path"],
        ["line_no"],
        {"turn": RunningSum(lit(1)), "first": PreviousValue(col("line_no"))},
    )
    spans = paired.filter(f"turn % 2 = 0 AND line_no - first < {_MAX_LINES_PER_RECORD}")
    span_lines = spans.selectExpr(
        "path",
        "first",
        "line_no AS last",
        "explode(sequence(first, line_no)) AS line_no",
    )
    line_ending = (
        when(col("line_no") == col("last"), "")
        .when(col("crlf"), "\r\n")
        .otherwise("\n")
    )
    parts = sort_array(
        collect_list(struct("line_no", concat("raw", line_ending).alias("text")))
    )
    merged = lookup(lines, span_lines, ["path", "line_no"], "inner").groupBy(
        "path", "first", "last"
    )
    merged = merged.agg(array_join(parts["text"], "").alias("raw")).filter(
        _fields(col("raw"), width).isNotNull()
    )
    merged = materialize(merged, "joined-records")
    consumed_lines = merged.selectExpr(
        "path", "explode(sequence(first, last)) AS line_no"
    )
    return union_by_name(
        lookup(lines, consumed_lines, ["path", "line_no"], "left_anti"),
        merged.withColumnRenamed("first", "line_no"),
    )
