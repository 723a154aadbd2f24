"""Parse and apply roster updates uploaded by schools as unquoted CSV files, often with ragged or malformed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_last,
    get,
    lit,
    posexplode,
    replace,
    size,
    split,
    struct,
    trim,
    when,
)

from bookchit.functions.cases import first_matching_case
from bookchit.functions.numbers import try_parse_unsigned
from bookchit.functions.times import utc_timestamp
from bookchit.operators.ordered import (
    LastValue,
    PreviousValue,
    RunningSum,
    with_running_values,
)
from bookchit.operators.rows import make_struct, union_by_name, with_pushdown_barrier
from bookchit.operators.students import ENROLMENT_COLUMNS

# Ordering key for a student's updates; the update with the highest key takes precedence.
RECENCY_COLUMNS = ("received_at", "file_id", "record_no")
_ROSTER_FIELD_COUNT = 7


def latest_first_order() -> list[Column]:
    """Return sort expressions that put the latest update first."""
    return [desc_nulls_last(name) for name in RECENCY_COLUMNS]


def parse_upload_lines(files: DataFrame) -> DataFrame:
    """Parse each line after a file's header into a typed row with its ``raw`` text and an ``accepted`` flag.

    A line is accepted if year, student, grade and school are all non-null and it has at most seven fields.
    """
    text_lines = array_remove(split(replace("body", lit("\r")), "\n"), "")
    lines = files.select(
        "file_id", "received_at", posexplode(text_lines).alias("record_no", "raw")
    )
    lines = with_pushdown_barrier(
        lines.filter("record_no > 0"), "fields", split("raw", ",")
    )
    year, student, grade, school = (trim(get("fields", index)) for index in range(4))
    values = {
        "anno_scolastico": when(year != "", year),
        "id_minore": try_parse_unsigned(student),
        "classe": try_parse_unsigned(grade, "int"),
        "codice_scuola": try_parse_unsigned(school),
    }
    parsed = with_pushdown_barrier(
        lines, "values", make_struct(n_fields=size("fields"), **values)
    )
    accepted = col("n_fields") <= _ROSTER_FIELD_COUNT
    for name in values:
        accepted &= col(name).isNotNull()
    return parsed.select(
        "file_id", "received_at", "record_no", "raw", "values.*"
    ).withColumn("accepted", accepted)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the file id, record number and raw text of each rejected line."""
    return lines.filter("NOT accepted").select("file_id", "record_no", "raw")


def get_latest_updates(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest accepted line for each combination of student and optional ``extra_keys`` columns."""
    columns = [
        column
        for column in (*RECENCY_COLUMNS, *ENROLMENT_COLUMNS)
        if column not in extra_keys
    ]
    latest = (
        lines.filter("accepted")
        .groupBy("id_minore", *extra_keys)
        .agg(F.max(struct(*columns)).alias("latest"))
    )
    return latest.select("id_minore", *extra_keys, "latest.*")


def add_upsert_outcome(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each student's ``outcome`` relative to the previous roster: inserted, updated or unchanged."""
    previous_enrolments = previous.select(
        "id_minore", struct(*ENROLMENT_COLUMNS).alias("before")
    )
    outcome = first_matching_case(
        {
            "inserted": col("before").isNull(),
            "updated": col("before") != struct(*ENROLMENT_COLUMNS),
        },
        "unchanged",
    )
    return (
        current.join(previous_enrolments, "id_minore", "left")
        .withColumn("outcome", outcome)
        .drop("before")
    )


def build_enrolment_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each student's year, grade and school over ``[valid_from, valid_to)`` ranges."""
    enrolment = struct(*ENROLMENT_COLUMNS)
    changed = ~enrolment.eqNullSafe(col("before"))
    updates = with_running_values(
        get_latest_updates(lines, "received_at").drop("file_id", "record_no"),
        ["id_minore"],
        ["received_at"],
        {"before": PreviousValue(enrolment)},
        {"version_no": RunningSum(changed.cast("int"))},
    )
    versions = updates.filter(changed).select(
        "id_minore",
        col("version_no").cast("int"),
        *ENROLMENT_COLUMNS,
        col("received_at").alias("valid_from"),
    )
    end_times = versions.selectExpr(
        "id_minore", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["id_minore", "version_no"], "left")


def join_enrolment_as_of(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Overwrite each event's year, grade and school with the student's latest upload as of ``round_time``.

    ``events`` must have an ``id``. Adds the matching upload's ``file_id``. Unmatched events get a null ``file_id``
    and keep their original values.
    """
    updates = get_latest_updates(lines, "received_at").select(
        "id_minore",
        col("received_at").alias("at"),
        struct("file_id", *ENROLMENT_COLUMNS).alias("update"),
    )
    timeline = with_running_values(
        union_by_name(
            events.withColumn("at", utc_timestamp(col("round_time"))), updates
        ),
        ["id_minore"],
        ["at", asc_nulls_first("id")],
        {"in_force": LastValue(col("update"))},
    )
    enriched = timeline.withColumns(
        {name: coalesce(f"in_force.{name}", name) for name in ENROLMENT_COLUMNS}
    )
    return enriched.filter("id IS NOT NULL").select(*events.columns, "in_force.file_id")
