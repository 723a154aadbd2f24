"""Compute the reversals and additions that a delivered report needs after late transactions and roster uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, some, struct

from bookchit.functions.cases import first_matching_case
from bookchit.functions.numbers import zero_if_null, sum_where
from bookchit.operators import uploads
from bookchit.operators.joins import lookup, filter_not_null
from bookchit.operators.rows import union_by_name
from bookchit.operators.students import (
    ENROLMENT_COLUMNS,
    current_accounts,
    current_students,
)


def posting_corrections(
    delivered: DataFrame,
    late: DataFrame,
    registry: DataFrame,
    roster: DataFrame,
    upload_lines: DataFrame,
) -> DataFrame:
    """Return the postings whose row count differs between the delivered and corrected reports, with the reason.

    ``delivered`` and ``late`` are shop payments. The delivered report used every roster line; the corrected one uses
    each student's current enrolment. Neither report is built in full: only late payments and the payments of
    students whose bookings change are joined and aggregated.
    """
    bookings = lookup(
        _booking_multiplicities(roster, upload_lines),
        current_accounts(registry),
        "id_minore",
        "inner",
    )
    bookings = bookings.withColumnRenamed("addr", "sender")
    affected = union_by_name(
        lookup(
            delivered.withColumn("late", lit(False)),
            bookings.filter("before != after"),
            "sender",
            "inner",
        ),
        lookup(
            late.withColumn("late", lit(True)),
            bookings.filter("after > 0"),
            "sender",
            "inner",
        ),
    )
    posting_keys = (
        "id",
        "id_minore",
        "anno_scolastico",
        "codice_scuola",
        "classe",
        "receiver",
        "amount",
    )
    reason = first_matching_case(
        {"late_payment": some("late"), "new_student": some("new")}, "roster_change"
    )
    n_delivered = sum_where(~col("late"), "before")
    n_corrected = F.sum("after")
    return (
        affected.groupBy(*posting_keys)
        .agg(
            n_delivered.alias("n_delivered"),
            n_corrected.alias("n_corrected"),
            (zero_if_null("amount") * (n_corrected - n_delivered)).alias(
                "amount_change"
            ),
            reason.alias("reason"),
        )
        .withColumnsRenamed(
            {
                "id": "numero_transazione",
                "receiver": "codice_libraio",
                "amount": "importo_transazione",
            }
        )
    )


def _booking_multiplicities(roster: DataFrame, upload_lines: DataFrame) -> DataFrame:
    """Count how many times a payment is booked to each student enrolment ``before`` and ``after`` the uploads."""
    roster_enrolments = current_students(roster).select(
        "id_minore", struct(*ENROLMENT_COLUMNS).alias("listed")
    )
    updates = uploads.get_latest_updates(upload_lines).select(
        "id_minore", struct(*ENROLMENT_COLUMNS).alias("uploaded")
    )
    current = roster_enrolments.join(updates, "id_minore", "full").withColumn(
        "now", coalesce("uploaded", "listed")
    )
    current = current.select("id_minore", "now.*", isnull("listed").alias("new"))
    return (
        union_by_name(
            filter_not_null(roster, "id_minore").select(
                "line_no", "id_minore", *ENROLMENT_COLUMNS
            ),
            current,
        )
        .groupBy("id_minore", *ENROLMENT_COLUMNS)
        .agg(
            count("line_no").alias("before"),
            count("new").alias("after"),
            some("new").alias("new"),
        )
    )
