"""Students, accounts and entitlements, derived from files in which the latest record per key takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, min_by, struct, when

from bookchit.functions.numbers import to_micro
from bookchit.operators.joins import broadcast_if_small, lookup, filter_not_null
from bookchit.operators.ledger import flag_shop
from bookchit.operators.ordered import with_row_number
from bookchit.operators.rows import explode_structs, latest_per_key, make_struct
from bookchit.programme import COUNCIL, MASTER, RESERVE

ENROLMENT_COLUMNS = ("anno_scolastico", "classe", "codice_scuola")


def current_students(roster: DataFrame) -> DataFrame:
    """Return the year, grade and school from the latest roster record per ``id_minore``, plus ``first_line``."""
    return latest_per_key(roster, "id_minore", ENROLMENT_COLUMNS)


def count_students(roster: DataFrame) -> int:
    """Count the distinct students in a roster, which is the number of accounts required."""
    return roster.agg(count_distinct("id_minore")).first()[0]


def current_accounts(registry: DataFrame) -> DataFrame:
    """Return ``id_minore`` and the nullable ``addr`` from each student's latest registry record."""
    return latest_per_key(registry, "stud_id", ["addr"]).select(
        col("stud_id").alias("id_minore"), "addr"
    )


def join_student_accounts(roster: DataFrame, registry: DataFrame) -> DataFrame:
    """Left-join enrolled students to their current ``addr``, which is null if they have no account."""
    return current_students(roster).join(
        current_accounts(registry), "id_minore", "left"
    )


def resolve_account_owners(roster: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve each ``addr`` to one enrolled student, choosing the lowest id if the address is shared."""
    return (
        filter_not_null(join_student_accounts(roster, registry), "addr")
        .groupBy("addr")
        .agg(
            F.min("id_minore").alias("id_minore"),
            *(
                min_by(column, "id_minore").alias(column)
                for column in ENROLMENT_COLUMNS
            ),
        )
    )


def add_student_ordinal(students: DataFrame) -> DataFrame:
    """Add a 1-based ``student_no``, ordered by each student's first appearance in the source file."""
    return with_row_number(students, ["first_line"], "student_no")


def add_entitlements(students: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add ``entitlement`` from the latest tariff record for each row's grade, regardless of school year.

    The value is null if the grade has no tariff or the latest amount is not numeric.
    """
    latest_tariffs = latest_per_key(tariffs, "classe", ["importo"])
    entitlements = latest_tariffs.select(
        "classe", to_micro(col("importo")).alias("entitlement")
    )
    return lookup(students, broadcast_if_small(entitlements), "classe")


def compute_budget_by_class(roster: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Compute the student count, total voucher value and required funding per school and grade."""
    class_sizes = (
        current_students(roster)
        .groupBy("codice_scuola", "classe")
        .agg(F.count("*").alias("students"))
    )
    return add_entitlements(class_sizes, tariffs).withColumns(
        {
            "voucher_total": col("students") * col("entitlement"),
            "funding_total": col("students") * (col("entitlement") + RESERVE),
        }
    )


def compact_registry(registry: DataFrame) -> DataFrame:
    """Deduplicate the registry to each student's latest address, numbered in order of first appearance."""
    counts = F.count("*").alias("n_lines"), count_distinct("addr").alias("n_addresses")
    compacted = add_student_ordinal(
        latest_per_key(registry, "stud_id", ["addr"], *counts)
    )
    return compacted.select("stud_id", "student_no", "addr", "n_lines", "n_addresses")


def find_record_conflicts(
    roster: DataFrame,
    registry: DataFrame,
    shops: DataFrame,
    master: str = MASTER,
    council: str = COUNCIL,
) -> DataFrame:
    """Return one row per student and ``problem`` that would drop, duplicate or misassign payments, with count ``n``."""
    enrolled = (
        filter_not_null(roster, "id_minore")
        .groupBy("id_minore")
        .agg(
            F.count("*").alias("lines"),
            count_distinct(struct(*ENROLMENT_COLUMNS)).alias("versions"),
        )
    )
    registered = latest_per_key(
        registry, "stud_id", ["addr"], count_distinct("addr").alias("addresses")
    )
    shared_addresses = (
        current_accounts(registry)
        .groupBy("addr")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    students = enrolled.join(
        registered.withColumnRenamed("stud_id", "id_minore"), "id_minore", "full"
    )
    students = flag_shop(
        lookup(students, shared_addresses, "addr"), shops, "addr", "is_shop"
    )
    checks = {
        "repeated_on_roster": when(col("lines") > 1, col("lines")),
        "conflicting_roster": when(col("versions") > 1, col("versions")),
        "no_account": when(col("lines").isNotNull() & col("addr").isNull(), 1),
        "not_on_roster": when(col("lines").isNull(), 1),
        "changed_address": when(col("addresses") > 1, col("addresses")),
        "shared_address": col("holders"),
        "foreign_address": when(col("is_shop") | col("addr").isin(master, council), 1),
    }
    findings = explode_structs(
        *(
            make_struct(problem=lit(name), n=count.cast("bigint"))
            for name, count in checks.items()
        )
    )
    return filter_not_null(students.select("id_minore", findings), "n")
