"""Jobs that maintain the roster and the account registry."""

from pyspark.sql import DataFrame, SparkSession

from bookchit.operators import networks, students, uploads
from bookchit.programme import COUNCIL, MASTER
from bookchit.schemas import UPLOADED_ENROLMENT_SCHEMA
from bookchit.sources import quarantine, writers
from bookchit.sources.store import KeyedTable
from bookchit.sources.tables import load_table, load_tables
from bookchit.workspace import checkpoint, new_folder_path, scratch_scope


def roster_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse school uploads into typed rows, quarantine invalid lines, and return each line's validation result."""
    output = output or new_folder_path(spark, "roster-ingest")
    lines = checkpoint(
        uploads.parse_upload_lines(load_table(spark, data_dir, "roster_files"))
    )
    writers.write_table(
        lines.filter("accepted").drop("raw", "n_fields", "accepted"),
        output,
        "accepted_lines",
    )
    writers.write_table(uploads.rejected_lines(lines), output, "rejected_lines")
    return lines.drop("received_at", "raw")


def open_roster_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the roster maintained by :func:`roster_upsert`. The latest upload wins, regardless of processing order."""
    return KeyedTable(
        spark,
        f"{folder}/roster",
        UPLOADED_ENROLMENT_SCHEMA,
        ["id_minore"],
        uploads.latest_first_order(),
    )


@scratch_scope()
def roster_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert school uploads into the stored roster and compare each student's record with the initial snapshot.

    The first run initialises the store in ``output`` from the council's roster. Duplicate and out-of-order uploads
    are supported.
    """
    output = output or new_folder_path(spark, "roster-upsert")
    roster, roster_files = load_tables(spark, data_dir, "roster", "roster_files")
    store = open_roster_table(spark, output)
    if not store.exists():
        store.upsert(students.current_students(roster))
    lines = checkpoint(uploads.parse_upload_lines(roster_files))
    quarantine.quarantine_lines(lines, output)
    store.upsert(uploads.get_latest_updates(lines))
    return uploads.add_upsert_outcome(
        store.read().drop("received_at", "record_no"), store.read(as_of=0)
    )


@scratch_scope()
def roster_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of each student's year, grade and school for point-in-time lookups on payments."""
    output = output or new_folder_path(spark, "roster-history")
    history = uploads.build_enrolment_history(
        uploads.parse_upload_lines(load_table(spark, data_dir, "roster_files"))
    )
    return writers.write_table(history, output, "roster_history")


def registry_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated registry with each student's latest address, in order of first appearance."""
    output = output or new_folder_path(spark, "registry")
    compacted = students.compact_registry(
        load_table(spark, data_dir, "student_accounts")
    )
    writers.write_student_registry(compacted, output)
    return compacted


def roster_registry_conflicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    master: str = MASTER,
    council: str = COUNCIL,
) -> DataFrame:
    """Write a pre-run report of students whose records would cause dropped, duplicated or misattributed payments."""
    output = output or new_folder_path(spark, "conflicts")
    conflicts = students.find_record_conflicts(
        *load_tables(spark, data_dir, "roster", "student_accounts", "shops"),
        master,
        council,
    )
    return writers.write_table(conflicts, output, "conflicts")


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students whose registry records are linked by shared addresses and must be corrected together."""
    return networks.cluster_identities(load_table(spark, data_dir, "student_accounts"))
