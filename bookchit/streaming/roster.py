"""Streaming upserts of student enrolments and entitlements from the roster files that schools upload."""

from pyspark.sql import DataFrame, SparkSession

from bookchit.operators import uploads
from bookchit.operators.students import add_entitlements
from bookchit.schemas import UPLOADED_ENROLMENT_SCHEMA
from bookchit.sources import quarantine
from bookchit.sources.store import KeyedTable
from bookchit.sources.tables import load_table
from bookchit.streaming.job import StreamJob, read_table_stream
from bookchit.workspace import new_folder_path


def build_enrolments_job(
    files: DataFrame, tariffs: DataFrame, folder: str
) -> StreamJob:
    """Build a job that upserts enrolments and quarantines invalid lines. Late files never overwrite newer data."""
    schema = f"{UPLOADED_ENROLMENT_SCHEMA}, entitlement bigint"
    students = KeyedTable(
        files.sparkSession,
        f"{folder}/students",
        schema,
        ["id_minore"],
        uploads.latest_first_order(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.quarantine_lines(batch_df, folder, batch_id)
        students.upsert(
            add_entitlements(uploads.get_latest_updates(batch_df), tariffs), batch_id
        )

    def read_result() -> DataFrame:
        return students.read().drop("received_at", "record_no")

    return StreamJob(
        uploads.parse_upload_lines(files), folder, process_batch, read_result
    )


def roster_upsert_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the available roster files, in any arrival order, and return each student's current enrolment."""
    output = output or new_folder_path(spark, "roster-stream")
    files = read_table_stream(spark, data_dir, "roster_files")
    tariffs = load_table(spark, data_dir, "tariffs")
    return build_enrolments_job(files, tariffs, output).catch_up()
