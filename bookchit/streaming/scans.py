"""Incremental sessionisation of scans into visits, keyed by shop and voucher and split by an inactivity gap.

Spark's session windows need a watermark, which would drop late scans, and they sort a voucher's scans in one task.
Instead, scanned codes are logged and each micro-batch recomputes only the visits that its codes could extend or merge.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, when

from bookchit.functions.cases import holds
from bookchit.functions.times import second_floor, seconds_interval
from bookchit.operators.ordered import LastValue, PreviousValue, with_running_values
from bookchit.operators.vouchers import split_payload_fields
from bookchit.sources.daily import DailyTable
from bookchit.streaming.job import StreamJob, read_table_stream
from bookchit.workspace import checkpoint, materialize, new_folder_path

SESSION_GAP_SECONDS = 900
_SESSION_KEYS = ["shop", "addr"]
_CODES_SCHEMA = (
    "shop string, addr string, seen_at timestamp_ntz, scan_id bigint, seq bigint"
)
_VISITS_SCHEMA = "shop string, addr string, first_seen timestamp_ntz, last_seen timestamp_ntz, codes bigint, scans bigint"


def extract_voucher_codes(scans: DataFrame) -> DataFrame:
    """Filter to scanned codes with a shop and all four voucher payload fields, and extract the voucher ``addr``."""
    _, addr, _, fee = split_payload_fields(col("payload"))
    valid_scans = scans.filter(isnotnull("shop") & fee.isNotNull())
    return valid_scans.select("shop", addr.alias("addr"), "seen_at", "scan_id", "seq")


def sessionise_visits(
    codes: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group codes into visits, starting a new visit after more than ``gap_seconds`` of inactivity."""
    seen_at = col("seen_at")
    is_same_visit = holds(seen_at <= col("seen_before") + seconds_interval(gap_seconds))
    sessionised_codes = with_running_values(
        codes.distinct(),
        _SESSION_KEYS,
        ["seen_at", "scan_id", "seq"],
        {"seen_before": PreviousValue(seen_at)},
        {"first_seen": LastValue(when(~is_same_visit, seen_at))},
    )
    return sessionised_codes.groupBy(*_SESSION_KEYS, "first_seen").agg(
        F.max(seen_at).alias("last_seen"),
        count("*").alias("codes"),
        count_distinct("scan_id").alias("scans"),
    )


def build_visits_job(
    scans: DataFrame, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> StreamJob:
    """Build a job that sessionises incoming scans into visits, including visits that are still open."""
    event_time, start_time, end_time = (
        second_floor(col(name)) for name in ("seen_at", "first_seen", "last_seen")
    )
    code_log = DailyTable(
        scans.sparkSession, f"{folder}/codes", _CODES_SCHEMA, event_time
    )
    visits = DailyTable(
        scans.sparkSession,
        f"{folder}/visits",
        _VISITS_SCHEMA,
        start_time,
        end_time,
        keys=[*_SESSION_KEYS, "first_seen"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        code_log.write(batch_df, batch_id)
        if batch_id == 0:
            visits.write(sessionise_visits(batch_df, gap_seconds), batch_id)
            return
        affected_visits = visits.around(
            batch_df,
            event_time - gap_seconds,
            event_time + gap_seconds,
            _SESSION_KEYS,
            batch_id - 1,
        )
        affected_visits = materialize(affected_visits.distinct(), "touched-visits")
        codes = batch_df.unionByName(
            code_log.around(
                affected_visits, start_time, end_time, _SESSION_KEYS, batch_id - 1
            )
        )
        visits.write(
            checkpoint(sessionise_visits(codes, gap_seconds)),
            batch_id,
            replaces=affected_visits,
        )

    return StreamJob(extract_voucher_codes(scans), folder, process_batch, visits.read)


def scan_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise the available scans into visits per voucher and shop, using a fifteen-minute inactivity gap."""
    output = output or new_folder_path(spark, "visit-stream")
    return build_visits_job(
        read_table_stream(spark, data_dir, "voucher_scans"), output
    ).catch_up()
