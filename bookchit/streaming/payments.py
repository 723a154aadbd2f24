"""Streaming jobs over payment requests: till verdicts, confirmations and rejection burst alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
    window,
)

from bookchit.functions.times import second_floor
from bookchit.operators import ledger, policy, till
from bookchit.operators.confirmations import match_payments
from bookchit.operators.joins import prefilter_by_keys, filter_not_null
from bookchit.operators.rows import union_by_name
from bookchit.sources.daily import DailyTable
from bookchit.sources.store import BatchLog, KeyedTable
from bookchit.sources.tables import load_table
from bookchit.streaming.job import (
    StreamJob,
    read_table_stream,
    deduplicate_stream,
    merge_totals,
)
from bookchit.workspace import checkpoint, materialize, new_folder_path

_VERDICTS_SCHEMA = "request_id bigint, sender string, receiver string, amount bigint, fee bigint, verdict string"
_JOIN_KEYS = ["sender", "receiver", "amount", "fee"]
_REQUEST_COLUMNS = [*_JOIN_KEYS, "request_id", "sent_at"]
# Each event is either a request or a transaction; columns specific to the other type are null.
_EVENTS_SCHEMA = """
    sender string, receiver string, amount bigint, fee bigint,
    request_id bigint, sent_at bigint, round_time bigint, seq bigint, id string"""
_OUTCOMES_SCHEMA = "request_id bigint, txn_id string, delay_seconds bigint, seq bigint"
_WINDOW_COUNTS_SCHEMA = (
    "voucher_addr string, window_start timestamp_ntz, requests bigint, refused bigint"
)


def build_till_verdicts_job(
    entries: DataFrame, vouchers: DataFrame, folder: str
) -> StreamJob:
    """Build a job that appends a verdict per till entry. Funds are not checked: only the ledger has live balances."""
    verdicts = BatchLog(entries.sparkSession, f"{folder}/verdicts", _VERDICTS_SCHEMA)
    policies = vouchers.select(*policy.POLICY_COLUMNS)
    requests = till.parse_till_entries(entries).drop("entered_at", "note")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        verdicts.append(
            till.apply_spending_policy(
                batch_df, prefilter_by_keys(policies, "addr", batch_df, "sender")
            ),
            batch_id,
        )

    return StreamJob(
        deduplicate_stream(requests, "request_id"), folder, process_batch, verdicts.read
    )


def build_confirmations_job(
    requests: DataFrame, txns: DataFrame, folder: str, wait_seconds: int = 20
) -> StreamJob:
    """Build a job that finds each payment request's first matching transaction within ``wait_seconds``, if any.

    Either side may arrive arbitrarily late, so both go to an event log partitioned by day. New rows are joined to
    logged events on the join keys and a time range, and the earliest match is kept. A stream-stream join would instead
    produce every pair of request and transaction with the same keys.
    """
    event_time = coalesce("sent_at", "round_time")
    event_log = DailyTable(
        requests.sparkSession, f"{folder}/arrivals", _EVENTS_SCHEMA, event_time
    )
    earliest_first = [isnull("txn_id"), "delay_seconds", "seq", "txn_id"]
    outcomes = KeyedTable(
        requests.sparkSession,
        f"{folder}/outcomes",
        _OUTCOMES_SCHEMA,
        ["request_id"],
        earliest_first,
    )
    pay_requests = requests.filter("tx_type = 'pay'").withColumn(
        "sent_at", second_floor(col("submitted_at"))
    )
    events = union_by_name(
        pay_requests.select(*_REQUEST_COLUMNS),
        ledger.filter_complete_payments(txns).select(*_JOIN_KEYS, *ledger.LEDGER_ORDER),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_requests = materialize(
            filter_not_null(batch_df, "request_id")
            .select(*_REQUEST_COLUMNS)
            .distinct(),
            "new-requests",
        )
        prior_events = event_log.around(
            batch_df,
            event_time - wait_seconds,
            event_time + wait_seconds,
            _JOIN_KEYS,
            batch_id - 1,
        )
        matches = match_payments(
            new_requests,
            filter_not_null(union_by_name(batch_df, prior_events), "id"),
            _JOIN_KEYS,
            wait_seconds,
        )
        if batch_id > 0:
            prior_requests = filter_not_null(prior_events, "request_id").select(
                *_REQUEST_COLUMNS
            )
            late_matches = match_payments(
                prior_requests,
                filter_not_null(batch_df, "id"),
                _JOIN_KEYS,
                wait_seconds,
            ).filter("candidates > 0")
            earliest_match = F.min(struct(*earliest_first)).alias("best")
            matches = (
                union_by_name(matches, late_matches)
                .groupBy("request_id")
                .agg(earliest_match)
                .select("request_id", "best.*")
            )
        event_log.write(batch_df, batch_id)
        outcomes.upsert(matches, batch_id)

    def read_result() -> DataFrame:
        return outcomes.read().select(
            "request_id",
            isnotnull("txn_id").alias("confirmed"),
            "txn_id",
            "delay_seconds",
        )

    return StreamJob(events, folder, process_batch, read_result)


def build_rejection_alerts_job(
    requests: DataFrame,
    vouchers: DataFrame,
    folder: str,
    min_rejections: int = 5,
    length: str = "10 minutes",
    slide: str = "5 minutes",
) -> StreamJob:
    """Build a job that alerts when at least ``min_rejections`` requests violate a voucher's policy in a sliding window."""
    keys = ["voucher_addr", "window_start"]
    event_time = second_floor(col("window_start"))
    counts = DailyTable(
        requests.sparkSession,
        f"{folder}/window_counts",
        _WINDOW_COUNTS_SCHEMA,
        event_time,
        keys=keys,
    )
    alerts = KeyedTable(
        requests.sparkSession, f"{folder}/alerts", _WINDOW_COUNTS_SCHEMA, keys
    )
    policies = vouchers.select(*policy.POLICY_COLUMNS)
    voucher_requests = filter_not_null(requests, "voucher_addr").drop(
        "note", "error_message"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            policy.check_policy(
                batch_df, prefilter_by_keys(policies, "addr", batch_df, "voucher_addr")
            )
            .withColumn("window", window("submitted_at", length, slide))
            .groupBy("voucher_addr", col("window.start").alias("window_start"))
            .agg(count("*").alias("requests"), count("first_failure").alias("refused"))
        )
        updated_counts = checkpoint(
            merge_totals(
                counts, increments, batch_id, {"requests": F.sum, "refused": F.sum}
            )
        )
        counts.write(updated_counts, batch_id)
        alerts.upsert(updated_counts.filter(col("refused") >= min_rejections), batch_id)

    return StreamJob(
        deduplicate_stream(voucher_requests, "request_id"),
        folder,
        process_batch,
        alerts.read,
    )


def screen_purchase_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode, validate and policy-check the available till entries, and return all verdicts so far."""
    output = output or new_folder_path(spark, "till-stream")
    entries = read_table_stream(spark, data_dir, "till_entries")
    vouchers = load_table(spark, data_dir, "issued_vouchers")
    return build_till_verdicts_job(entries, vouchers, output).catch_up()


def request_confirmation_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match payment requests to ledger transactions and return whether each was confirmed in time."""
    output = output or new_folder_path(spark, "confirmation-stream")
    requests, txns = (
        read_table_stream(spark, data_dir, name)
        for name in ("payment_requests", "ledger_txns")
    )
    return build_confirmations_job(requests, txns, output).catch_up()


def rejection_burst_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return alerts for vouchers with five or more requests that violate the spending policy in a ten-minute window."""
    output = output or new_folder_path(spark, "alert-stream")
    requests = read_table_stream(spark, data_dir, "payment_requests")
    vouchers = load_table(spark, data_dir, "issued_vouchers")
    return build_rejection_alerts_job(requests, vouchers, output).catch_up()
