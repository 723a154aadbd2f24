"""Streaming results match batch results regardless of arrival order, micro-batch size and restarts."""

import random
from datetime import datetime, timedelta

import pytest

from bookchit.catalog import get_expected_sql, get_jobs
from bookchit.operators import joins
from bookchit.programme import DAY
from bookchit.sources import quarantine
from bookchit.sources.tables import load_tables
from bookchit.streaming import ledger, payments, scans
from bookchit.streaming.job import read_table_stream
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    make_payment,
    new_session_with_settings,
    voucher,
    write_tables,
)

EPOCH = datetime(1970, 1, 1)
STREAMING_JOBS = {
    name: job
    for name, job in get_jobs().items()
    if job.__module__.startswith("bookchit.streaming")
}
STREAMING_SOURCE_TABLES = (
    "ledger_txns",
    "ledger_pages",
    "voucher_scans",
    "till_entries",
    "payment_requests",
    "roster_files",
)


def simulate_mid_batch_crash(output_dir, batch_id):
    """Simulate a crash between a micro-batch's writes by deleting its latest _SUCCESS marker and its checkpoint commit."""
    max(
        output_dir.glob(f"**/batch={batch_id}/_SUCCESS"),
        key=lambda marker: marker.stat().st_mtime_ns,
    ).unlink()
    for commit_file in (output_dir / "progress" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_batch_result_after_out_of_order_data_restarts_and_crash(
    spark, awkward_rows, awkward_dir, tmp_path, side_by_side, name
):
    def check(name):
        rng = random.Random(name)
        output_dir = tmp_path / name / "out"
        static_tables = {
            table: rows
            for table, rows in awkward_rows.items()
            if table not in STREAMING_SOURCE_TABLES
        }
        data_dir = write_tables(tmp_path / name / "data", **static_tables)
        shuffled_tables = {
            table: rng.sample(awkward_rows[table], len(awkward_rows[table]))
            for table in STREAMING_SOURCE_TABLES
        }
        for batch_id in range(3):
            for table, rows in shuffled_tables.items():
                add_parquet_file(data_dir, table, rows[batch_id::3])
            result_df = STREAMING_JOBS[name](spark, data_dir, str(output_dir))
            if batch_id == 1:
                simulate_mid_batch_crash(output_dir, batch_id)
        assert_matches_sql(result_df, awkward_dir, get_expected_sql(name))

    side_by_side(check)


@pytest.fixture(scope="class")
def large_fixed_tables():
    """Treat static tables as large and only per-micro-batch data as small, as on a cluster."""

    def is_small(df):
        return any("micro-batch" in path for path in df.inputFiles())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "is_small", is_small)
        yield


@pytest.mark.usefixtures("large_fixed_tables")
class TestWithLargeFixedTables:
    @pytest.mark.parametrize("name", STREAMING_JOBS)
    def test_matches_batch_result(self, cluster_like, awkward_dir, side_by_side, name):
        def check(name):
            assert_matches_sql(
                STREAMING_JOBS[name](cluster_like, awkward_dir),
                awkward_dir,
                get_expected_sql(name),
            )

        side_by_side(check)


def test_late_scan_merges_two_visits_in_running_query(spark, tmp_path):
    start = datetime(2024, 9, 1)

    def make_scan(scan_id, seq, seconds):
        return (
            scan_id,
            seq,
            "SHOP",
            start + timedelta(seconds=seconds),
            "blob,MINE,1,1",
        )

    data_dir = write_tables(
        tmp_path / "data",
        voucher_scans=[
            make_scan(1, 0, 0),
            make_scan(2, 0, 1800),
            make_scan(3, 0, 2701),
        ],
    )
    job = scans.build_visits_job(
        read_table_stream(spark, data_dir, "voucher_scans"), str(tmp_path / "out")
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().count() == 3
        add_parquet_file(data_dir, "voucher_scans", [make_scan(1, 1, 900)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result().select("first_seen", "codes", "scans"),
        [(start, 3, 2), (start + timedelta(seconds=2701), 1, 1)],
    )


def test_late_confirmation_with_earlier_event_time_replaces_match(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    add_parquet_file(
        data_dir,
        "payment_requests",
        [
            (
                7,
                datetime(1970, 1, 1, 0, 0, 10, 900_000),
                "V",
                "pay",
                "V",
                "SHOP",
                5,
                1000,
            )
        ],
    )
    add_parquet_file(
        data_dir,
        "ledger_txns",
        [
            make_payment("last chance", "V", "SHOP", 5, 30),
            make_payment("too early", "V", "SHOP", 5, 9),
        ],
    )
    add_parquet_file(
        data_dir, "ledger_txns", [make_payment("prompt", "V", "SHOP", 5, 10)]
    )
    streams = (
        read_table_stream(spark, data_dir, name, files_per_batch=1)
        for name in ("payment_requests", "ledger_txns")
    )
    assert_rows_equal(
        payments.build_confirmations_job(*streams, str(tmp_path / "out")).catch_up(),
        [(7, True, "prompt", 0)],
    )


def one_scan(number, seconds):
    return {
        "voucher_scans": [
            (number, 0, "SHOP", EPOCH + timedelta(seconds=seconds), "blob,V,1,1")
        ]
    }


def one_payment(number, seconds):
    request = (
        number,
        EPOCH + timedelta(seconds=seconds - 5),
        "V",
        "pay",
        "V",
        "SHOP",
        5,
        1000,
    )
    return {
        "payment_requests": [request],
        "ledger_txns": [make_payment(f"T{number}", "V", "SHOP", 5, seconds)],
    }


@pytest.mark.parametrize(
    ("name", "rows_at", "keep"),
    [
        (
            "scan_sessions_stream",
            one_scan,
            lambda streams, _, output_dir: scans.build_visits_job(*streams, output_dir),
        ),
        (
            "request_confirmation_stream",
            one_payment,
            lambda streams, _, output_dir: payments.build_confirmations_job(
                *streams, output_dir
            ),
        ),
        (
            "voucher_balances_stream",
            one_payment,
            lambda streams, *args: ledger.build_voucher_balances_job(streams[1], *args),
        ),
    ],
)
def test_late_row_reads_only_its_day_partition_after_many_batches(
    spark, tmp_path, side_by_side, name, rows_at, keep
):
    def check(name, rows_at, keep):
        session = new_session_with_settings(
            spark, {"spark.sql.shuffle.partitions": "1"}
        )
        output_dir = tmp_path / name / "out"
        data_dir = write_tables(
            tmp_path / name / "data", issued_vouchers=[voucher("V")]
        )
        for day in range(33):
            for table_name, rows in rows_at(day, day * DAY + 5000).items():
                add_parquet_file(data_dir, table_name, rows)
        streams = [
            read_table_stream(session, data_dir, table_name, files_per_batch=1)
            for table_name in rows_at(0, 0)
        ]
        job = keep(
            streams, *load_tables(session, data_dir, "issued_vouchers"), str(output_dir)
        )
        job.start().awaitTermination()

        # Corrupt every Parquet file outside the late row's day partition so the batch fails if it reads any of them.
        file_backups = {
            file: file.read_bytes()
            for file in output_dir.rglob("*.parquet")
            if "/day=3/" not in str(file)
        }
        for file in file_backups:
            file.write_bytes(b"spoilt")
        late_rows = rows_at(100, 3 * DAY + 4999)
        on_time_rows = rows_at(101, 40 * DAY)
        for table_name in late_rows:
            add_parquet_file(
                data_dir, table_name, late_rows[table_name] + on_time_rows[table_name]
            )
        job.start().awaitTermination()
        for file, content in file_backups.items():
            file.write_bytes(content)
        assert (
            len(file_backups) > 32
            and assert_matches_sql(job.result(), data_dir, get_expected_sql(name)) > 0
        )

    side_by_side(check)


def test_malformed_page_is_quarantined_and_session_config_is_unchanged(spark, tmp_path):
    original_conf = spark.conf.getAll
    data_dir = write_tables(
        tmp_path / "data", ledger_pages=[{"page_id": 1, "body": "no JSON"}]
    )
    assert ledger.ledger_page_stream(spark, data_dir, str(tmp_path)).isEmpty()
    assert_rows_equal(
        quarantine.unreadable_pages(spark, str(tmp_path)).read(), [(1, "no JSON")]
    )
    assert spark.conf.getAll == original_conf
