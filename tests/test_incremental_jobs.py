"""Tests for incremental batch jobs, covering multiple batches, replayed input and recovery from interrupted runs."""

import pytest

from bookchit.catalog import get_expected_sql
from bookchit.operators.ledger import filter_by_period, payments
from bookchit.plans import ledger, roster
from bookchit.programme import Period
from bookchit.sources import quarantine, readers
from bookchit.sources.store import BatchLog
from tests.support import assert_matches_sql, assert_rows_equal, write_tables

# Synthetic inputs: a truncated page and a page with an element missing required fields.
MALFORMED_PAGES = [
    {
        "page_id": 1,
        "body": '{"transactions": [{"id": "A", "sender": "S", "tx-type": "pay", "round-time": 1},',
    },
    {
        "page_id": 2,
        "body": '{"transactions": [{"id": "B"}, {"id": "B", "sender": "S", "tx-type": "x", "round-time": 1}]}',
    },
]


def list_part_files(table_dir):
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("part-*")}


def test_page_merge_deduplicates_transactions_across_overlapping_batches(
    spark, awkward_rows, awkward_dir, tmp_path
):
    first_batch_dir = write_tables(
        tmp_path / "early",
        **awkward_rows | {"ledger_pages": sorted(awkward_rows["ledger_pages"])[:20]},
    )
    output_dir = str(tmp_path / "out")
    for data_dir in (first_batch_dir, awkward_dir, awkward_dir):
        merged_df = ledger.ledger_page_merge(spark, data_dir, output_dir)
    assert_matches_sql(merged_df, awkward_dir, get_expected_sql("ledger_page_merge"))
    stored_df = readers.scan_transactions(spark, f"{output_dir}/ledger_txns.parquet")
    one_day_df = filter_by_period(stored_df, Period.from_calendar("9/4/24", "9/5/24"))
    assert_rows_equal(
        one_day_df.select("id"),
        merged_df.filter("round_time BETWEEN 1725408000 AND 1725494399").select("id"),
    )
    assert (
        "PartitionFilters: [isnotnull(day"
        in one_day_df._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        "Exchange"
        not in payments(stored_df, "amount")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_malformed_pages_and_elements_are_quarantined_once(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", ledger_pages=MALFORMED_PAGES)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        assert_rows_equal(
            ledger.ledger_page_merge(spark, data_dir, output_dir).select(
                "id", "page_id"
            ),
            [("B", 2)],
        )
    assert_rows_equal(
        quarantine.unreadable_pages(spark, output_dir).read(),
        [MALFORMED_PAGES[0].values()],
    )
    assert_rows_equal(
        quarantine.rejected_elements(spark, output_dir)
        .read()
        .select("page_id", "element_no"),
        [(2, 1)],
    )
    ledger.ledger_page_ingest(spark, data_dir, output_dir)
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/unreadable_pages.parquet"),
        [MALFORMED_PAGES[0].values()],
    )


def test_refresh_overwrites_only_affected_partitions_and_recovers_from_interruption(
    spark, awkward_rows, awkward_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    output_dir = tmp_path / "out"
    totals_dir = output_dir / "daily_totals.parquet"
    ledger.daily_report_refresh(
        spark,
        write_tables(tmp_path / "early", **awkward_rows | {"ledger_pages": []}),
        str(output_dir),
    )
    initial_files = list_part_files(totals_dir)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(BatchLog, "append", raise_interrupted)
        ledger.daily_report_refresh(spark, awkward_dir, str(output_dir))
    ledger.daily_report_refresh(spark, awkward_dir, str(output_dir))
    refreshed_files = list_part_files(totals_dir)
    totals_df = ledger.daily_report_refresh(spark, awkward_dir, str(output_dir))
    assert_matches_sql(totals_df, awkward_dir, get_expected_sql("daily_report_refresh"))
    affected_partitions = {
        f"day={row.day}" for row in totals_df.collect() if row.late_payments
    }
    assert {
        name.split("/")[0] for name in refreshed_files - initial_files
    } == affected_partitions
    assert refreshed_files & initial_files
    assert list_part_files(totals_dir) == refreshed_files


def test_roster_upsert_handles_out_of_order_and_duplicate_uploads(
    spark, awkward_rows, awkward_dir, tmp_path
):
    files = sorted(awkward_rows["roster_files"], key=lambda file: file[1])
    output_dir = str(tmp_path / "out")
    for name, batch in {"newer": files[20:], "older": files[:25]}.items():
        current_df = roster.roster_upsert(
            spark,
            write_tables(tmp_path / name, **awkward_rows | {"roster_files": batch}),
            output_dir,
        )
    assert_matches_sql(current_df, awkward_dir, get_expected_sql("roster_upsert"))
    lines_df = roster.roster_file_ingest(spark, awkward_dir, output_dir)
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_lines.parquet")
    assert_rows_equal(quarantine.rejected_lines(spark, output_dir).read(), rejected_df)
    assert (
        rejected_df.count()
        + spark.read.parquet(f"{output_dir}/accepted_lines.parquet").count()
        == lines_df.count()
    )
