"""Tests that readers never silently drop data. The corrupt files used here are synthetic."""

import gzip
import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from bookchit import cli
from bookchit.plans.balances import account_balances
from bookchit.plans.ledger import ledger_page_merge
from bookchit.schemas import FLAT_TRANSACTION_SCHEMA
from bookchit.sources import folders, readers
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    make_payment,
    payload,
    voucher,
    write_tables,
)

VALID_ELEMENT = {"id": "T", "sender": "S", "tx-type": "pay", "round-time": 1}


@pytest.mark.parametrize("numbers", [(1, 2), (0, 1), (0, 2)])
def test_batch_partitioned_export_is_not_treated_as_stored_ledger(
    spark, tmp_path, numbers
):
    first_txn = make_payment("1", "X", "V", 100, 0)
    second_txn = make_payment("2", "X", "V", 5, 0)
    for batch_id, rows in zip(
        numbers, ([first_txn], [first_txn, second_txn]), strict=True
    ):
        partition_dir = tmp_path / "ledger_txns.parquet" / f"batch={batch_id}"
        partition_dir.mkdir(parents=True)
        pq.write_table(
            make_arrow_table("ledger_txns", rows), partition_dir / "part-0.parquet"
        )
        (partition_dir / "_SUCCESS").touch()
    assert (
        account_balances(spark, str(tmp_path)).filter("addr = 'V'").first().balance
        == 105
    )
    with pytest.raises(ValueError, match="no stored ledger"):
        ledger_page_merge(spark, write_tables(tmp_path / "other"), str(tmp_path))


def test_rejects_stored_ledger_with_missing_batch(spark, tmp_path):
    ledger_page_merge(
        spark,
        write_tables(
            tmp_path / "data", ledger_txns=[make_payment("1", "X", "V", 100, 0)]
        ),
        str(tmp_path),
    )
    (tmp_path / "ledger_txns.parquet" / "batch=0" / "_SUCCESS").unlink()
    with pytest.raises(ValueError, match="batch 0 is missing"):
        account_balances(spark, str(tmp_path))


def test_rejects_table_with_missing_columns(spark, tmp_path):
    pq.write_table(
        make_arrow_table(FLAT_TRANSACTION_SCHEMA, [("1", "X", "pay")]),
        tmp_path / "ledger_txns.parquet",
    )
    with pytest.raises(ValueError, match="it lacks note, payment_transaction"):
        account_balances(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("reader", "line", "complaint"),
    [
        (readers.scan_roster, "2122,101,1A,2000", "a grade is not a whole number: 1A"),
        (
            readers.scan_roster,
            "2122,101,1,20 00",
            "a school is not a whole number: 20 00",
        ),
        (
            readers.scan_roster,
            "2122,1o1,1,2000",
            "a student id is not a whole number: 1o1",
        ),
        (
            readers.scan_tariffs,
            "2122,first,23.14",
            "a grade is not a whole number: first",
        ),
    ],
)
def test_malformed_integer_raises_error(spark, tmp_path, reader, line, complaint):
    (tmp_path / "list.csv").write_text(f"header\n2122,,,\n{line}\n")
    with pytest.raises(SparkRuntimeException, match=complaint):
        reader(spark, str(tmp_path / "list.csv")).collect()


def test_incomplete_transaction_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "page.json").write_text(
        json.dumps({"transactions": [VALID_ELEMENT, {"id": "no sender"}]})
    )
    with pytest.raises(
        SparkRuntimeException, match="incomplete transaction in ledger page: page.json"
    ):
        readers.scan_transactions(spark, str(tmp_path / "page.json")).collect()


def test_invalid_pages_and_transactions_can_be_quarantined(spark, tmp_path):
    pages_dir = tmp_path / "saved pages.json"
    (pages_dir / "a folder").mkdir(parents=True)
    (pages_dir / "good.json.gz").write_bytes(
        gzip.compress(
            json.dumps({"transactions": [VALID_ELEMENT, {"id": "U"}]}).encode()
        )
    )
    for name, body in {
        "cut+off 1%.json": '{"transactions": [',
        "empty.json": "",
        "_SUCCESS": "",
    }.items():
        (pages_dir / name).write_text(body)
    assert_rows_equal(
        readers.scan_transactions(
            spark, str(pages_dir), set_aside=str(tmp_path)
        ).select("id"),
        [("T",)],
    )
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_pages.parquet")
    assert_rows_equal(
        unreadable_df, [("cut+off 1%.json", '{"transactions": ['), ("empty.json", "")]
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_elements.parquet")
    assert_rows_equal(
        rejected_df.select("page_id", "element_no", "id"), [("good.json.gz", 2, "U")]
    )
    with pytest.raises(FileNotFoundError):
        readers.scan_transactions(spark, f"{tmp_path}/absent/*.json")


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for name in ("a b.txt", "c.txt"):
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, 901))
        )
    lines = (
        folders.read_text_files(
            folders.list_files(spark, str(tmp_path)), block_bytes=3000
        )
        .lines.drop("crlf")
        .collect()
    )
    assert len(lines) == 1800 and all(
        raw == f"{name} {line_no}" for name, line_no, raw in lines
    )


def test_verify_command_checks_each_line_in_scan_directory(spark, tmp_path):
    issued = voucher("V")
    scans_dir = tmp_path / "scans"
    payloads = [
        payload(issued),
        "",
        payload((*issued[:4], b"x", issued[5], b"y")),
        payload(voucher("v")),
        " junk",
    ]
    scans_dir.mkdir()
    (scans_dir / "till.txt").write_bytes(
        "\r\n".join(payloads).encode() + b"\n\xff\xfe,\xff,1,1"
    )
    (scans_dir / "empty.txt").touch()
    vouchers_path = f"{write_tables(tmp_path / 'data', issued_vouchers=[issued])}/issued_vouchers.parquet"
    cli.main(
        [
            "verify",
            f"--folder={scans_dir}",
            f"--vouchers={vouchers_path}",
            f"--output={tmp_path}",
        ]
    )
    expected_unmatched = [
        (3, "mismatch", "program,sigkey"),
        (4, "unknown", None),
        *((n, "malformed", None) for n in (5, 6)),
    ]
    verified_df, unmatched_df = (
        spark.read.parquet(f"{tmp_path}/{name}_lines.parquet")
        for name in ("verified", "unmatched")
    )
    assert_rows_equal(
        verified_df.select("line_no", "status", "differs"),
        [(1, "match", None), *expected_unmatched],
    )
    assert_rows_equal(
        unmatched_df.filter("line_no < 6").select("file_name", "raw"),
        [("till.txt", raw) for raw in payloads[2:]],
    )
