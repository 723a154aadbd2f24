"""End-to-end tests for the reporting pipeline, with hand-computed expected results."""

import json
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import SparkRuntimeException

from bookchit import cli
from bookchit.catalog import get_expected_sql
from bookchit.operators import reports
from bookchit.plans.reporting import (
    ReportInputs,
    run_accounting_summary,
    run_redemption_reports,
    shop_payment_extracts,
)
from bookchit.programme import AUTUMN_TERM, Period
from bookchit.sources import readers
from bookchit.sources.tables import load_tables
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    connect_duckdb,
    make_payment,
    capture_planned_shuffles,
    get_sample_data_dir,
    write_tables,
)

NEW_YEAR = Period(date(2024, 1, 1), date(2024, 1, 2))
MIDNIGHT = 1_704_067_200
LIST_HEADER = "ANNO_SCOLASTICO,ID_MINORE,CLASSE,CODICE_SCUOLA,NUMERO_TRANSAZIONE,DATA_TRANSAZIONE,IMPORTO_TRANSAZIONE"
SUMMARY_HEADER = "ANNO_SCOLASTICO,CODICE_LIBRAIO,CODICE_SCUOLA,CLASSE,IMPORTO_TRANSAZIONE,NUMERO_TRANSAZIONE"
TRANSACTIONS = [
    ("TX01", "pay", "STU101", "SHOP0", 6, 7),
    ("TX02", "pay", "STU101", "SHOP0", 8, 3600),
    ("TX03", "pay", "STU103", "SHOP1", 5, 0),
    ("TX04", "pay", "COUNCIL", "SHOP0", 110_000, 10),
    ("TX05", "axfer", "SHOP0", None, None, 20),
    ("TX06", "pay", "STU666", "SHOP0", 9, 30),
    ("TX07", "pay", "STU199", "SHOP1", 4, 40),
    ("TX08", "pay", "SHOP0", "COUNCIL", 14, 50),
    ("TX09", "pay", "STU102", "SHOP1", 3, 86_400),
    ("TX10", "pay", "STU102", "SHOP10", 2, 60),
    ("TX11", "pay", "SHOP0", "SHOP1", 1, 70),
]


@pytest.fixture
def inputs(tmp_path):
    elements = [
        {
            "id": txn_id,
            "tx-type": txn_type,
            "sender": sender,
            "round-time": 1_704_067_200 + offset_seconds,
        }
        | (
            {"payment-transaction": {"amount": amount, "receiver": receiver}}
            if txn_type == "pay"
            else {}
        )
        for txn_id, txn_type, sender, receiver, amount, offset_seconds in TRANSACTIONS
    ]
    # The private keys and mnemonics are dummy values.
    registry = ["Stud_ID,Addr,Pvt_key,Mnemonic", "101,OLD,fake,fake"] + [
        f"{n},STU{n},fake,fake words" for n in (101, 102, 103, 104, 199)
    ]
    roster = [
        LIST_HEADER,
        "2122,101,1,2000",
        "2122,104,9,2003",
        "2122,102,2,2000",
        "2122,103,3,2003,stale,stale,9",
    ]
    files = {
        "first.json": json.dumps({"transactions": elements[:7]}, indent=1),
        "overlapping.json": json.dumps({"transactions": elements[1:]}),
        "empty.json": '{"transactions": []}',
        "shops.csv": "Addr,Pvt_key\r\r\nSHOP0,fake\r\r\nSHOP1,fake\r\r\n",
        "registry.csv": "\r\r\n".join(registry),
        "roster.csv": "\r\n".join(roster),
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    return ReportInputs(
        *(
            str(tmp_path / name)
            for name in ("*.json", "shops.csv", "registry.csv", "roster.csv")
        )
    )


def as_text(row):
    return ["" if value is None else str(value) for value in row]


def read_csv_lines(csv_dir):
    header, rows = read_csv_rows(csv_dir)
    return [",".join(row) for row in (header, *rows)]


def test_writes_reports_and_overwrites_them_on_rerun(spark, inputs, tmp_path):
    output_dir = tmp_path / "out"
    run_redemption_reports(spark, inputs, NEW_YEAR, str(output_dir))
    assert sorted(read_csv_lines(output_dir / "voucher_list.csv")) == [
        "2122,101,1,2000,TX01,Mon Jan  1 00:00:07 2024,6",
        "2122,101,1,2000,TX02,Mon Jan  1 01:00:00 2024,8",
        "2122,103,3,2003,TX03,Mon Jan  1 00:00:00 2024,5",
        LIST_HEADER,
    ]
    assert read_csv_lines(output_dir / "accounting_summary.csv") == [
        SUMMARY_HEADER,
        "2122,SHOP0,2000,1,6,TX01",
        "2122,SHOP0,2000,1,8,TX02",
        "2122,SHOP1,2003,3,5,TX03",
    ]
    for shop, txn_ids in {
        "SHOP0": ["TX01", "TX02", "TX06", "TX08", "TX11"],
        "SHOP1": ["TX03", "TX07", "TX11"],
    }.items():
        header, rows = read_csv_rows(output_dir / "shop_extracts.csv" / f"shop={shop}")
        assert (header, sorted(row[1] for row in rows)) == (
            ["sender", "id", "amount", "receiver", "date"],
            txn_ids,
        )

    (output_dir / "notes.txt").write_text("the accountant's own file")
    run_redemption_reports(
        spark, inputs, Period(date(2030, 1, 1), date(2030, 1, 2)), str(output_dir)
    )
    assert read_csv_lines(output_dir / "voucher_list.csv") == [LIST_HEADER]
    assert read_csv_lines(output_dir / "accounting_summary.csv") == [SUMMARY_HEADER]
    assert not list((output_dir / "shop_extracts.csv").glob("shop=*"))
    assert (output_dir / "notes.txt").exists()


def test_cli_applies_council_and_time_zone_options(spark, inputs, tmp_path):
    path_args = [f"--{name}={path}" for name, path in vars(inputs).items()]
    options = [
        "--period",
        "1/1/24",
        "2024-01-02",
        "--council=STU101",
        "--time-zone=Europe/Rome",
        "--forms-only",
    ]
    cli.main(["report", *path_args, *options, f"--output={tmp_path}/out"])
    assert read_csv_lines(tmp_path / "out" / "voucher_list.csv")[1:] == [
        "2122,103,3,2003,TX03,Mon Jan  1 01:00:00 2024,5"
    ]
    assert not (tmp_path / "out" / "shop_extracts.csv").exists()


def test_summary_is_sorted_across_part_files(cluster_like, awkward_dir, tmp_path):
    forms = run_accounting_summary(
        cluster_like,
        ReportInputs.in_folder(awkward_dir),
        "9/1/24",
        "11/1/24",
        str(tmp_path),
    )
    expected_rows = [
        as_text(row[1:]) for row in sorted(forms.accounting_summary.collect())
    ]
    assert len(list((tmp_path / "accounting_summary.csv").glob("part-*"))) > 1
    assert read_csv_rows(tmp_path / "accounting_summary.csv")[1] == expected_rows
    assert sorted(
        row[4] for row in read_csv_rows(tmp_path / "voucher_list.csv")[1]
    ) == sorted(row[5] for row in expected_rows)


def test_shop_partitions_match_returned_extracts(cluster_like, awkward_dir, tmp_path):
    extracts = shop_payment_extracts(cluster_like, awkward_dir, str(tmp_path))
    partition_dirs = (tmp_path / "shop_extracts.csv").glob("shop=*")
    written_rows = [
        [unquote(path.name.removeprefix("shop=")), *row]
        for path in partition_dirs
        for row in read_csv_rows(path)[1]
    ]
    assert_rows_equal(written_rows, map(as_text, extracts.collect()))


def run_sample_report(spark, base_dir, txns):
    """Run the reports on synthetic data for two shops and two students, one with a duplicate roster entry."""
    data_dir = write_tables(
        base_dir / "data",
        ledger_txns=txns,
        shops=[
            {"addr": addr, "line_no": i}
            for i, addr in enumerate(["SHOP0", "SHOP1", "SHOP1", None])
        ],
        student_accounts=[
            {"line_no": i, "stud_id": i, "addr": addr}
            for i, addr in enumerate(["A", "B", None])
        ],
        roster=[
            {"line_no": i, "id_minore": student_id}
            for i, student_id in enumerate([0, 1, 1, 2, None])
        ],
    )
    return run_redemption_reports(
        spark, ReportInputs.in_folder(data_dir), NEW_YEAR, str(base_dir / "out")
    )


def test_single_shuffle_deduplicates_and_partitions_extracts(cluster_like, tmp_path):
    txns = [make_payment("t1", "A", "SHOP0", 5, MIDNIGHT)]
    plans = capture_planned_shuffles(
        lambda: run_sample_report(cluster_like, tmp_path, txns).voucher_list
    )
    assert (
        len(
            [columns for plan in plans for columns in plan if {"id", "shop"} <= columns]
        )
        == 1
    )


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_reports_handle_duplicates_nulls_and_shared_ids(request, session, tmp_path):
    txns = [
        *[make_payment("t1", "A", "SHOP0", 5, MIDNIGHT)] * 40,
        make_payment("t1", "A", "SHOP0", 6, MIDNIGHT),
        *[make_payment(None, "A", "SHOP1", None, MIDNIGHT)] * 2,
        make_payment("t2", "B", "SHOP1", 7, MIDNIGHT),
        *[make_payment("t3", None, "SHOP0", 8, MIDNIGHT)] * 2,
        make_payment("t4", "SHOP0", "SHOP1", 9, MIDNIGHT),
        make_payment("t5", "SHOP0", None, 1, MIDNIGHT),
        make_payment("", "", "SHOP1", 2, MIDNIGHT),
        make_payment("t6", "A", "SHOP0", 3, None),
    ]
    forms = run_sample_report(request.getfixturevalue(session), tmp_path, txns)
    voucher_list = forms.voucher_list.select(
        "id_minore", "numero_transazione", "importo_transazione"
    )
    assert_rows_equal(
        voucher_list,
        [(0, "t1", 5), (0, "t1", 6), (0, None, None), (1, "t2", 7), (1, "t2", 7)],
    )
    expected_extracts = {
        "SHOP0": [
            "A,t1,5,SHOP0",
            "A,t1,6,SHOP0",
            ",t3,8,SHOP0",
            "SHOP0,t4,9,SHOP1",
            "SHOP0,t5,1,",
        ],
        "SHOP1": ["A,,,SHOP1", "B,t2,7,SHOP1", "SHOP0,t4,9,SHOP1", ",,2,SHOP1"],
    }
    for shop, lines in expected_extracts.items():
        _, rows = read_csv_rows(tmp_path / "out" / "shop_extracts.csv" / f"shop={shop}")
        assert sorted(",".join(row[:4]) for row in rows) == sorted(lines)


def test_skewed_shop_and_sender_are_split_across_files(cluster_like, tmp_path):
    skewed_txns = [make_payment(f"t{i}", "A", "SHOP0", 5, MIDNIGHT) for i in range(100)]
    run_sample_report(
        cluster_like,
        tmp_path,
        [*skewed_txns, *skewed_txns, make_payment("quiet", "B", "SHOP1", 5, MIDNIGHT)],
    )
    extracts_dir = tmp_path / "out" / "shop_extracts.csv"
    assert sorted(
        row[1] for row in read_csv_rows(extracts_dir / "shop=SHOP0")[1]
    ) == sorted(txn[0] for txn in skewed_txns)
    assert len(list(extracts_dir.glob("shop=SHOP0/part-*"))) > 2
    assert len(list(extracts_dir.glob("shop=SHOP1/part-*"))) == 1


@pytest.mark.parametrize("start", ["2/30/24", "2024-01-01"])
def test_invalid_date_fails_before_writing_output(spark, inputs, tmp_path, start):
    with pytest.raises(ValueError, match=start):
        run_accounting_summary(spark, inputs, start, "3/1/24", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_registry_reader_excludes_private_keys(spark, inputs):
    assert readers.scan_student_accounts(spark, inputs.registry).columns == [
        "line_no",
        "stud_id",
        "addr",
    ]


def test_schema_mismatch_raises_error_instead_of_reading_nulls(spark, awkward_dir):
    with pytest.raises(
        ValueError, match="is no ledger_txns table: it lacks id, payment_transaction"
    ):
        readers.scan_transactions(spark, f"{awkward_dir}/payment_requests.parquet")


def test_truncated_page_raises_error_with_file_name(spark, inputs):
    Path(inputs.ledger).with_name("cut.json").write_text(
        '{"transactions": [{"id": "TX12"}'
    )
    with pytest.raises(SparkRuntimeException, match="unreadable ledger page: cut.json"):
        readers.scan_transactions(spark, inputs.ledger).collect()


def test_writes_corrections_and_quarantine_tables(spark, awkward_dir, tmp_path):
    paths = vars(ReportInputs.in_folder(awkward_dir))
    paths |= {
        "pages": f"{awkward_dir}/ledger_pages.parquet",
        "uploads": f"{awkward_dir}/roster_files.parquet",
    }
    path_args = [f"--{name}={path}" for name, path in paths.items()]
    cli.main(
        ["correct", *path_args, "--period", "9/1/24", "11/1/24", f"--output={tmp_path}"]
    )
    expected = connect_duckdb(awkward_dir).sql(get_expected_sql("report_corrections"))
    header, rows = read_csv_rows(tmp_path / "corrections.csv")
    assert header == expected.columns
    assert_rows_equal(rows, map(as_text, expected.fetchall()))
    for name in ("unreadable_pages", "rejected_elements", "rejected_lines"):
        assert not spark.read.parquet(f"{tmp_path}/{name}.parquet").isEmpty()


def test_ledger_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    txns, shops = load_tables(
        spark, get_sample_data_dir("sf0.001"), "ledger_txns", "shops"
    )
    reports.shop_payments(txns, shops, AUTUMN_TERM).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(round_time,1725148800), LessThan(round_time,1730419200), EqualTo(tx_type,pay)"
        in plan
    )
    assert "note" not in plan
