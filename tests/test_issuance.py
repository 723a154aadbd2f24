"""End-to-end tests for issuance, and idempotency tests for jobs that must be safe to rerun."""

import pytest

from bookchit import cli
from bookchit.operators.issuance import InsufficientAddressesError
from bookchit.plans import issuance, roster
from bookchit.sources import readers
from bookchit.sources.store import BatchLog
from tests.support import (
    add_parquet_file,
    assert_rows_equal,
    read_csv_rows,
    make_payment,
    new_session_with_settings,
    voucher,
    write_tables,
)


@pytest.fixture
def inputs(tmp_path):
    files = {
        "roster": "a,b,c,d,e,f,g\n2122,101,1,2000\n2122,104,9,2003\n2122,102,2,2000\n2122,,1,2000\n2122,101,2,2000\n",
        "tariffs": "headers,are,not,read\r\n2122,1,23.14,15.72\r\n2021,2,1.00,1.00\r\n2122,2,2.01,1.50\r\n",
        "pool": "Addr\nP1\nP2\nP1\nP3\nP4\n",
        "shops": "Addr\nSHOP9\nSHOP1\nSHOP5\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return issuance.IssuanceInputs(
        **{name: str(tmp_path / f"{name}.csv") for name in files}
    )


def test_issuance_rerun_does_not_duplicate_outputs(spark, inputs, tmp_path):
    output_dir = tmp_path / "out"
    assert_rows_equal(
        issuance.run_issuance(spark, inputs, str(output_dir)),
        [
            (101, 1, 2, "P1", 2_010_000, "SHOP9", "SHOP1", 10_000, 2_120_000),
            (104, 2, 9, "P2", None, None, None, None, None),
            (102, 3, 2, "P3", 2_010_000, "SHOP9", "SHOP1", 10_000, 2_120_000),
        ],
    )
    (tmp_path / "template").write_bytes(
        b"!!ADDRESS!! pays !!!RECEIVER2!!!\r\nup to !!!AMOUNT!!!\r\n"
    )
    input_args = [f"--{name}={path}" for name, path in vars(inputs).items()]
    cli.main(
        [
            "issue",
            *input_args,
            f"--output={output_dir}",
            f"--template={tmp_path}/template",
            "--master=BANK",
        ]
    )
    assert read_csv_rows(output_dir / "student_registry.csv") == (
        ["Stud_ID", "Addr"],
        [["101", "P1"], ["104", "P2"], ["102", "P3"]],
    )
    assert read_csv_rows(output_dir / "shop_registry.csv") == (
        ["Addr"],
        [["SHOP9"], ["SHOP1"], ["SHOP5"]],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/policies.parquet"),
        [
            (addr, f"stud{addr}.teal", f"{addr} pays SHOP1\r\nup to 2010000\r\n")
            for addr in ("P1", "P3")
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/transfers.parquet").select(
            "sender", "receiver", "amount"
        ),
        [("BANK", "P1", 2_120_000), ("BANK", "P3", 2_120_000)]
        + [("BANK", f"SHOP{n}", 110_000) for n in (9, 1, 5)],
    )


def test_insufficient_addresses_fail_both_issuance_jobs_before_writing(spark, tmp_path):
    students = [(line_no, "2425", line_no, 1, 10) for line_no in range(3)]
    data_dir = write_tables(
        tmp_path / "data", roster=students, address_pool=[(1, "P1"), (2, "P2")]
    )
    for job in (issuance.voucher_issuance, issuance.late_enrolment_issuance):
        with pytest.raises(InsufficientAddressesError, match="3 students .* only 2"):
            job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("shops", ["", "SHOP9\n"], ids=["no shop", "one shop"])
def test_too_few_shops_fail_cli_while_job_reports_affected_students(
    spark, inputs, tmp_path, capsys, shops
):
    (tmp_path / "shops.csv").write_text(f"Addr\n{shops}")
    (tmp_path / "template").write_text("!!ADDRESS!!")
    command = [
        "issue",
        *(f"--{name}={path}" for name, path in vars(inputs).items()),
        f"--output={tmp_path}/out",
    ]
    for options, expected_error in (
        ([], "required: --template"),
        ([f"--template={tmp_path}/template"], "names 2 shops"),
    ):
        with pytest.raises(SystemExit):
            cli.main(command + options)
        assert (
            expected_error in capsys.readouterr().err
            and not (tmp_path / "out").exists()
        )
    assert issuance.run_issuance(spark, inputs, str(tmp_path / "out")).count() == 3
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/unfit_students.parquet"),
        [(101, "P1"), (102, "P3")],
    )


def test_recall_skips_completed_transfers(spark, tmp_path):
    txns = [make_payment("funding", "BANK", "V", 200_000, 0)]
    data_dir = write_tables(
        tmp_path / "data", issued_vouchers=[voucher("V")], ledger_txns=txns
    )
    tables = {"ledger": "ledger_txns", "vouchers": "issued_vouchers", "shops": "shops"}
    command = [
        "recall",
        *(f"--{option}={data_dir}/{name}.parquet" for option, name in tables.items()),
        "--master=BANK",
    ]
    for expected in ([("V", "BANK", 200_000, 0, 99_000, 1000)], []):
        cli.main([*command, f"--output={tmp_path}"])
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/recall_transfers.parquet"), expected
        )
        add_parquet_file(
            data_dir, "ledger_txns", [make_payment("recall", "V", "BANK", 99_000, 1)]
        )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    for name, student_ids in {"a": range(300), "b": range(300, 2000)}.items():
        (tmp_path / f"{name}.csv").write_text(
            "Stud_ID,Addr\n" + "".join(f"{n},address{n}\n" for n in student_ids)
        )
    small_split_session = new_session_with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    )
    assert_rows_equal(
        readers.scan_student_accounts(small_split_session, f"{tmp_path}/*.csv"),
        [(n + 1, n, f"address{n}") for n in range(2000)],
    )


def test_late_enrolment_is_idempotent_after_interruption(
    spark, awkward_dir, awkward_rows, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def read_transfers():
        return (
            spark.read.parquet(f"{tmp_path}/transfers_of_run_*")
            .select("id_minore", "receiver", "amount")
            .collect()
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLog, "append", raise_interrupted)
        issuance.late_enrolment_issuance(spark, awkward_dir, str(tmp_path))
    transfers_before_retry = read_transfers()
    issued = issuance.late_enrolment_issuance(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert issuance.late_enrolment_issuance(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert_rows_equal(read_transfers(), transfers_before_retry)
    assert_rows_equal(
        read_transfers(),
        [
            (row.id_minore, row.addr, row.funding_amount)
            for row in issued
            if row.entitlement is not None
        ],
    )
    registry = sorted(
        map(tuple, issuance.open_registry_log(spark, str(tmp_path)).read().collect())
    )
    assert registry[: -len(issued)] == sorted(awkward_rows["student_accounts"])
    assert_rows_equal(
        [entry[1:] for entry in registry[-len(issued) :]],
        [(row.id_minore, row.addr) for row in issued],
    )


def test_funding_resume_is_empty_after_pending_transfers_complete(spark, tmp_path):
    txns = [
        make_payment("in", "COUNCIL", "MASTER", 223_010, 1),
        make_payment("part", "MASTER", "V1", 10, 2),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        shops=[("Z", 1)],
        issued_vouchers=[voucher("V1", 10), voucher("V2", 5)],
        ledger_txns=txns,
    )
    pending = issuance.funding_resume(spark, data_dir, str(tmp_path / "out")).collect()
    assert [(row.receiver, row.amount, row.covered) for row in pending] == [
        ("Z", 110_000, True),
        ("V1", 110_000, True),
        ("V2", 110_005, False),
    ]
    add_parquet_file(
        data_dir,
        "ledger_txns",
        [
            make_payment(row.receiver, "MASTER", row.receiver, row.amount, 3)
            for row in pending
        ],
    )
    assert issuance.funding_resume(spark, data_dir, str(tmp_path / "out")).isEmpty()


def test_compacted_registry_round_trips_through_csv(
    cluster_like, awkward_dir, tmp_path
):
    compacted_df = roster.registry_compaction(cluster_like, awkward_dir, str(tmp_path))
    reloaded_df = readers.scan_student_accounts(
        cluster_like, f"{tmp_path}/student_registry.csv"
    )
    assert_rows_equal(reloaded_df, compacted_df.select("student_no", "stud_id", "addr"))


def test_reports_vouchers_incompatible_with_template(spark, awkward_dir, tmp_path):
    issuance.policy_text_render(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/unfit_vouchers.parquet"),
        [("NV",), ("PV",), ("RV",), ("SV",)],
    )


def test_load_policies_reads_full_text_and_skips_other_files(spark, tmp_path):
    texts = {
        "A": "cap 1\n\nfee 2\n",
        "studB": "cap 1\n\nfee 2\n",
        "C": "è\r\n",
        "empty è": "",
    }
    folder = tmp_path / "policies"
    (folder / "_school 7").mkdir(parents=True)
    paths = {addr: f"stud{addr}.teal" for addr in texts} | {"C": "_school 7/studC.teal"}
    files = {paths[addr]: text for addr, text in texts.items()} | {
        "info": "x",
        "studD.teal.bak": "x",
    }
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    cli.main(["load-policies", f"--folder={folder}", f"--output={tmp_path}"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/policies.parquet"),
        [
            (addr, f"stud{addr}.teal", text, len(text.encode()), paths[addr])
            for addr, text in texts.items()
        ],
    )
