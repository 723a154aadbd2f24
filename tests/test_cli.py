"""Tests for the generic CLI commands. Job-specific commands are tested with their jobs."""

import pytest

from bookchit import cli
from bookchit.catalog import get_jobs
from tests.support import assert_rows_equal, make_payment, voucher, write_tables


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_jobs())


def test_run_writes_result_for_requested_period(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ledger_txns=[make_payment("T", "A", "B", 5, 0)]
    )
    cli.main(
        [
            "run",
            "report_control_totals",
            f"--data={data_dir}",
            f"--output={tmp_path}",
            "--period",
            "1970-01-01",
            "1970-01-02",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result.parquet").filter("n_rows > 0"),
        [("no_shop", 1, 5)],
    )


def test_run_forwards_template_and_output_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", issued_vouchers=[voucher("V", cap=7)])
    template_path = tmp_path / "template"
    arguments = [
        "run",
        "policy_text_render",
        f"--data={data_dir}",
        f"--output={tmp_path}",
        f"--template={template_path}",
    ]
    template_path.write_text("")
    with pytest.raises(ValueError, match="not empty"):
        cli.main(arguments)
    template_path.write_text("up to !!!AMOUNT!!!")
    cli.main(arguments)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/policies.parquet"),
        [("V", "studV.teal", "up to 7")],
    )


def test_insufficient_pool_exits_with_error_message(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", roster=[(1, "2425", 1, 1, 10)])
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            ["run", "voucher_issuance", f"--data={data_dir}", f"--output={tmp_path}"]
        )
    assert "the pool has only 0 free" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["account_balances", "--period", "1/1/24", "1/2/24"], "takes no --period"),
        (["redemption_reports", "--period", "2/30/24", "3/1/24"], "does not exist"),
        (["no_such_job"], "invalid choice"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--data=unused", "--output=unused"])
    assert complaint in capsys.readouterr().err
