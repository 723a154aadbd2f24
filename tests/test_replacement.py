"""Tests for reissuing vouchers at their remaining balance when a shop leaves, with hand-computed expected results."""

from dataclasses import replace

import pytest

from bookchit import cli
from bookchit.operators.issuance import IssuanceError, InsufficientAddressesError
from bookchit.plans.issuance import ReplacementInputs, run_voucher_replacement
from tests.support import (
    assert_rows_equal,
    read_csv_rows,
    make_payment,
    voucher,
    write_tables,
)

PURCHASE = make_payment("bought", "V1", "GONE", 20_000, 0)
TABLES = {
    "shops": [("GONE", 1), ("NEXT", 2), ("THIRD", 3), ("LAST", 4)],
    "issued_vouchers": [
        voucher("V1", 50_000, ("GONE", "LAST")),
        voucher("V2", 50_000, ("UNLISTED", None)),
        voucher("V3", 50_000, ("NEXT", "NEXT", "GONE")),
        voucher("spent", 50_000, ("GONE", "NEXT")),
        voucher("unaffected", 50_000, ("NEXT", None)),
        voucher("given up", 50_000, ("GONE", "NEXT")),
    ],
    "ledger_txns": [
        PURCHASE,
        PURCHASE,
        make_payment("probe", "V1", "GONE", 1000, 0),
        make_payment("refund", "GONE", "V1", 5000, 0),
        make_payment("gift", "V1", "UNLISTED", 7000, 0),
        make_payment("own shop", "V2", "UNLISTED", 3000, 0),
        make_payment("other shop", "V2", "THIRD", 2000, 0),
        make_payment("all of it", "spent", "NEXT", 50_000, 0),
    ],
    "student_accounts": [
        (1, 1, "given up"),
        (2, 1, "V1"),
        (3, 2, "V2"),
        (5, 3, "V2"),
        (6, 4, "V3"),
        (7, 5, "spent"),
        (8, 6, "unaffected"),
        (9, None, "P1"),
    ],
    "address_pool": [(1, "P1"), (2, "given up"), (4, "Z"), (5, "Y"), (9, "X")],
}
EXPECTED_REPLACEMENTS = [
    ("V1", "Z", 1, 30_000, "LAST", "NEXT", 140_000),
    ("V2", "Y", 2, 45_000, "NEXT", "THIRD", 155_000),
    ("V3", "X", 1, 50_000, "NEXT", "THIRD", 160_000),
]


def test_replacement_end_to_end_and_rerun_on_updated_registry(spark, tmp_path):
    inputs = ReplacementInputs.in_folder(write_tables(tmp_path / "data", **TABLES))
    output_dir = f"{tmp_path}/out"
    assert_rows_equal(
        run_voucher_replacement(spark, inputs, ["GONE"], output_dir),
        EXPECTED_REPLACEMENTS,
    )

    (tmp_path / "template").write_text("!!ADDRESS!!: !!!AMOUNT!!! at !!!RECEIVER1!!!")
    path_args = [
        f"--{name}={path}"
        for name, path in (vars(inputs) | {"output": output_dir}).items()
    ]
    cli.main(
        [
            "replace",
            *path_args,
            f"--template={tmp_path}/template",
            "--master=M",
            "--leaving=GONE",
        ]
    )
    updated_inputs = replace(inputs, registry=f"{output_dir}/student_registry.csv")
    assert run_voucher_replacement(
        spark, updated_inputs, ["GONE"], output_dir
    ).isEmpty()

    policies, transfers, replacements = (
        spark.read.parquet(f"{output_dir}/{name}.parquet")
        for name in ("policies", "transfers", "replaced_addresses")
    )
    assert_rows_equal(replacements, EXPECTED_REPLACEMENTS)
    assert_rows_equal(
        policies.select("policy_text"),
        [("Z: 30000 at LAST",), ("Y: 45000 at NEXT",), ("X: 50000 at NEXT",)],
    )
    assert_rows_equal(
        transfers.select("sender", "receiver", "amount"),
        [("M", row[1], row[-1]) for row in EXPECTED_REPLACEMENTS],
    )
    addresses = [addr for _, addr in read_csv_rows(updated_inputs.registry)[1]]
    assert addresses == ["given up", "Z", "Y", "Y", "X", "spent", "unaffected", "P1"]


def test_insufficient_address_pool_fails_before_writing_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **TABLES | {"address_pool": TABLES["address_pool"][:-1]}
    )
    with pytest.raises(
        InsufficientAddressesError,
        match="3 vouchers need an address, but the pool has only 2",
    ):
        run_voucher_replacement(
            spark, ReplacementInputs.in_folder(data_dir), ["GONE"], f"{tmp_path}/out"
        )
    assert not (tmp_path / "out").exists()


def test_rejects_output_dir_that_would_overwrite_input_registry(spark, tmp_path):
    (tmp_path / "student_registry.csv").write_text("Stud_ID,Addr\n1,V1\n")
    inputs = ReplacementInputs.in_folder(write_tables(tmp_path / "data", **TABLES))
    inputs = replace(inputs, registry=f"{tmp_path}/student_registry.csv")
    with pytest.raises(IssuanceError, match="choose another output folder"):
        run_voucher_replacement(spark, inputs, ["GONE"], str(tmp_path))
