"""Approximate results stay within their error bounds on inputs large enough for the sketches to be inexact."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from bookchit.plans import spending, vouchers
from tests.support import assert_rows_equal, make_payment, voucher, write_tables

SECONDS_PER_DAY = 86_400
NUM_PAYERS = 20_000


@pytest.fixture(scope="module")
def txns():
    rng = Random(6)
    frequent_payers = ["V0"] * 300 + ["V1"] * 12 + ["V2"] * 3

    def sample_payer():
        return (
            rng.choice(frequent_payers)
            if rng.random() < len(frequent_payers) / 1000
            else f"V{rng.randrange(NUM_PAYERS)}"
        )

    rows = [
        make_payment(
            f"T{n}",
            sample_payer(),
            rng.choice(["BIG"] * 200 + ["SMALL"]),
            1001 + int(rng.expovariate(1e-6)),
            rng.choice([29, 30, 31]) * SECONDS_PER_DAY,
        )
        for n in range(45_000)
    ]
    return [*rows, make_payment("lone", "", "LONE", 5000, 0)]


@pytest.fixture(scope="module")
def data(spark, txns, tmp_path_factory):
    incomplete_txns = [
        make_payment("no amount", "V1", "BIG", None, 0),
        make_payment("no receiver", "V1", None, 5000, 0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("many"),
        ledger_txns=txns + txns[:5000] + incomplete_txns,
        shops=[("BIG", 1), ("SMALL", 2), ("LONE", 3)],
        issued_vouchers=[
            voucher(addr) for addr in ["", *(f"V{n}" for n in range(NUM_PAYERS))]
        ],
    )


def get_txn_date(txn):
    return date(1970, 1, 1) + timedelta(seconds=txn[3])


def test_approx_reach_is_within_tolerance_and_independent_of_partitioning(
    spark, cluster_like, data, txns, tmp_path
):
    senders_by_group = defaultdict(list)
    for txn in txns:
        for period in (
            ("day", get_txn_date(txn)),
            ("month", get_txn_date(txn).replace(day=1)),
            ("all", None),
        ):
            senders_by_group[(txn[6]["receiver"], *period)].append(txn[1])
    reach_rows = spending.approx_shop_reach(spark, data, str(tmp_path)).collect()
    assert {row[:3]: row.payments for row in reach_rows} == {
        key: len(senders) for key, senders in senders_by_group.items()
    }
    for row in reach_rows:
        assert row.payers == pytest.approx(
            len(set(senders_by_group[row[:3]])), rel=0.05
        )
    assert_rows_equal(spending.approx_shop_reach(cluster_like, data), reach_rows)
    assert (
        max(
            len(row.sketch)
            for row in spark.read.parquet(
                f"{tmp_path}/payer_sketches.parquet"
            ).collect()
        )
        < 33_000
    )


def test_approx_quantiles_are_input_amounts_within_rank_error(cluster_like, data, txns):
    result = spending.approx_amount_quantiles(cluster_like, data).collect()
    assert {row.shop for row in result} == {"BIG", "SMALL", "LONE", None}
    for row in result:
        amounts = sorted(
            txn[6]["amount"] for txn in txns if row.shop in (None, txn[6]["receiver"])
        )
        assert (row.purchases, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert value in amounts
            assert bisect_right(amounts, value) >= (quantile - 0.005) * len(amounts)
            assert bisect_left(amounts, value) <= (quantile + 0.005) * len(amounts)


def test_busiest_accounts_include_all_heavy_hitters_and_exclude_infrequent_accounts(
    cluster_like, data, txns
):
    monthly_counts = Counter(get_txn_date(txn).replace(day=1) for txn in txns)
    account_counts = Counter(
        (get_txn_date(txn).replace(day=1), *party)
        for txn in txns
        for party in (("sender", txn[1]), ("receiver", txn[6]["receiver"]))
    )
    result = {
        row[:3]: row
        for row in spending.approx_busiest_accounts(cluster_like, data).collect()
    }
    assert set(result) >= {
        key
        for key, count in account_counts.items()
        if count >= 0.01 * monthly_counts[key[0]]
    }
    for key, row in result.items():
        assert row.month_payments == monthly_counts[key[0]]
        assert (
            account_counts[key]
            >= 0.005 * row.month_payments
            >= abs(row.estimate - account_counts[key])
        )


@pytest.mark.parametrize("issued", [0, 1, 60, 20_000])
def test_offline_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path, issued
):
    senders = [f"V{n}" for n in range(issued + 5000)] + ["", "v0", "V0 ", "è"]
    data_dir = write_tables(
        tmp_path / "data",
        issued_vouchers=[voucher(addr) for addr in senders[:issued]],
        ledger_txns=[
            make_payment(f"T{n}", sender, None, None, 0)
            for n, sender in enumerate(senders * 2)
        ],
    )
    result = vouchers.offline_voucher_filter(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    assert_rows_equal(
        [(row.addr, row.issued) for row in result],
        [(addr, n < issued) for n, addr in enumerate(senders)],
    )
    assert all(row.maybe_issued for row in result if row.issued)
    assert sum(row.maybe_issued for row in result if not row.issued) <= 0.005 * 5000
    assert (
        sum(
            path.stat().st_size
            for path in (tmp_path / "out").rglob("*")
            if path.is_file()
        )
        <= 2 * issued + 1024
    )
