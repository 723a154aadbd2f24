"""Tests for running balances, covering shuffle behaviour and ledger edge cases. All rows are synthetic."""

import hashlib
import random
from collections import Counter

import pytest

from bookchit.operators.balances import (
    balances_after_each_payment,
    find_low_balance_periods,
)
from bookchit.operators.ledger import mark_unique
from bookchit.operators.ordered import prune_skewed_groups
from tests.support import (
    assert_rows_equal,
    make_df,
    make_payment,
    capture_planned_shuffles,
)


@pytest.fixture(params=["spark", "cluster_like"])
def session(request):
    return request.getfixturevalue(request.param)


def run_low_balance_spells(session, txns, accounts):
    accounts_df = make_df(session, "addr string", [(addr,) for addr in accounts])
    return find_low_balance_periods(
        make_df(session, "ledger_txns", txns), accounts_df, minimum=10
    )


def test_low_balance_periods_shuffle_payments_once(cluster_like):
    plans = capture_planned_shuffles(
        lambda: run_low_balance_spells(
            cluster_like, [make_payment("t1", "A", "B", 5, 1)], ["B"]
        )
    )
    assert [columns for plan in plans for columns in plan if "id" in columns] == [
        {"addr", "round_time", "seq", "id", "change"}
    ]


def test_low_balance_periods_with_duplicates_nulls_and_shared_ids(session):
    txns = [
        *[make_payment("t1", "X", "A", 4, 1)] * 7,
        make_payment("t1", "Y", "A", 4, 1),
        make_payment("t1", "X", "A", 3, 2),
        make_payment("t3", None, "A", 3, 3),
        make_payment(None, "A", "A", 50, 4, fee=1),
        make_payment("t5", "A", "X", 2, 5, fee=None),
        make_payment("t6", "A", None, 2, 6),
        make_payment("t7", "A", "X", None, 7),
        make_payment("t8", "X", "", 1, None, seq=None),
    ]
    expected = [
        ("A", "t1", 1, 3, 2, 4),
        ("A", None, 4, None, 2, 9),
        ("", "t8", None, None, 1, 1),
    ]
    assert_rows_equal(
        run_low_balance_spells(session, txns, ["A", "A", "", None, "IDLE"]), expected
    )


def test_no_low_balance_periods_without_payments_or_accounts(session):
    assert_rows_equal(run_low_balance_spells(session, [], ["A"]), [])
    assert_rows_equal(
        run_low_balance_spells(
            session, [make_payment(f"t{i}", "X", "A", 1, i) for i in range(8)], []
        ),
        [],
    )


def test_bigint_overflow_in_unlisted_account_is_ignored(cluster_like):
    txns = [make_payment(f"t{i}", "X", "Y", 2**62, i) for i in range(3)] + [
        make_payment("t3", "Y", "A", 1, 3)
    ]
    assert_rows_equal(
        run_low_balance_spells(cluster_like, txns, ["A"]), [("A", "t3", 3, None, 1, 1)]
    )


def test_prunes_only_skewed_groups_not_in_keep_list(cluster_like):
    keys = ["kept"] * 20 + ["other"] * 20 + [None] * 20 + ["small"] * 2
    df = make_df(cluster_like, "key string", [(key,) for key in keys])
    pruned_df = prune_skewed_groups(
        df, len(keys), keep=make_df(cluster_like, "key string", [("kept",), ("kept",)])
    )
    assert_rows_equal(pruned_df.groupBy("key").count(), [("kept", 20), ("small", 2)])


def compute_running_balances(session, txns):
    return balances_after_each_payment(make_df(session, "ledger_txns", txns))


def hashed_id(number, length=64):
    return hashlib.shake_128(str(number).encode()).hexdigest(length // 2)


def get_shuffle_write_bytes(plan):
    """Return the total shuffle bytes written by an already executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_write_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_write_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("shuffleBytesWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_bytes + sum(
        get_shuffle_write_bytes(plan.children().apply(index))
        for index in range(plan.children().size())
    )


def test_only_one_payment_leg_shuffles_full_id(spark):
    ids = [hashed_id(i, length=1000) for i in range(200)]
    result_df = compute_running_balances(
        spark,
        [make_payment(txn_id, "A", "B", 5, i // 10) for i, txn_id in enumerate(ids)],
    )
    assert sorted(row.id for row in result_df.collect()) == sorted(ids)
    # Sending the full ID on both the debit and credit legs through two shuffles would write it four times.
    assert get_shuffle_write_bytes(
        result_df._jdf.queryExecution().executedPlan()
    ) < 3 * sum(map(len, ids))


@pytest.mark.parametrize("start", ["", "èé€", "a start that all ids have in common"])
def test_balances_match_reference_regardless_of_id_prefix(cluster_like, start):
    rng = random.Random(3)
    accounts = ["HOT"] * 30 + [f"A{i}" for i in range(60)]
    txns = [
        make_payment(
            start + hashed_id(i),
            *rng.choices(accounts, k=2),
            *(rng.randrange(3) for _ in range(4)),
        )
        for i in range(80)
    ]
    expected, balances = [], Counter()
    for txn_id, sender, _, time, _, fee, payment, _ in sorted(
        txns, key=lambda txn: (*txn[3:5], txn[0].encode())
    ):
        amount = payment["amount"]
        receiver = payment["receiver"]
        balances[sender] -= amount + fee
        balances[receiver] += amount
        expected.append(
            (
                txn_id,
                time,
                sender,
                receiver,
                amount,
                balances[sender],
                balances[receiver],
            )
        )
    assert_rows_equal(
        compute_running_balances(cluster_like, txns + txns[:10] + txns[:1] * 40),
        expected,
    )


def test_balances_with_nulls_and_empty_strings(session):
    first_id, second_id, third_id = map(hashed_id, range(3))
    txns = [
        make_payment(first_id, None, "A", 3, 1),
        make_payment(None, "A", "A", 50, 2, fee=1),
        make_payment("", "A", "", 2, 2, fee=None),
        make_payment(second_id, "B", "A", 1, None, seq=None, fee=0),
        make_payment(third_id, "A", None, 2, 3),
    ]
    expected = [
        (second_id, None, "B", "A", 1, -1, 1),
        (first_id, 1, None, "A", 3, None, 4),
        (None, 2, "A", "A", 50, 3, 3),
        ("", 2, "A", "", 2, 3, 2),
    ]
    assert_rows_equal(compute_running_balances(session, txns * 2), expected)
    assert_rows_equal(compute_running_balances(session, []), [])


@pytest.mark.parametrize(
    ("other", "expected"),
    [
        ({"sender": "C"}, [(1, "C", "B", 5, -5, 10)]),
        ({"seq": 1}, [(1, "A", "B", 5, -5, 10)]),
        ({"amount": 7}, [(1, "A", "B", 7, -7, 12)]),
        ({"time": 2}, [(1, "A", "B", 5, -5, 5), (2, "A", "B", 5, -10, 10)]),
    ],
)
def test_distinct_rows_with_same_id_all_affect_balances(spark, other, expected):
    defaults = {
        "txn_id": hashed_id(0),
        "sender": "A",
        "receiver": "B",
        "amount": 5,
        "time": 1,
        "fee": 0,
    }
    assert_rows_equal(
        compute_running_balances(
            spark, [make_payment(**defaults), make_payment(**defaults | other)]
        ),
        [(hashed_id(0), *row) for row in expected],
    )


def test_skips_deduplication_for_ledger_marked_unique(spark):
    txns_df = mark_unique(
        make_df(spark, "ledger_txns", [make_payment(hashed_id(0), "A", "B", 5, 1)])
    )
    assert (
        "row_number"
        not in balances_after_each_payment(txns_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
