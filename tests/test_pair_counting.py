"""Tests that pair-counting jobs match brute-force enumeration and scale to inputs too large to enumerate."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql.functions import count

from bookchit.operators.abuse import find_cloned_vouchers
from bookchit.operators.confirmations import match_payments
from bookchit.operators.kickbacks import find_kickbacks
from tests.support import assert_rows_equal, make_df, make_payment, voucher

START = datetime(2024, 9, 1)
LARGE_ROW_COUNT = 40_000


def run_find_kickbacks(spark, txns, buyers, **options):
    shops = make_df(spark, "shops", [("S1", 1), ("S2", 2)])
    vouchers = make_df(spark, "issued_vouchers", map(voucher, buyers))
    return find_kickbacks(
        make_df(spark, "ledger_txns", txns).checkpoint(), shops, vouchers, **options
    )


def test_kickbacks_match_brute_force_with_timestamp_ties(cluster_like):
    rng = random.Random(7)
    buyers = ["busy"] * 8 + list("abcdef")
    shops = ["S1", "S1", "S2"]
    intermediaries = ["G"] * 8 + list("HIJKLM")
    purchases, payouts, repayments = (
        [
            (
                f"{prefix}{n}",
                rng.choice(payers),
                rng.choice(payees),
                2000 + n,
                rng.randrange(-12, 25),
            )
            for n in range(150)
        ]
        for prefix, payers, payees in (
            ("p", buyers, shops),
            ("o", shops, intermediaries),
            ("r", intermediaries, buyers),
        )
    )
    expected = []
    for txn_id, buyer, shop, amount, purchased_at in purchases:
        cycles = [
            repayment
            for _, payer, intermediary, _, paid_at in payouts
            for repayment in repayments
            if payer == shop
            and repayment[1:3] == (intermediary, buyer)
            and purchased_at < paid_at < repayment[4] <= purchased_at + 9
        ]
        if cycles:
            totals = (
                len(cycles),
                len({repayment[1] for repayment in cycles}),
                sum(repayment[3] for repayment in set(cycles)),
            )
            expected.append((txn_id, buyer, shop, amount, *totals))
    txns = [make_payment(*row) for row in purchases + payouts + repayments]
    assert_rows_equal(
        run_find_kickbacks(cluster_like, txns, set(buyers), within_seconds=9), expected
    )


def test_kickbacks_scale_to_buyer_with_many_purchases_and_intermediaries(spark):
    txns = [make_payment(f"p{n}", "V", "S1", 2000, n) for n in range(LARGE_ROW_COUNT)]
    txns += [
        make_payment(f"o{n}", "S1", f"G{n}", 3, LARGE_ROW_COUNT + n)
        for n in range(LARGE_ROW_COUNT)
    ]
    txns += [
        make_payment(f"r{n}", f"G{n}", "V", 2, 2 * LARGE_ROW_COUNT + n)
        for n in range(LARGE_ROW_COUNT)
    ]
    counts = (
        run_find_kickbacks(spark, txns, ["V"])
        .groupBy("loops", "go_betweens", "returned")
        .count()
    )
    assert_rows_equal(
        counts,
        [(LARGE_ROW_COUNT, LARGE_ROW_COUNT, 2 * LARGE_ROW_COUNT, LARGE_ROW_COUNT)],
    )


def test_clone_detection_matches_brute_force_with_timestamp_ties(cluster_like):
    rng = random.Random(8)
    addresses = [f"V{n}" for n in range(40)]
    scan_offsets = {
        (rng.choice(addresses), rng.choice("XYZ"), rng.randrange(4)): timedelta(
            seconds=rng.randrange(12) / 2
        )
        for _ in range(300)
    }
    conflicts = defaultdict(list)
    for (a, a_offset), (b, b_offset) in combinations(sorted(scan_offsets.items()), 2):
        if (
            a[0] == b[0]
            and a[1] != b[1]
            and a[2] != b[2]
            and abs(a_offset - b_offset) <= timedelta(seconds=2)
        ):
            conflicts[a[0], a[1], b[1]].append(
                (
                    START + min(a_offset, b_offset),
                    abs(a_offset - b_offset) // timedelta.resolution,
                )
            )
    scans = [
        (scan_id, 0, shop, START + offset, f"blob,{addr}")
        for (addr, shop, scan_id), offset in scan_offsets.items()
    ]
    vouchers = make_df(cluster_like, "issued_vouchers", map(voucher, addresses))
    assert_rows_equal(
        find_cloned_vouchers(
            make_df(cluster_like, "voucher_scans", scans), vouchers, within_seconds=2
        ),
        [
            (*key, len(pairs), *map(min, zip(*pairs, strict=True)))
            for key, pairs in conflicts.items()
        ],
    )


def test_clone_detection_scales_to_many_simultaneous_scans_at_two_shops(spark):
    scans = spark.range(2 * LARGE_ROW_COUNT).selectExpr(
        "id AS scan_id",
        "string(id % 2) AS shop",
        "TIMESTAMP_NTZ '2024-09-01' AS seen_at",
        "'blob,V' AS payload",
    )
    conflicts = find_cloned_vouchers(
        scans, make_df(spark, "issued_vouchers", [voucher("V")])
    )
    assert_rows_equal(conflicts, [("V", "0", "1", LARGE_ROW_COUNT**2, START, 0)])


def test_payment_matching_scales_to_skewed_join_key(spark):
    claims = spark.range(LARGE_ROW_COUNT).selectExpr(
        "id AS request_id", "5 AS amount", "0L AS sent_at"
    )
    txns = spark.range(LARGE_ROW_COUNT).selectExpr(
        "concat('T', id) AS id", "5 AS amount", "id % 40 AS round_time", "id AS seq"
    )
    matches = match_payments(claims, txns, ["amount"], wait_seconds=19)
    assert_rows_equal(
        matches.groupBy("candidates", "txn_id").agg(count("*")),
        [(LARGE_ROW_COUNT // 2, "T0", LARGE_ROW_COUNT)],
    )
