"""Small edge cases for each job's rules, with hand-computed expected results. All rows are synthetic.

Time 0 is the Unix epoch (Thursday, 1 January 1970). Rows are written twice for every table whose export can
contain duplicates.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

import pytest

from bookchit.catalog import get_jobs
from bookchit.programme import DAY, WEEK
from tests.support import (
    assert_rows_equal,
    make_payment,
    payload,
    voucher,
    write_tables,
)

TERM_START_EPOCH = 1_725_148_800
V = voucher("V", cap=5000, receivers=["A", "B"])
W = voucher("W", cap=5000, receivers=["A", "B"])
DEFAULT_TABLES = {"shops": [("A", 1), ("B", 2)], "issued_vouchers": [V, W]}
TABLES_ALLOWING_DUPLICATES = (
    "ledger_txns",
    "voucher_scans",
    "till_entries",
    "payment_requests",
)
EXAMPLES = []


def register_example(job, description, expected, columns="*", **tables):
    EXAMPLES.append(
        pytest.param(
            job,
            DEFAULT_TABLES | tables,
            columns.split(),
            expected,
            id=f"{job}: {description}",
        )
    )


def datetime_from_epoch_seconds(seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


def date_from_epoch_days(days):
    return date(1970, 1, 1) + timedelta(days=days)


def lines(*rows):
    return [(line_number, *row) for line_number, row in enumerate(rows, 1)]


def roster(*students):
    """Build numbered roster rows from (student, grade, school) tuples."""
    return lines(*(("2425", *student) for student in students))


def tariffs(*prices):
    return lines(*(("2425", *price) for price in prices))


def request(request_id, sender, amount, fee=1000, error=None, seconds=0):
    fields = {"sender": sender, "amount": amount, "fee": fee, "error_message": error}
    return {
        "request_id": request_id,
        "submitted_at": datetime_from_epoch_seconds(seconds),
        **fields,
    }


def page(page_id, shop, start, end, body='{"transactions": []}'):
    return (page_id, shop, start, end, datetime_from_epoch_seconds(0), body)


def upload(file_id, seconds, *body):
    return (file_id, datetime_from_epoch_seconds(seconds), "\n".join(["header", *body]))


def altered(sig):
    return payload((*V[:5], sig, V[6]))


MESSAGE_WITH_BOTH_MARKERS = "tried to spend invalid : a\ninvalid :b"
OPT_IN_TXN = ("opt-in", "V", "axfer", 5, 0, 10_001, None, None)

register_example(
    "account_balances",
    "a payment to oneself costs its fee, and other types cost nothing",
    [("V", 7, 10, 3, -6, Decimal("-0.000006")), ("v", 3, 0, 0, 3, Decimal("0.000003"))],
    ledger_txns=[
        make_payment("1", "V", "V", 7, 0, fee=1),
        make_payment("2", "V", "v", 3, 0, fee=2),
        make_payment("3", "V", None, 9, 0),
        OPT_IN_TXN,
    ],
)
register_example(
    "running_balances",
    "ties go by seq and then by the bytes of the id",
    [("z", -6, 5), ("B", 2, -4), ("a", 1, 1)],
    "id sender_balance receiver_balance",
    ledger_txns=[
        make_payment("a", "Y", "Y", 9, 7, 1, 1),
        make_payment("B", "Y", "X", 2, 7, 1, 1),
        make_payment("z", "X", "Y", 5, 7, 0, 1),
    ],
)
register_example(
    "minimum_balance_spells",
    "exactly the minimum is enough",
    [
        ("V", "1", 1, 3, 2, 99_998),
        ("V", "5", 5, None, 1, 99_001),
        ("A", "6", 6, None, 1, -1005),
    ],
    ledger_txns=[
        *(
            make_payment(str(time), "X", "V", amount, time)
            for time, amount in enumerate([99_998, 1, 1, 1], 1)
        ),
        make_payment("5", "V", "V", 50, 5),
        make_payment("6", "A", "X", 5, 6),
        make_payment("7", "X", "W", 100_000, 7),
    ],
)
register_example(
    "request_funds_check",
    "a cost equal to the balance is covered",
    [
        (1, "V", 3000, 3000, False),
        (2, "V", 3001, 3000, True),
        (3, "V", None, 3000, None),
        (4, None, 0, 0, False),
    ],
    ledger_txns=[make_payment("later", "X", "V", 3000, 99)],
    payment_requests=[
        request(1, "V", 2000),
        request(2, "V", 2001),
        request(3, "V", None),
        request(4, None, 0, 0),
    ],
)
for spare in (0, -1):
    register_example(
        "funding_requirement",
        f"the master has {spare} to spare",
        [(2, 1, -1, 3, 2_343_000, 2_343_000 + spare, -spare, spare == 0)],
        roster=roster((1, 9, 10), (1, 1, 10), (2, 9, 10), (None, 1, 10)),
        tariffs=tariffs((1, "2.01")),
        address_pool=[(1, "P")],
        ledger_txns=[
            make_payment("in", "X", "MASTER", 2_344_005 + spare, 0),
            make_payment("out", "MASTER", "X", 5, 1),
        ],
    )
register_example(
    "funding_reconciliation",
    "split funding is exact, and one micro more or less is not",
    [
        ("split", 110_010, 2, 110_010, 0, "exact"),
        ("less", 110_010, 1, 110_009, -1, "short"),
        ("more", 110_010, 1, 110_011, 1, "over"),
        ("none", 110_010, 0, 0, -110_010, "missing"),
        ("stranger", None, 1, 0, 0, "unplanned"),
    ],
    issued_vouchers=[
        voucher(addr, cap=10) for addr in ("split", "less", "more", "none")
    ],
    ledger_txns=[
        *(make_payment(txn_id, "MASTER", "split", 55_005, 0) for txn_id in "12"),
        *(
            make_payment(receiver, "MASTER", receiver, amount, 0)
            for receiver, amount in {
                "less": 110_009,
                "more": 110_011,
                "stranger": 0,
            }.items()
        ),
        *(
            make_payment(receiver, "MASTER", receiver, 5, 0)
            for receiver in ("A", "COUNCIL")
        ),
        make_payment("gift", "X", "none", 110_010, 0),
    ],
)
register_example(
    "unspent_funds_recall",
    "refunds go back, top-ups and the minimum stay",
    [("V", "MASTER", 101_501, 500, 1, 1000)],
    ledger_txns=[
        *(make_payment(addr, "MASTER", addr, 101_000, 0) for addr in "VW"),
        make_payment("refund", "A", "V", 1, 1),
        make_payment("top-up", "X", "V", 500, 2),
        make_payment("own", "V", "V", 70, 3, fee=0),
    ],
)
register_example(
    "entitlement_budget",
    "an invalid last tariff is not replaced by an earlier one",
    [(10, 1, 2, 2_010_000, 4_020_000, 4_240_000), (None, 2, 1, None, None, None)],
    roster=roster((1, 2, 10), (1, 1, 10), (2, 1, 10), (3, 2, None)),
    tariffs=tariffs((1, "9"), (1, "2.0100009"), (2, "5"), (2, "5,0")),
)
register_example(
    "probe_payment_check",
    "each limit passes at its value",
    list(
        enumerate(["approved", "overspend", "amount", "fee", "receiver", "no_policy"])
    ),
    "stud_id verdict",
    student_accounts=lines(*enumerate("VWcfrx"), (6, "V"), (6, None)),
    issued_vouchers=[
        voucher("V", 1000, ["A"], max_fee=1000),
        W,
        voucher("c", 999, ["A"]),
        voucher("f", 1000, ["A"], max_fee=999),
        voucher("r", 999, ["B"]),
    ],
    ledger_txns=[
        make_payment("1", "X", "V", 2000, 0),
        make_payment("2", "X", "W", 1999, 0),
    ],
)
register_example(
    "scan_code_pick",
    "the highest seq with a payload wins, whatever the time",
    [
        (1, 3, "a", "B", datetime_from_epoch_seconds(1), 3, 2, True),
        (2, 1, "a ", "A", datetime_from_epoch_seconds(0), 2, 2, False),
    ],
    voucher_scans=[
        *(
            (1, seq, "A", datetime_from_epoch_seconds(9), code)
            for seq, code in {0: None, 1: "a", 2: "A", 4: ""}.items()
        ),
        (1, 3, "B", datetime_from_epoch_seconds(1), "a"),
        *(
            (scan_id, seq, "A", datetime_from_epoch_seconds(0), code)
            for scan_id, seq, code in [(2, 0, "a"), (2, 1, "a "), (3, 0, "")]
        ),
    ],
)
register_example(
    "voucher_scan_verification",
    "the first code counts, and its fee does not",
    [
        (1, "V", "match", True, True, True),
        (2, "V", "mismatch", True, False, True),
        (3, "v", "unknown", None, None, None),
        (4, None, "malformed", None, None, None),
    ],
    voucher_scans=[
        (scan_id, seq, "A", datetime_from_epoch_seconds(0), code)
        for scan_id, first_code in enumerate(
            [payload(V, "5,77"), altered(b"x"), payload(voucher("v")), "junk"], 1
        )
        for seq, code in enumerate(["", first_code, payload(W)])
    ],
)
register_example(
    "misread_voucher_recovery",
    "a change may hit the blob, a comma or the address",
    [
        (0, 2, "ambiguous", None, None),
        (1, 1, "cut", "V", len(payload(V)) - 4),
        (2, 1, "changed", "V", 1),
        (3, 1, "changed", "W", len(payload(W)) - 14),
        (4, 1, "changed", "V", len(payload(V)) - 13),
        (5, 0, "no_candidate", None, None),
        (6, 2, "ambiguous", None, None),
    ],
    "seq candidates status addr position",
    voucher_scans=[
        (1, seq, "A", datetime_from_epoch_seconds(0), code)
        for seq, code in enumerate(
            [
                payload(V)[:9],
                payload(V)[:-5],
                "😀" + payload(V)[1:],
                payload(W).replace(",", ";", 1),
                payload(V).replace(",V,", ",X,"),
                "??" + payload(V)[2:],
                # The two blobs differ by one character, so this payload is at Hamming distance 1 from both vouchers.
                payload(V).replace(",V,", ",W,"),
                payload(V)[:-1],
            ]
        )
    ],
)
register_example(
    "rejection_classification",
    "the policy marker wins, and markers match exactly",
    [
        (1, "policy", " a\ninvalid :b"),
        (2, "overspend", ""),
        (3, "other", None),
        (4, "other", None),
    ],
    "request_id category detail",
    payment_requests=[
        request(request_id, "V", 1, error=error)
        for request_id, error in enumerate(
            [None, MESSAGE_WITH_BOTH_MARKERS, "tried to spend", "invalid:", ""]
        )
    ],
)
register_example(
    "purchase_payment_plan",
    "the amount is the typed one and the fee the voucher's",
    [
        (
            1,
            "V",
            "pay",
            "V",
            None,
            2_010_000,
            77,
            None,
            None,
            "Class Name:  3è",
            "https://explorer.example/address/V",
        )
    ],
    till_entries=[
        (1, datetime_from_epoch_seconds(0), None, payload(V, "5,77"), "2.01", " 3è"),
        (2, datetime_from_epoch_seconds(0), "A", payload(V), "0.0000009", "3B"),
        (3, datetime_from_epoch_seconds(0), "A", payload(V), "1", ""),
        (4, datetime_from_epoch_seconds(0), "A", "junk", "1", "3B"),
    ],
)
register_example(
    "till_refusal_rates",
    "tied reasons go by byte order",
    [
        ("A", 4, 2, 1, 0, 0, 0, 0, 1, 0, 0.5, "amount"),
        ("B", 1, 1, 0, 0, 0, 0, 0, 0, 0, 0.0, None),
    ],
    till_entries=[
        *(
            (entry_id, datetime_from_epoch_seconds(0), shop, payload(V), "0.005", "3B")
            for entry_id, shop in enumerate("AAB")
        ),
        (3, datetime_from_epoch_seconds(0), "A", payload(V), "0.005001", "3B"),
        (4, datetime_from_epoch_seconds(0), "A", "junk", "0", ""),
    ],
)
register_example(
    "overspend_rejection_audit",
    "a payment of the same second counts only once that second has begun",
    [(1, "V", 0, None, 3000, True), (2, "V", 3000, "in", 0, False)],
    ledger_txns=[make_payment("in", "X", "V", 3000, 10)],
    payment_requests=[
        request(1, "V", 2000, error="tried to spend", seconds=10),
        request(2, "V", 2000, error="tried to spend", seconds=10.000001),
        request(3, "V", 2000, error="tried to spend invalid :"),
    ],
)
register_example(
    "refund_audit",
    "refunds are covered up to what was bought before",
    [
        ("0", None, 0, 1, "no_purchase"),
        ("2", "1", 2000, 2000, "covered"),
        ("3", "1", 2000, 2001, "excess"),
    ],
    "id purchase_id bought refunded status",
    ledger_txns=[
        make_payment("1", "V", "A", 2000, 1),
        *(
            make_payment(str(time), "A", "V", amount, time)
            for time, amount in {0: 1, 2: 1999, 3: 1}.items()
        ),
    ],
)
register_example(
    "fetched_period_coverage",
    "periods that touch join, and a day between them parts them",
    [
        ("A", date(2024, 9, 1), date(2024, 9, 9), 3, None),
        ("A", date(2024, 9, 10), date(2024, 9, 11), 1, 1),
    ],
    ledger_pages=[
        page(1, "A", "9/1/24", "9/5/24"),
        page(2, "A", "9/2/24", "9/3/24"),
        page(3, "A", "9/5/24", "9/9/24"),
        page(4, "A", "9/9/24", "9/10/24", body="cut off"),
        page(5, "A", "9/10/24", "9/11/24"),
        page(6, "B", "9/1/24", "9/1/24"),
    ],
)
register_example(
    "missing_fetch_periods",
    "a shop that was never fetched lacks the whole term",
    [
        ("A", date(2024, 9, 30), date(2024, 10, 1), 1),
        ("B", date(2024, 9, 1), date(2024, 11, 1), 61),
    ],
    ledger_pages=[
        page(1, "A", "8/1/24", "9/30/24"),
        page(2, "A", "10/1/24", "11/1/24"),
    ],
)
register_example(
    "requested_period_totals",
    "a period has its first second and lacks its last",
    [(1, 2, 5), (2, 0, 0), (3, None, None)],
    "page_id payments amount",
    ledger_pages=[
        page(1, "A", "9/1/24", "9/2/24"),
        page(2, "A", "9/2/24", "9/1/24"),
        page(3, "A", "9/31/24", "10/1/24"),
    ],
    ledger_txns=[
        *(
            make_payment(str(offset), "V", "A", 5, TERM_START_EPOCH + offset)
            for offset in (-1, 0, DAY)
        ),
        make_payment("no amount", "A", "A", None, TERM_START_EPOCH + DAY - 1),
        make_payment("council", "COUNCIL", "A", 9, TERM_START_EPOCH),
    ],
)
register_example(
    "redemption_rollup",
    "a shared account counts once, and a null school is a group",
    [
        (3, "A", None, 1, 2, 1, 3),
        (3, "A", 10, 2, 1, 1, 4),
        (2, "A", None, None, 2, 1, 3),
        (2, "A", 10, None, 1, 1, 4),
        (1, "A", None, None, 3, 2, 7),
        (0, None, None, None, 3, 2, 7),
    ],
    roster=roster((1, 1, None), (2, 5, 50), (3, 2, 10), (3, 2, 10)),
    student_accounts=lines((1, "V"), (2, "V"), (3, "W")),
    ledger_txns=[
        make_payment(str(amount), sender, "A", amount, TERM_START_EPOCH)
        for sender, amount in zip("VVWX", [1, 2, 4, 8], strict=True)
    ],
)
register_example(
    "unreported_shop_payments",
    "a current line outranks a stale one",
    [
        ("W", "not_on_roster", True),
        ("old", "stale_registry_line", False),
        ("X", "unknown_sender", False),
    ],
    "sender reason has_voucher",
    roster=roster((1, 1, 10)),
    student_accounts=lines((1, "old"), (1, "W"), (1, "V"), (2, "W")),
    ledger_txns=[
        make_payment(sender, sender, "A", 5, TERM_START_EPOCH)
        for sender in ("V", "W", "old", "X", "COUNCIL")
    ],
)
LATE_TXN = {
    "id": "late",
    "sender": "V",
    "tx-type": "pay",
    "round-time": TERM_START_EPOCH,
    "payment-transaction": {"receiver": "A"},
}
register_example(
    "report_corrections",
    "a rebooked payment shows under both grades",
    [
        ("V", 1, 1, 1, 0, -5, "roster_change"),
        ("V", 1, 2, 0, 1, 5, "roster_change"),
        ("late", 1, 2, 0, 1, 0, "late_payment"),
        ("W", 2, 1, 2, 1, -5, "roster_change"),
        ("X", 3, 4, 0, 1, 5, "new_student"),
    ],
    "numero_transazione id_minore classe n_delivered n_corrected amount_change reason",
    roster=roster((1, 1, 10), (2, 1, 10), (2, 1, 10), (4, 1, 10)),
    student_accounts=lines(*enumerate("VWXY", 1)),
    roster_files=[upload(1, 0, "2425,1,2,10", "2425,3,4,10", "2425,4,1,10")],
    ledger_txns=[
        make_payment(sender, sender, "A", 5, TERM_START_EPOCH) for sender in "VWXY"
    ],
    ledger_pages=[
        page(
            1,
            "A",
            None,
            None,
            json.dumps({"transactions": [LATE_TXN, LATE_TXN | {"id": "Y"}]}),
        )
    ],
)
register_example(
    "roster_history",
    "repeating opens no version, and returning does",
    [
        (1, 1, datetime_from_epoch_seconds(1), datetime_from_epoch_seconds(3)),
        (2, 2, datetime_from_epoch_seconds(3), datetime_from_epoch_seconds(4)),
        (3, 1, datetime_from_epoch_seconds(4), None),
    ],
    "version_no classe valid_from valid_to",
    roster_files=[
        upload(9, 1, "2425,7,1,10"),
        upload(1, 2, "2425,7,01,10"),
        upload(2, 3, "2425,7,5,10"),
        upload(3, 3, "2425,7,4,10", "2425,7,2,10"),
        upload(4, 4, "2425,7,1,10", "2425,7,x,10"),
    ],
)
register_example(
    "purchase_enrolments",
    "an upload holds from its own second",
    [("9", 1, None), ("10", 2, 5)],
    "id classe file_id",
    roster=roster((1, 1, 10)),
    student_accounts=lines((1, "V")),
    roster_files=[upload(5, 10, "2425,1,2,10"), upload(6, 11, "2425,1,3,10")],
    ledger_txns=[make_payment(str(time), "V", "A", 2000, time) for time in (9, 10)],
)
register_example(
    "roster_registry_conflicts",
    "only current addresses are shared, and null differs from a value",
    [
        (1, "repeated_on_roster", 3),
        (1, "conflicting_roster", 2),
        (2, "no_account", 1),
        (3, "changed_address", 2),
        *(
            (student, *conflict)
            for student in (3, 4)
            for conflict in [("shared_address", 2), ("foreign_address", 1)]
        ),
        (4, "not_on_roster", 1),
    ],
    roster=roster((1, 1, 10), (1, 1, 10), (1, 1, None), (2, 1, 10), (3, 1, 10)),
    student_accounts=lines(
        (1, "V"), (2, "V"), (2, None), (3, "V"), (3, "A"), (4, "A"), (None, "V")
    ),
)
register_example(
    "shop_monthly_statement",
    "a balance is carried over an empty month",
    [
        ("A", date_from_epoch_days(0), 0, 1000, 20, 0, 0, 0, 1020),
        ("A", date_from_epoch_days(59), 1020, 0, 7, 2000, 7, 3, -983),
    ],
    ledger_txns=[
        make_payment("probe", "V", "A", 1000, 0),
        make_payment("cash", "X", "A", 20, 31 * DAY - 1),
        make_payment("own", "A", "A", 7, 59 * DAY, fee=1),
        make_payment("cash-out", "A", "MASTER", 2000, 60 * DAY, fee=2),
    ],
)
register_example(
    "daily_outstanding_funds",
    "an account with just its reserve is not open",
    [
        (date_from_epoch_days(0), 220_001, 0, 220_001, 1),
        (date_from_epoch_days(1), 0, 0, 220_001, 1),
        (date_from_epoch_days(2), 0, 1, 220_000, 0),
    ],
    ledger_txns=[
        make_payment("1", "MASTER", "V", 110_001, 0),
        make_payment("2", "MASTER", "W", 110_000, DAY - 1),
        make_payment("3", "V", "W", 0, 2 * DAY, fee=1),
        make_payment("4", "X", "A", 5, 9 * DAY),
    ],
)
register_example(
    "cash_out_ageing",
    "a cash-out can redeem a later receipt",
    [("A", "r1", "c", 5, 10), ("A", "r2", "c", 3, -10), ("A", "r2", None, 1, None)],
    ledger_txns=[
        make_payment("reserve", "MASTER", "A", 99, 0),
        make_payment("r1", "V", "A", 5, 10),
        make_payment("c", "A", "MASTER", 8, 20),
        make_payment("r2", "X", "A", 4, 30),
        make_payment("uncovered", "B", "MASTER", 8, 20),
    ],
)
register_example(
    "student_voucher_statement",
    "exactly the cap is full, and a probe is no use",
    [
        (0, 1, "partial"),
        (1, 0, "full"),
        (2, -1, "over"),
        (3, 5000, "unused"),
        (4, None, "no_voucher"),
        (5, None, "no_account"),
    ],
    "id_minore remaining status",
    roster=roster(*((student, 1, 10) for student in range(6))),
    student_accounts=lines(*enumerate("pfoux")),
    issued_vouchers=[voucher(addr, cap=5000) for addr in "pfou"],
    ledger_txns=[
        make_payment(addr, addr, "A", amount, 0)
        for addr, amount in {"p": 4999, "f": 5000, "o": 5001, "u": 1000}.items()
    ],
)
register_example(
    "school_uptake",
    "an even median is a mean, and ties share a rank",
    [
        (10, 4, 2, 0.5, 2000.5, 1),
        (None, 2, 1, 0.5, 2000.0, 1),
        (30, 1, 0, 0.0, None, 3),
    ],
    roster=roster(
        *(
            (student, 1, school)
            for student, school in enumerate([10, 10, 10, 10, None, None, 30])
        )
    ),
    student_accounts=lines((0, "V"), (1, "W"), (4, "V")),
    ledger_txns=[
        make_payment("1", "V", "A", 2000, 0),
        make_payment("2", "W", "A", 2001, 0),
    ],
)
register_example(
    "top_shops_per_school",
    "a fourth shop counts in the shares, and ties go by byte order",
    [
        (10, 1, "c", 1, 4000, 0.4),
        (10, 2, "B", 1, 2000, 0.2),
        (10, 3, "D", 1, 2000, 0.2),
    ],
    shops=[(shop, line_number) for line_number, shop in enumerate("aBcD")],
    roster=roster((1, 1, 10), (2, 1, 20), (3, 1, None)),
    student_accounts=lines((1, "V"), (2, "V"), (3, "W")),
    ledger_txns=[
        *(
            make_payment(shop, "V", shop, 4000 if shop == "c" else 2000, 0)
            for shop in "aBcD"
        ),
        make_payment("W", "W", "a", 9000, 0),
    ],
)
register_example(
    "daily_shop_takings",
    "a day leaves the week on the eighth day",
    [
        ("A", date_from_epoch_days(0), 2, 2, 5000, 5000, 2, 5000),
        *(
            ("A", date_from_epoch_days(day), 0, 0, 0, 5000, 2, 5000)
            for day in range(1, 6)
        ),
        ("A", date_from_epoch_days(6), 1, 1, 2000, 7000, 2, 7000),
        ("A", date_from_epoch_days(7), 1, 1, 2000, 4000, 1, 9000),
    ],
    shops=[("A", 1)],
    ledger_txns=[
        make_payment("W", "W", "A", 3000, 0),
        *(make_payment(str(day), "V", "A", 2000, day * DAY) for day in (0, 6, 7)),
    ],
)
register_example(
    "first_purchase_cohorts",
    "a week is whole at its last second, and purchases before funding do not count",
    [
        (date_from_epoch_days(-3), 0, 1, 4, 0.25),
        (date_from_epoch_days(-3), 1, 1, 4, 0.5),
        (date_from_epoch_days(-3), None, 2, 4, None),
    ],
    issued_vouchers=[voucher(addr) for addr in "VWXYZ"],
    ledger_txns=[
        *(make_payment(f"to {addr}", "MASTER", addr, 1, 10) for addr in "VWXY"),
        *(
            make_payment(addr, addr, "A", 2000, time)
            for addr, time in {"V": WEEK + 9, "W": WEEK + 10, "X": 9, "Z": 99}.items()
        ),
    ],
)
register_example(
    "policy_cap_audit",
    "one micro differs, and two nulls do not",
    [
        (1, 1, "cap_too_high"),
        (3, -1, "cap_too_low"),
        (4, None, "no_entitlement"),
        (5, None, "no_voucher"),
    ],
    "id_minore difference finding",
    roster=roster(
        *((student, grade, 10) for student, grade in enumerate([1, 2, 3, 9, 1, 9], 1))
    ),
    tariffs=tariffs((1, "0.004999"), (2, "0.005"), (3, "0.005001")),
    student_accounts=lines(*enumerate("VVVV", 1)),
)
register_example(
    "ledger_policy_audit",
    "values at a limit and missing values pass",
    [("opt-in", "type", "type,fee"), ("over", "receiver", "receiver,amount,fee")],
    "id first_failure broken_rules",
    ledger_txns=[
        OPT_IN_TXN,
        make_payment("at", "V", "B", 5000, 0, fee=10_000),
        make_payment("over", "V", "a", 5001, 0, fee=10_001),
        make_payment("gap", "V", None, None, 0),
    ],
)
register_example(
    "cumulative_cap_breaches",
    "exactly the cap is no breach",
    [("W", 5000, 4, 10_000, 5000, "W2", 2, 3)],
    ledger_txns=[
        make_payment(f"{addr}{n}", addr, "AB"[n % 2], 2500, n)
        for addr, count in [("V", 2), ("W", 4)]
        for n in range(count)
    ],
)
register_example(
    "double_charges",
    "120 seconds continue a run, and 121 do not",
    [("120", "0", 120, 2), ("240", "0", 120, 3), ("tie", "361", 0, 2)],
    "id first_id gap_seconds charge_no",
    ledger_txns=[
        *(make_payment(str(time), "V", "A", 2000, time) for time in (0, 120, 240, 361)),
        make_payment("tie", "V", "A", 2000, 361),
        make_payment("other amount", "V", "A", 2001, 1),
        make_payment("other shop", "V", "B", 2000, 1),
    ],
)
register_example(
    "forged_voucher_watchlist",
    "another fee is no alteration",
    [
        (
            "V",
            "altered",
            3,
            1,
            2,
            datetime_from_epoch_seconds(1),
            datetime_from_epoch_seconds(3),
        ),
        (
            "v",
            "never_issued",
            1,
            1,
            1,
            datetime_from_epoch_seconds(4),
            datetime_from_epoch_seconds(4),
        ),
    ],
    till_entries=[
        (
            entry_id,
            datetime_from_epoch_seconds(entry_id),
            None if entry_id == 2 else "A",
            code,
            None,
            None,
        )
        for entry_id, code in enumerate(
            [
                payload(V, "1,2"),
                *map(altered, [b"x", b"x", b"y"]),
                payload(voucher("v")),
            ]
        )
    ],
)
TXN_IDS_IN_AUDIT_SAMPLE_ORDER = sorted(
    (f"A{n}" for n in range(151)),
    key=lambda txn_id: sha256(f"audit:{txn_id}".encode()).hexdigest(),
)
register_example(
    "audit_sample",
    "one in fifty is rounded up, but not beyond the population",
    [
        *((txn_id, 151, 4, 37.75) for txn_id in TXN_IDS_IN_AUDIT_SAMPLE_ORDER[:4]),
        ("B0", 2, 2, 1.0),
        ("B1", 2, 2, 1.0),
    ],
    "id population sample_size weight",
    ledger_txns=[
        make_payment(f"{shop}{n}", "V", shop, 2000, n)
        for shop, count in [("A", 151), ("B", 2)]
        for n in range(count)
    ],
)


@pytest.mark.parametrize(("job", "tables", "columns", "expected"), EXAMPLES)
def test_worked_example(
    spark, tmp_path_factory, side_by_side, job, tables, columns, expected
):
    def check(job, tables, columns, expected):
        tables_with_duplicates = {
            name: rows * (2 if name in TABLES_ALLOWING_DUPLICATES else 1)
            for name, rows in tables.items()
        }
        data_dir = write_tables(tmp_path_factory.mktemp(job), **tables_with_duplicates)
        assert_rows_equal(get_jobs()[job](spark, data_dir).select(*columns), expected)

    side_by_side(check)
