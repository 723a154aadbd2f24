"""Synthetic edge-case data for a small voucher programme.

Accounts, amounts and timestamps have low cardinality, so ties, duplicates, hot keys and boundary values are
common. Every nullable column has nulls, and some payloads, pages and uploads are deliberately malformed.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.support import base64url, make_payment, payload, voucher

TERM_START = 1_725_148_800
TERM_END = 1_730_419_200
ACTIVE_SHOPS = ["SHOP0", "SHOP1", "SHOP2", "shop è/3"]
SHOPS = [*ACTIVE_SHOPS, "QUIET"]
VOUCHERS = ["AV", "BV", "KV", "LV", "MV", "NV", "PV", "QV", "RV", "SV"]
EXTERNAL_ACCOUNTS = ["go1", "go2", "go3", "", " AV", "av", "Ω", 'a,"b']
ALL_ACCOUNTS = VOUCHERS + ACTIVE_SHOPS + EXTERNAL_ACCOUNTS + ["MASTER", "COUNCIL"]
REGISTRY_ADDRESSES = VOUCHERS * 2 + [
    "SHOP0",
    "COUNCIL",
    "go1",
    "pool3",
    "pool7",
    "x1",
    "x2",
    "x3",
    "x4",
    None,
    None,
]

TIMESTAMPS = [
    TERM_START + days * 86_400 for days in (-9, 0, 0, 3, 7, 8, 8, 10, 15, 37, 50, 65)
] + [TERM_END]
DELAYS = [-1, 0, 0, 0, 1, 20, 21, 60, 61, 120, 121, 241, 600, 601, 900, 1801, 3600]
AMOUNTS = [
    0,
    1000,
    1001,
    2_010_000,
    2_010_000,
    2_010_000,
    5_000_000,
    30_000_000,
    30_000_001,
]
FEES = [1000, 1000, 0, 10_000, 10_001]
AMOUNT_TEXTS = ["2.01"] * 3 + [
    " 5 ",
    "201e-2",
    "30",
    "30.000001",
    "5.",
    "+.5",
    "0",
    "-1",
    "0.0000009",
    "1,5",
    "",
]
AMOUNT_TEXTS += [
    "9223372036854.775807",
    "9223372036854.775808",
    "1e400",
    "NaN",
    "5\n",
    "٣",
    None,
]
CLASS_NAMES = ["3B", "3B", " ", "è\n", "", None]
NOTES = [
    "Class Name: 3b",
    "Class Name:  3-B",
    "Class Name: ",
    "Class Name: è\n1ß",
    "class name: 3b",
    "",
    None,
]
ERRORS = [
    None,
    "",
    "invalid:",
    "x invalid : a\ninvalid :b",
    "tried to spend 5 " * 2,
    "tried to spend invalid :",
]
DATES = "8/23/24 9/1/24 09/04/24 9/9/24 9/10/24 9/16/24 10/8/24 11/1/24 11/2/24 12/31/24".split()
EDGE_CASE_DATES = [None, "2/30/24", "9/1/2024", " 9/1/24", "13/1/24", "2/29/24"]
EDGE_CASE_NUMBERS = ["", " ", "-1", "+1", "1.0", "x", "9" * 12, "9" * 20, "\t1"]

TARIFFS = [
    (9, "2324", 1, "30", None),
    (2, "2425", 1, "19.35", "1"),
    (3, "2425", 2, " 2.01", "1"),
    (4, "2425", 3, "40", "1"),
    (5, "2425", 3, "4,0", "1"),
    (6, "2425", None, "5", "1"),
    (7, None, 4, "312500009e-7", ""),
]
ISSUED_VOUCHERS = [
    *(
        voucher(addr, label=label)
        for addr, label in zip(VOUCHERS, [0, 1, 0, None, 0], strict=False)
    ),
    voucher("NV", cap=999, receivers=["SHOP0"], label=1),
    voucher("PV", cap=-1, receivers=["SHOP1", None], max_fee=999),
    voucher("QV", cap=10**12, receivers=["!!!AMOUNT!!!", "$1\\"]),
    voucher("RV", receivers=["SHOP0", "SHOP1", "SHOP2"], max_fee=999),
    ("SV", [], 0, 0, b"", b"", b"", None),
    voucher("SHOP2"),
    voucher("UNUSED"),
]


def _build_payloads():
    valid_payload = payload(ISSUED_VOUCHERS[0])
    blob = valid_payload.split(",")[0]
    documents = [
        '{"sigkey":"","lsig":{"sig":"","l":"AA==","x":[]}}',
        '{"lsig":{"l":1234,"sig":""},"sigkey":""}',
        "[]",
    ]
    return [
        *map(
            payload,
            ISSUED_VOUCHERS
            + ISSUED_VOUCHERS[:4]
            + [voucher("forged"), (*ISSUED_VOUCHERS[1][:5], b"altered", b"key")],
        ),
        *(
            payload(ISSUED_VOUCHERS[1], suffix)
            for suffix in ("x,10001,more", "1,10000", "1, 1000", "1")
        ),
        *(f"{base64url(document.encode())},BV,1,1000" for document in documents),
        *(
            None,
            "",
            ",,,",
            valid_payload[:40],
            valid_payload[1:],
            f"{blob},av,1,1",
            f"{blob},,1,1",
        ),
    ]


PAYLOADS = _build_payloads()


class _RandomDataGenerator(Random):
    """Generates random values and rows for the input tables."""

    def hot(self, values):
        return values[0] if self.random() < 0.4 else self.choice(values)

    def or_null(self, *values):
        return [None if self.random() < 0.07 else value for value in values]

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 4)
        )
        return self.sample(rows, len(rows))

    def line_numbers(self, count):
        return [*self.sample(range(-5, 5 * count), count - 1), 2**40]

    def second(self):
        return self.choice(TIMESTAMPS) + self.choice(DELAYS)

    def moment(self):
        return datetime(1970, 1, 1) + timedelta(
            seconds=self.second(), microseconds=self.choice([0, 0, 0, 1, 999_999])
        )

    def transaction(self, index):
        account_pools = [(VOUCHERS, ACTIVE_SHOPS)] * 5 + [
            (["MASTER"], ALL_ACCOUNTS),
            (ACTIVE_SHOPS, ["MASTER"]),
        ]
        account_pools += [
            (ACTIVE_SHOPS, EXTERNAL_ACCOUNTS),
            (EXTERNAL_ACCOUNTS, VOUCHERS),
            (ALL_ACCOUNTS, ALL_ACCOUNTS),
        ] * 2
        sender, receiver = map(
            self.hot, self.choice([*account_pools, (["COUNCIL"], ACTIVE_SHOPS)])
        )
        amount, receiver = self.or_null(self.choice(AMOUNTS), receiver)
        txn_type = "pay"
        payment = {"amount": amount, "receiver": receiver}
        if self.random() < 0.08:
            txn_type = self.choice(["axfer", "PAY", "pay"])
            payment = self.choice([None, payment])
        txn_id = f"{self.choice('TtÀ')}{index}"
        seq = self.choice([0, 1, 7])
        return (
            txn_id,
            sender,
            txn_type,
            self.second(),
            seq,
            self.hot(FEES),
            payment,
            self.choice(NOTES),
        )

    def element(self, txn):
        field_names = (
            "id",
            "sender",
            "tx-type",
            "round-time",
            "seq",
            "fee",
            "payment-transaction",
            "note",
        )
        fields = zip(
            field_names,
            (self.choice([txn[0], f"late{self.randrange(40)}"]), *txn[1:]),
            strict=True,
        )
        return {name: value for name, value in fields if self.random() < 0.95} | {
            "other": {"amount": 1}
        }

    def page(self, page_id, txns):
        elements = [
            self.element(txn) for txn in self.choices(txns, k=self.randrange(6))
        ]
        body = json.dumps(
            {"next": "x", "transactions": elements}, indent=self.choice([None, 2])
        )
        if self.random() < 0.25:
            malformed_bodies = [
                body[:-1],
                body[: len(body) // 2],
                body + "x",
                body + body,
                f"[{body}]",
            ]
            body = self.choice(
                [None, "", "{}", '{"transactions": {}}', *malformed_bodies]
            )
        start = self.randrange(len(DATES) - 2)
        period = DATES[start], DATES[start + self.choice([1, 1, 2])]
        if self.random() < 0.25:
            period = self.choice(DATES + EDGE_CASE_DATES), self.choice(
                DATES[:3] + EDGE_CASE_DATES
            )
        return (page_id, self.hot([*SHOPS, "go1"]), *period, self.moment(), body)

    def upload_line(self):
        year = self.choice(["2425", "2425", "2324"])
        student = str(self.hot(range(1, 36)))
        fields = [
            year,
            student,
            self.choice(["1", "01", "2"]),
            self.choice(["10", " 10 ", "20"]),
            "",
            "",
            "",
            "",
        ]
        if self.random() < 0.2:
            fields[self.randrange(4)] = self.choice(EDGE_CASE_NUMBERS)
        return ",".join(fields[: self.choice([4, 4, 4, 4, 7, 8, 3, 0])])

    def upload(self, file_id):
        lines = [
            "\N{BYTE ORDER MARK}header",
            *(self.upload_line() for _ in range(self.randrange(12))),
        ]
        received_at = datetime(2024, 8, 25) + timedelta(days=self.randrange(20))
        return (
            file_id,
            received_at,
            *self.or_null(self.choice(["\n", "\r\n", "\r\r\n"]).join(lines)),
        )

    def roster_line(self, line_number):
        enrolment = (
            "2425",
            self.hot(range(1, 31)),
            self.randrange(1, 6),
            self.hot([10, 20, 30, 40, 2**33]),
        )
        return (line_number, *self.or_null(*enrolment), "stale", "stale", 1)

    def registry_line(self, line_number):
        return (
            line_number,
            *self.or_null(self.hot(range(5, 40))),
            self.choice(REGISTRY_ADDRESSES),
        )

    def scan(self, seq):
        return (
            self.hot(range(90)),
            seq,
            *self.or_null(self.hot(SHOPS)),
            self.moment(),
            self.hot(PAYLOADS),
        )

    def entry(self, entry_id):
        raw_inputs = self.hot(AMOUNT_TEXTS), self.hot(CLASS_NAMES)
        return (
            entry_id,
            self.moment(),
            *self.or_null(self.hot(SHOPS)),
            self.hot(PAYLOADS),
            *raw_inputs,
        )

    def request(self, request_id):
        owner = self.hot([*VOUCHERS, "unknown"])
        txn_type = self.hot(["pay"] * 6 + ["PAY"])
        sender = self.choice([owner] * 8 + ["go1"])
        payment_fields = self.or_null(
            owner,
            txn_type,
            sender,
            self.hot(SHOPS),
            self.choice(AMOUNTS),
            self.hot(FEES),
        )
        optional_addresses = self.choices([None] * 12 + ["", "go1"], k=2)
        return (
            request_id,
            self.moment(),
            *payment_fields,
            *optional_addresses,
            None,
            self.hot(ERRORS),
        )


def generate_edge_case_tables(seed):
    """Return generated rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    txns = [rng.transaction(index) for index in range(900)]
    txns += [
        make_payment(
            f"chain{n}", f"c{n}" if n else "NV", f"c{n + 1}", 5, TERM_START + min(n, 4)
        )
        for n in range(7)
    ]
    txns += [
        make_payment("island", "i1", "i2", 5, TERM_START),
        make_payment("top-up", "COUNCIL", "MASTER", 5 * 10**8, TERM_START),
    ]
    return {
        "tariffs": TARIFFS,
        "shops": list(zip(SHOPS, [3, 5, 8, 9, 6], strict=True)),
        "roster": [
            rng.roster_line(line_number) for line_number in rng.line_numbers(70)
        ],
        "roster_files": [rng.upload(file_id) for file_id in rng.line_numbers(40)],
        "student_accounts": [
            rng.registry_line(line_number) for line_number in rng.line_numbers(70)
        ],
        "address_pool": [
            (ordinal, f"pool{index}")
            for index, ordinal in enumerate(rng.line_numbers(40))
        ],
        "issued_vouchers": ISSUED_VOUCHERS,
        "ledger_txns": [
            *rng.with_copies(txns),
            make_payment("never spent", "MASTER", "UNUSED", 30_110_000, TERM_START),
        ],
        "ledger_pages": [rng.page(page_id, txns) for page_id in rng.line_numbers(60)],
        "voucher_scans": rng.with_copies(
            [rng.scan(seq) for seq in rng.line_numbers(400)]
        ),
        "till_entries": rng.with_copies(
            [rng.entry(entry_id) for entry_id in range(400)]
        ),
        "payment_requests": rng.with_copies(
            [rng.request(request_id) for request_id in range(400)]
        ),
    }
