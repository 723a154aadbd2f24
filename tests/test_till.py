"""Tests for voucher codes and spending rules with hand-computed results. The malformed codes are synthetic."""

from datetime import datetime

from bookchit import cli
from bookchit.operators import policy, vouchers
from tests.support import (
    assert_rows_equal,
    base64url,
    make_df,
    make_payment,
    payload,
    voucher,
    write_tables,
)

MINE = voucher("MINE", cap=5_000_000)


def test_encoding_matches_standard_library_and_round_trips(spark):
    issued_rows = [
        MINE,
        ("EMPTY", [], 0, 0, b"", b"", b"", None),
        ("LONG", [], 0, 0, bytes(range(256)) * 400, b"s", b"kk", None),
    ]
    encoded_df = vouchers.encode_vouchers(
        make_df(spark, "issued_vouchers", issued_rows)
    ).select("payload")
    assert_rows_equal(encoded_df, [(payload(row),) for row in issued_rows])
    assert_rows_equal(
        vouchers.decode_vouchers(encoded_df),
        [(True, row[0], 1_000_000, 1000, *row[4:7]) for row in issued_rows],
    )


def test_decoding_is_independent_of_json_formatting_and_escapes(spark):
    documents = [
        '{"lsig": {"l": "AQ==", "sig": "Ag=="}, "sigkey": "Aw=="}',
        '{"lsig": {"l": "AQ\\u003d=", "sig": "Ag=="}, "sigkey": "Aw=="}',
        '{"lsig": {"sig": "Ag==", "l": "AQ=="}, "sigkey": "Aw=="}',
        ' {"sigkey":"Aw==",\n"lsig":{"arg":[],"l":"AQ==","sig":"Ag=="}}',
    ]
    payloads_df = make_df(
        spark,
        "payload string",
        [(f"{base64url(text.encode())},MINE,x,7,more",) for text in documents],
    )
    assert_rows_equal(
        vouchers.decode_vouchers(payloads_df),
        [(True, "MINE", None, 7, b"\x01", b"\x02", b"\x03")] * len(documents),
    )


def test_round_trip_check_detects_altered_and_missing_payloads(spark):
    altered_voucher = voucher("ALTERED")
    payloads_df = make_df(
        spark,
        "payload string",
        [(payload(MINE),), (payload((*altered_voucher[:6], b"other key")),)],
    )
    result_df = vouchers.check_round_trip(
        make_df(spark, "issued_vouchers", [MINE, altered_voucher, voucher("LOST")]),
        payloads_df,
    )
    assert_rows_equal(
        result_df.select("addr", "round_trip_ok"),
        [("MINE", True), ("ALTERED", False), ("LOST", False)],
    )


def test_malformed_payloads_are_flagged_and_decode_to_nulls(spark):
    valid_json = '{"lsig": {"l": "AAAA", "sig": "AAAA"}, "sigkey": "AAAA"}'
    documents = [
        valid_json[:-1],
        valid_json + "x",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        valid_json.replace("sigkey", "SigKey"),
    ]
    documents += [
        valid_json.replace('"AAAA"', value, 1)
        for value in ("1234", "true", "null", '["AAAA"]', '"AAA"', '"AA+/"')
    ]
    blobs = [base64url(text.encode()) for text in documents] + [
        base64url(valid_json.encode()[:-1] + b', "x": "\xff"}')
    ]
    malformed_payloads = [f"{blob},MINE,1,1000" for blob in blobs] + [
        payload(MINE, suffix) for suffix in ("1", "1,", "1,-1", "1," + "1" * 19)
    ]
    decoded_df = vouchers.decode_vouchers(
        make_df(
            spark, "payload string", [(text,) for text in [*malformed_payloads, None]]
        )
    )
    assert set(map(tuple, decoded_df.collect())) == {(False, *[None] * 6)}


def test_policy_reports_first_failed_rule_and_limits_are_inclusive(spark):
    boundary_request = {
        "voucher_addr": "MINE",
        "tx_type": "pay",
        "sender": "MINE",
        "receiver": "SHOP1",
        "amount": 5_000_000,
        "fee": 10_000,
    }
    cases = [
        ({}, None),
        ({}, None),
        ({"voucher_addr": "OTHER", "tx_type": "axfer"}, "no_policy"),
        ({"tx_type": "PAY", "fee": 10_001}, "type"),
        ({"sender": "OTHER"}, "sender"),
        ({"receiver": None}, "receiver"),
        ({"amount": 5_000_001}, "amount"),
        ({"close_to": ""}, "close"),
        ({"rekey_to": "OTHER"}, "rekey"),
        ({"fee": 10_001}, "fee"),
    ]
    requests = [
        boundary_request | overrides | {"request_id": request_id}
        for request_id, (overrides, _) in enumerate(cases)
    ]
    result_df = policy.check_policy(
        make_df(spark, "payment_requests", requests),
        make_df(spark, "issued_vouchers", [MINE]),
    )
    assert_rows_equal(
        result_df.select("request_id", "approved", "first_failure"),
        [
            (request_id, failure is None, failure)
            for request_id, (_, failure) in enumerate(cases)
        ],
    )


def test_screening_writes_payments_and_refusals(spark, tmp_path):
    funded_at = datetime(1970, 1, 1, 0, 1)
    just_after_funding = datetime(1970, 1, 1, 0, 1, 0, 1)
    entries = [
        (1, funded_at, "SHOP0", payload(MINE), "2.01", "3B"),
        (2, just_after_funding, "SHOP0", payload(MINE), "2.01", " "),
        (3, just_after_funding, "SHOP0", payload(MINE), "2.010001", "3B"),
        (4, just_after_funding, "SHOP0", payload(MINE), "0", ""),
        (5, just_after_funding, "SHOP0", payload(MINE), "1", ""),
        (6, just_after_funding, "SHOP0", "9780000000002", "0", ""),
    ]
    write_tables(
        tmp_path,
        till_entries=entries,
        issued_vouchers=[MINE],
        ledger_txns=[make_payment("F", "MASTER", "MINE", 2_011_000, 60)],
    )
    inputs = {
        "entries": "till_entries",
        "vouchers": "issued_vouchers",
        "ledger": "ledger_txns",
    }
    cli.main(
        [
            "screen",
            *(
                f"--{option}={tmp_path}/{name}.parquet"
                for option, name in inputs.items()
            ),
            f"--output={tmp_path}/out",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/planned_payments.parquet"),
        [
            (
                2,
                "MINE",
                "pay",
                "MINE",
                "SHOP0",
                2_010_000,
                1000,
                None,
                None,
                "Class Name:  ",
            )
        ],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/refused_entries.parquet").select(
            "request_id", "reason"
        ),
        [
            (1, "overspend"),
            (3, "overspend"),
            (4, "invalid_amount"),
            (5, "invalid_class"),
            (6, "bad_voucher"),
        ],
    )
