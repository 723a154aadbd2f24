"""Tests comparing column expressions with Python's standard library. All malformed inputs are synthetic."""

import base64
import json
import random
import re
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction
from itertools import product
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from bookchit.functions import encodings, labels, numbers, times
from bookchit.programme import parse_calendar_date
from tests.support import make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        row[1] for row in sorted(df.select("place", column_fn(col("value"))).collect())
    ]


def assert_evaluates_to(spark, column_fn, expected, data_type="string"):
    assert (
        dict(
            zip(expected, evaluate(spark, column_fn, expected, data_type), strict=True)
        )
        == expected
    )


def test_to_micro_edge_cases(spark):
    expected = {
        "2.01": 2_010_000,
        "0.0000009": 0,
        "0." + "9" * 60: 999_999,
        "-1.0000019": -1_000_001,
        " .5 ": 500_000,
        "7.": 7_000_000,
        "+125E-2": 1_250_000,
        "0" * 50 + "3": 3_000_000,
        "1" + "0" * 50 + "e-50": 1_000_000,
        "0e" + "9" * 400: 0,
        "1e-" + "9" * 400: 0,
        "1e" + "9" * 400: None,
        "9223372036854.775807": 2**63 - 1,
        "9223372036854.775808": None,
        "-9223372036854.775808": -(2**63),
    }
    invalid = [
        None,
        "",
        ".",
        "12,50",
        "NaN",
        "inf",
        "1.5d",
        "1e",
        "e5",
        "1\n",
        "\t1",
        "1 2",
        "--1",
        "1_0",
        "٣",
    ]
    assert_evaluates_to(spark, numbers.to_micro, expected | dict.fromkeys(invalid))


def test_to_micro_matches_exact_fractions(spark):
    def reference_to_micro(text):
        try:
            micro = int(Fraction(text) * 10**6)
        except ValueError:
            return None
        return micro if -(2**63) <= micro < 2**63 else None

    rng = random.Random(3)
    texts = {
        "".join(rng.choices("0001235999..e-+ ", k=rng.randrange(1, 7)))
        for _ in range(6000)
    }
    texts |= {
        f"{rng.randrange(10**14)}.{rng.randrange(10**14)}e{rng.randrange(-20, 3)}"
        for _ in range(1000)
    }
    assert_evaluates_to(
        spark, numbers.to_micro, {text: reference_to_micro(text) for text in texts}
    )


def test_from_micro_returns_exact_decimals(spark):
    assert_evaluates_to(
        spark,
        numbers.from_micro,
        {value: Decimal(value).scaleb(-6) for value in (0, -1, 2**63 - 1, -(2**63))},
        "bigint",
    )


def test_parse_long_strict_raises_and_reports_malformed_value(spark):
    assert_evaluates_to(
        spark,
        lambda text: numbers.parse_long_strict(text, "the id"),
        {"17": 17, " 017 ": 17, "": None, None: None},
    )
    with pytest.raises(SparkRuntimeException, match="the id is not a whole number: 1O"):
        evaluate(spark, lambda text: numbers.parse_long_strict(text, "the id"), ["1O"])


@pytest.mark.parametrize("zone", ["UTC", "Europe/Rome"])
def test_format_ctime_matches_python_ctime(spark, zone):
    timestamps = [
        -1,
        0,
        951_782_400,
        5_000_000_000,
        *range(1_725_148_800, 1_730_500_000, 1_747),
    ]
    expected = {
        ts: datetime.fromtimestamp(ts, timezone.utc).astimezone(ZoneInfo(zone)).ctime()
        for ts in timestamps
    }
    assert_evaluates_to(
        spark, lambda epoch: times.format_ctime(epoch, zone), expected, "bigint"
    )


def test_timestamps_round_to_epoch_seconds(spark):
    timestamps = [
        datetime(2024, 9, 8, 0, 30),
        datetime(2024, 9, 8, 0, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    assert evaluate(spark, times.second_floor, timestamps, "timestamp_ntz") == [
        1_725_755_400,
        1_725_755_400,
        -1,
    ]
    assert evaluate(spark, times.second_ceiling, timestamps, "timestamp_ntz") == [
        1_725_755_400,
        1_725_755_401,
        0,
    ]


def test_spark_and_python_calendar_date_parsers_agree(spark):
    def parse_or_none(text):
        try:
            return parse_calendar_date(text)
        except ValueError:
            return None

    parts = ["0", "2", "02", "4", "12", "13", "29", "31", "002", " 1", ""]
    expected = {
        "/".join(fields): parse_or_none("/".join(fields))
        for fields in product(
            parts, parts, ["00", "23", "24", "99", "4", "2024", "24\n"]
        )
    }
    assert (expected["12/31/99"], expected["2/29/24"], expected["2/29/23"]) == (
        date(2099, 12, 31),
        date(2024, 2, 29),
        None,
    )
    assert_evaluates_to(spark, times.parse_calendar_date, expected)


def test_base64url_round_trip_at_every_length(spark):
    blobs = [
        b"\xfb\xff\xbf",
        *(random.Random(size).randbytes(size) for size in range(200)),
    ]
    encoded = evaluate(spark, encodings.to_base64url, blobs, "binary")
    assert encoded == [base64.urlsafe_b64encode(blob).decode() for blob in blobs]
    assert evaluate(spark, encodings.from_base64url, encoded) == blobs


def test_malformed_base64url_returns_null(spark):
    assert_evaluates_to(
        spark,
        encodings.from_base64url,
        dict.fromkeys(
            ["AA", "AAA\n", "A===", "====", "AA=A", "+/+/", "AA==AAAA", "èè", None]
        ),
    )


def test_only_one_complete_json_object_is_accepted(spark):
    valid_json = (
        '{"a": {"b": [1, {"c": null}]}, "n": [{"n": 7, "s": "x\\n"}], "z": -1.5e3}'
    )
    texts = [
        valid_json,
        f"\n {valid_json}\t",
        "{}",
        "",
        "null",
        "[]",
        f"[{valid_json}]",
        "{'n': []}",
        '{"z": NaN}',
        '{"z": 01}',
    ]
    texts += [
        valid_json + suffix
        for suffix in ("x", ",", "]", "]}", valid_json, f",{valid_json}", '],"x":[1')
    ]
    texts += [f'1],"items":[{{}},{valid_json}']
    texts += [valid_json[:i] for i in range(len(valid_json))] + [
        valid_json[:i] + valid_json[i + 1 :] for i in range(len(valid_json))
    ]
    texts += [
        valid_json[:i] + char + valid_json[i:]
        for i in range(len(valid_json))
        for char in ',"}]\n'
    ]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    assert_evaluates_to(
        spark,
        lambda text: encodings.parse_json_object(
            text, "n array<struct<n int>>"
        ).isNotNull(),
        {text: is_json_object(text) for text in texts},
    )


def test_policy_values_are_inserted_literally(spark):
    template = "!!!ADDRESS!!! %s\r\n!!!RECEIVER2!!!|!!!RECEIVER1!!!|!!!AMOUNT!!!"
    receivers = [["!!!AMOUNT!!!", "$1\\"], ["a"], ["a", None], ["a", "b", "c"]]
    rendered = evaluate(
        spark,
        lambda shops: labels.policy_text(template, lit("me"), shops, lit(-5)),
        receivers,
        "array<string>",
    )
    assert rendered == ["!me! %s\r\n$1\\|!!!AMOUNT!!!|-5", None, None, None]


def test_class_labels_are_normalized(spark):
    names = ["3b", " 3 B ", "3-B", "è", "", "ßı1"]
    assert_evaluates_to(
        spark,
        labels.class_label,
        {name: re.sub("[^A-Za-z0-9]", "", name).upper() or None for name in names},
    )
