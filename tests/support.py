"""Helpers to build input tables and to compare results."""

import base64
import csv
import json
import math
import os
import re
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bookchit.operators.ordered import WINDOW_ROWS_SETTING
from bookchit.schemas import TABLE_SCHEMAS

# Simulate large data with small inputs: disable auto-broadcast and partition coalescing, and force group slicing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    WINDOW_ROWS_SETTING: "5",
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def get_sample_data_dir(scale_factor):
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def new_session_with_settings(spark, settings):
    """Create a new session from ``spark`` with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or partial dicts. ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    rows = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def add_parquet_file(folder, table_name, rows):
    """Atomically add a Parquet file to a table in ``folder``, so a running stream never reads a partial file."""
    path = Path(folder, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path / "_incoming")
    (path / "_incoming").rename(path / f"part-{len(list(path.iterdir())):03}.parquet")


def write_tables(folder, **rows):
    """Write all input tables to ``folder`` and return its path. Tables not given in ``rows`` are empty."""
    for table_name in TABLE_SCHEMAS:
        add_parquet_file(folder, table_name, rows.get(table_name, []))
    return str(folder)


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(row):
    return repr(
        [round(value, 6) if isinstance(value, float) else value for value in row]
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that the rows match, ignoring order but counting duplicates. Either side may be a DataFrame."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    if len(actual) == len(expected) and all(
        len(a) == len(b) and all(map(_values_match, a, b))
        for a, b in zip(actual, expected, strict=True)
    ):
        return
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    unexpected = list(actual_counts - expected_counts)[:4]
    missing = list(expected_counts - actual_counts)[:4]
    raise AssertionError(
        f"{len(actual)} rows for {len(expected)}\n{unexpected=}\n{missing=}"
    )


def assert_matches_sql(result_df, folder, sql):
    """Assert that column names, types and rows match the DuckDB query result. Return the row count."""
    expected = connect_duckdb(folder).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
    rows = expected.fetchall()
    assert_rows_equal(result_df, rows)
    return len(rows)


def capture_planned_shuffles(job):
    """Return a list of column sets, one per shuffle, for each DataFrame ``job()`` checkpoints, writes or returns."""
    captured_dfs = []
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget

    def capture(rows):
        captured_dfs.append(rows)
        return rows

    with (
        patch.object(DataFrame, "checkpoint", lambda rows: checkpoint(capture(rows))),
        patch.object(DataFrame, "write", property(lambda rows: write(capture(rows)))),
    ):
        capture(job())
    return [_shuffled_columns(df) for df in captured_dfs]


def _shuffled_columns(rows):
    # An already executed plan lists its shuffles twice, so explain a fresh one.
    plan = rows._sc._jvm.PythonSQLUtils.explainString(
        rows.select("*")._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


def read_csv_rows(folder):
    """Return the header and rows of the CSV part files in ``folder``, in file order."""
    headers, rows = set(), []
    for part_path in sorted(Path(folder).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *body = csv.reader(csv_file)
        headers.add(tuple(header))
        rows += body
    (header,) = headers
    return list(header), rows


def make_payment(txn_id, sender, receiver, amount, time, seq=0, fee=1000, note=None):
    """Build a ledger row for a payment."""
    return (
        txn_id,
        sender,
        "pay",
        time,
        seq,
        fee,
        {"amount": amount, "receiver": receiver},
        note,
    )


def voucher(
    addr, cap=30_000_000, receivers=("SHOP0", "SHOP1"), label=None, max_fee=10_000
):
    """Build an issued voucher row with a dummy program, signature and key."""
    return (
        addr,
        list(receivers),
        cap,
        max_fee,
        b"program of " + addr.encode(),
        b"\xfb\xff\xbf" * 21,
        b"key",
        label,
    )


def base64url(data):
    return base64.urlsafe_b64encode(data).decode()


def payload(issued, tail="1000000,1000"):
    """Build the printed payload for a :func:`voucher` using the standard library."""
    program, sig, sigkey = map(base64url, issued[4:7])
    document = json.dumps({"lsig": {"l": program, "sig": sig}, "sigkey": sigkey})
    return f"{base64url(document.encode())},{issued[0]},{tail}"
