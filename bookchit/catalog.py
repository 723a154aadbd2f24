"""Registry of the jobs that run on a data directory, and the reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from bookchit.plans import (
    audits,
    balances,
    issuance,
    ledger,
    payments,
    predictions,
    reporting,
    roster,
    spending,
    vouchers,
)
from bookchit.streaming import ledger as ledger_streams
from bookchit.streaming import payments as payment_streams
from bookchit.streaming import roster as roster_streams
from bookchit.streaming import scans as scan_streams

_BATCH_MODULES = (
    reporting,
    issuance,
    vouchers,
    payments,
    ledger,
    roster,
    balances,
    spending,
    audits,
    predictions,
)
_STREAMING_MODULES = (ledger_streams, payment_streams, scan_streams, roster_streams)


def _required_parameters(function: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and _required_parameters(function) == ["spark", "data_dir"]
    }


def get_expected_sql(name: str) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or ``None`` if it has no SQL equivalent.

    The query is written for clarity rather than speed. Tests compare the job's output against it.
    """
    for package in ("bookchit.plans", "bookchit.streaming"):
        sql_file = files(package).joinpath(f"sql/{name}.sql")
        if sql_file.is_file():
            return with_shared_relations(sql_file.read_text("utf-8"))
    return None


def with_shared_relations(query: str) -> str:
    """Prepend the shared relation definitions, such as ``payments`` and ``students``, to a DuckDB query."""
    shared_sql = (
        files("bookchit.plans").joinpath("sql/shared_relations.sql").read_text("utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{query})"
