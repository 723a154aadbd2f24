"""Match intended payments to ledger transactions by payment fields and time proximity, as they share no id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    sort_array,
    struct,
)

from bookchit.functions.cases import first_matching_case
from bookchit.functions.numbers import floor_div, zero_if_null
from bookchit.functions.times import second_floor
from bookchit.operators import ledger
from bookchit.operators.joins import lookup
from bookchit.operators.till import filter_valid_entries
from bookchit.workspace import materialize

TILL_WAIT_SECONDS = 60


def match_payments(
    claims: DataFrame, payments: DataFrame, match_keys: Sequence[str], wait_seconds: int
) -> DataFrame:
    """Match each claim to the flat ledger rows with equal ``match_keys``, 0 to ``wait_seconds`` after its ``sent_at``.

    Returns ``request_id``, the number of ``candidates``, and the ``txn_id``, ``seq`` and ``delay_seconds`` of the
    earliest. To avoid a many-to-many join, transactions are aggregated per second and collected into time buckets
    the size of the wait window. Each claim then looks up a single array covering at most two windows.
    """

    def to_bucket(column: str) -> Column:
        return floor_div(col(column), wait_seconds + 1)

    join_keys = [*match_keys, "slot"]
    claims = claims.withColumn("slot", to_bucket("sent_at"))
    candidate_payments = lookup(
        payments, claims.select(*match_keys).distinct(), match_keys, "left_semi"
    )
    buckets = (
        ledger.each_once(candidate_payments, *match_keys, "round_time", "seq")
        .groupBy(*match_keys, "round_time")
        .agg(count("*").alias("txns"), F.min(struct("seq", "id")).alias("first"))
        .withColumn(
            "slot", explode(array(to_bucket("round_time"), to_bucket("round_time") - 1))
        )
        .groupBy(*join_keys)
        .agg(
            sort_array(collect_list(struct("round_time", "txns", "first"))).alias(
                "seconds"
            )
        )
    )
    sent_at = col("sent_at")
    seconds_in_window = F.filter(
        "seconds",
        lambda second: (second["round_time"] - sent_at).between(0, wait_seconds),
    )
    candidate_count = aggregate(
        "seconds.txns", lit(0).cast("bigint"), lambda acc, txn_count: acc + txn_count
    )
    earliest = get("seconds", 0)
    return (
        lookup(claims, buckets, join_keys)
        .withColumn("seconds", seconds_in_window)
        .select(
            "request_id",
            zero_if_null(candidate_count).alias("candidates"),
            earliest["first"]["id"].alias("txn_id"),
            earliest["first"]["seq"].alias("seq"),
            (earliest["round_time"] - sent_at).alias("delay_seconds"),
        )
    )


def reconcile_till_entries(
    entries: DataFrame, txns: DataFrame, wait_seconds: int = TILL_WAIT_SECONDS
) -> DataFrame:
    """Label each valid till entry ``confirmed``, ``unconfirmed``, or ``contested`` if another matches its transaction."""
    match_keys = ["sender", "receiver", "amount"]
    claims = filter_valid_entries(entries).select(
        "request_id", *match_keys, second_floor(col("entered_at")).alias("sent_at")
    )
    claims = materialize(claims.distinct(), "till-claims")
    matched = materialize(
        match_payments(claims, ledger.filter_payments(txns), match_keys, wait_seconds),
        "till-matches",
    )
    contested = (
        matched.groupBy("txn_id").agg(count("*").alias("claims")).filter("claims > 1")
    )
    status = first_matching_case(
        {"unconfirmed": col("candidates") == 0, "contested": col("claims").isNotNull()},
        "confirmed",
    )
    return lookup(matched, contested, "txn_id").select(
        "request_id", "candidates", "txn_id", "delay_seconds", status.alias("status")
    )
