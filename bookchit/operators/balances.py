"""Compute account balances from confirmed payments: current, after each payment, and as of a given time.

Balances start at 0. A payment credits its amount to the receiver and debits the amount plus fee from the sender.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    left,
    lit,
    struct,
    substr,
    try_add,
    when,
    xxhash64,
)

from bookchit.functions.numbers import from_micro, zero_if_null, sum_or_zero, sum_where
from bookchit.functions.times import second_ceiling
from bookchit.operators import ledger
from bookchit.operators.joins import lookup
from bookchit.operators.ordered import (
    LastValue,
    PreviousValue,
    WindowStep,
    RunningSum,
    with_running_values,
    prune_skewed_groups,
)
from bookchit.operators.rows import union_by_name
from bookchit.programme import MINIMUM_BALANCE
from bookchit.workspace import checkpoint_and_measure

# Ledger ids are long hashes, so a short prefix distinguishes payments even when many share the same second.
_SHORT_ID_LENGTH = 12


def payment_legs(payments: DataFrame) -> DataFrame:
    """Return one row per payment and party, with its ``addr``, ``pays`` and ``receives`` flags, and balance ``change``.

    A self-payment has a single leg with both flags set.
    """
    is_sender = col("addr") == col("sender")
    is_receiver = col("addr") == col("receiver")
    change = zero_if_null(when(is_receiver, col("amount"))) - zero_if_null(
        when(is_sender, col("amount") + col("fee"))
    )
    parties = payments.withColumn(
        "addr", explode(array_distinct(array("sender", "receiver")))
    )
    return parties.withColumns(
        {"pays": is_sender, "receives": is_receiver, "change": change}
    )


def compute_balances(txns: DataFrame) -> DataFrame:
    """Return the totals received, sent and paid in fees per ``addr``, and its ``balance`` in micro-units and units."""
    return (
        payment_legs(ledger.payments(txns, "sender", "receiver", "amount", "fee"))
        .groupBy("addr")
        .agg(
            sum_where(col("receives"), "amount").alias("received"),
            sum_where(col("pays"), "amount").alias("sent"),
            sum_where(col("pays"), "fee").alias("fees"),
            F.sum("change").alias("balance"),
        )
        .withColumn("balance_units", from_micro(col("balance")))
    )


def get_account_balance(txns: DataFrame, addr: str) -> DataFrame:
    """Return a single row with the ``balance`` of the given account."""
    account_payments = ledger.filter_complete_payments(txns).filter(
        (col("sender") == addr) | (col("receiver") == addr)
    )
    changes = ledger.each_once(
        payment_legs(account_payments).filter(col("addr") == addr), "change"
    )
    return changes.agg(sum_or_zero("change").alias("balance"))


def with_sender_balance(df: DataFrame, txns: DataFrame) -> DataFrame:
    """Add the current ``balance`` of each row's sender, or 0 if the sender is not in the ledger."""
    sender_balances = compute_balances(txns).select(
        col("addr").alias("sender"), "balance"
    )
    return lookup(df, sender_balances, "sender").withColumn(
        "balance", zero_if_null("balance")
    )


def with_sender_balance_before(
    df: DataFrame, txns: DataFrame, timestamp_column: str
) -> DataFrame:
    """Add the ``balance`` of each row's sender from the payments strictly before ``timestamp_column``.

    Also adds ``last_id``, the last of those payments. Rows and payments are unioned into one timeline per
    account instead of being joined, so the cost stays linear even if an account has many rows on both sides.
    ``df`` is read twice, so pass a checkpoint or a stored table.
    """
    senders = df.select(col("sender").alias("addr")).distinct()
    account_legs = lookup(
        payment_legs(ledger.filter_complete_payments(txns)),
        senders,
        "addr",
        "left_semi",
    )
    queries = df.select(
        col("sender").alias("addr"),
        second_ceiling(col(timestamp_column)).alias("round_time"),
        xxhash64("*").alias("seq"),
        struct("*").alias("question"),
    )
    timeline = with_running_values(
        union_by_name(
            ledger.each_once(account_legs, "addr", "round_time", "seq", "change"),
            queries,
        ),
        ["addr"],
        ["round_time", col("question").isNull(), "seq", "id"],
        {"balance": RunningSum(col("change")), "last_id": LastValue(col("id"))},
    )
    return timeline.filter("question IS NOT NULL").select(
        "question.*", "balance", "last_id"
    )


def _checkpoint_payments(txns: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the complete payments, including duplicates, and return them with their row count."""
    payments = ledger.filter_complete_payments(txns).select(
        *ledger.LEDGER_ORDER, "tx_type", "sender", "receiver", "amount", "fee"
    )
    payments, metrics = checkpoint_and_measure(payments, rows=count("*"))
    return payments, metrics["rows"]


def _account_timelines(
    payments: DataFrame,
    payment_count: int,
    extra_columns: Mapping[str, Column],
    *steps: WindowStep,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Return deduplicated :func:`payment_legs` with ``extra_columns`` and the running ``steps`` per ``addr``.

    Takes the output of :func:`_checkpoint_payments`. Partitioning by account already co-locates duplicates, so they
    are dropped without an extra shuffle. If only some addresses are ``needed``, the largest of the other accounts
    are pruned. The caller must filter out the rest.
    """

    def deduplicate(legs: DataFrame) -> DataFrame:
        columns = "addr", "round_time", "seq", "change", *extra_columns
        return ledger.payments(legs, *columns, sort_by=["addr", *ledger.LEDGER_ORDER])

    legs, size = (
        payment_legs(payments).withColumns(dict(extra_columns)),
        2 * payment_count,
    )
    if needed is not None:
        legs = prune_skewed_groups(legs, size, keep=needed.select("addr"))
    return with_running_values(
        legs, ["addr"], ledger.LEDGER_ORDER, *steps, size=size, drop_copies=deduplicate
    )


def _with_short_ids(payments: DataFrame) -> DataFrame | None:
    """Truncate each ``id`` and put the suffix in ``id_rest``, or return ``None`` if distinct payments would collide.

    If only duplicates share a timestamp and short id, short ids order and identify payments just as full ids do.
    """
    id_parts = {
        "id": left("id", lit(_SHORT_ID_LENGTH)),
        "id_rest": substr("id", lit(_SHORT_ID_LENGTH + 1)),
    }
    row_hash = xxhash64(*payments.columns)
    prefix_groups = payments.groupBy(xxhash64("round_time", id_parts["id"])).agg(
        (F.min(row_hash) != F.max(row_hash)).alias("differ")
    )
    if prefix_groups.filter("differ").count():
        return None
    return payments.withColumns(id_parts).withMetadata(
        "id", payments.schema["id"].metadata
    )


def balances_after_each_payment(txns: DataFrame) -> DataFrame:
    """Return every payment with the running ``sender_balance`` and ``receiver_balance`` after it is applied.

    Both legs of a payment are shuffled by account and then by payment, and the id makes up half of the shuffled data.
    So when short ids are unambiguous, only the receiver's leg carries the id suffix and the amount.
    """
    payments, payment_count = _checkpoint_payments(txns)
    is_sender = col("pays")
    is_receiver = col("receives")
    extra_columns = {
        "sent": when(is_sender, col("amount")),
        "received": when(is_receiver, col("amount")),
    }
    if (shortened := _with_short_ids(payments)) is not None:
        payments = shortened
        extra_columns |= {
            "sent": when(is_sender, True),
            "id_rest": when(is_receiver, col("id_rest")),
        }
    else:
        # Legs omit these fields. Rows that share an id but differ in them are not duplicates and must all be kept.
        extra_columns |= {
            "terms": xxhash64("sender", "receiver", "fee"),
            "id_rest": lit(""),
        }
    timeline = _account_timelines(
        payments, payment_count, extra_columns, {"balance": RunningSum(col("change"))}
    )

    def get_leg_value(role: str, column: str) -> Column:
        return F.max(when(isnotnull(role), col(column)))

    # A payment's two legs are in different partitions, so partial aggregation before the shuffle would only add a sort.
    legs_by_payment = timeline.repartition("id", "round_time").groupBy(
        "id", "round_time"
    )
    merged = legs_by_payment.agg(
        F.max("id_rest").alias("id_rest"),
        get_leg_value("sent", "addr").alias("sender"),
        get_leg_value("received", "addr").alias("receiver"),
        F.max("received").alias("amount"),
        get_leg_value("sent", "balance").alias("sender_balance"),
        get_leg_value("received", "balance").alias("receiver_balance"),
    )
    return merged.withColumn("id", concat("id", "id_rest")).drop("id_rest")


def find_low_balance_periods(
    txns: DataFrame, accounts: DataFrame, minimum: int = MINIMUM_BALANCE
) -> DataFrame:
    """Return each maximal run of payments that leave one of ``accounts`` below ``minimum``, and the next payment's time.

    Periods are keyed by the number of earlier payments that left a sufficient balance, which is the same for a
    period and for the payment that ends it. ``accounts`` is joined to the periods rather than to the payments, to
    avoid shuffling the payments a second time.
    """
    meets_minimum = col("balance") >= minimum
    timeline = _account_timelines(
        *_checkpoint_payments(txns),
        {},
        # Sum as decimals so that an account outside the requested set cannot overflow and fail the job.
        {"balance": RunningSum(col("change").cast("decimal(19, 0)"))},
        {
            "with_enough": RunningSum(meets_minimum.cast("int")),
            "was_low": PreviousValue(~meets_minimum),
        },
        needed=accounts,
    )
    first_payment = F.min(struct(*ledger.LEDGER_ORDER))
    periods = (
        timeline.filter(~meets_minimum | col("was_low"))
        .groupBy(
            "addr", (col("with_enough") - meets_minimum.cast("int")).alias("spell")
        )
        .agg(
            first_payment["id"].alias("start_id"),
            first_payment["round_time"].alias("start_time"),
            F.max(when(meets_minimum, col("round_time"))).alias("end_time"),
            count_if(~meets_minimum).alias("payments"),
            F.min("balance").alias("lowest"),
        )
        .drop("spell")
    )
    return lookup(periods, accounts, "addr", "left_semi").withColumn(
        "lowest", col("lowest").cast("bigint")
    )


def payment_cost() -> Column:
    """Return amount plus fee for an intended payment. The inputs are unvalidated, so overflow yields null."""
    return try_add("amount", "fee")


def check_funds(requests: DataFrame, txns: DataFrame) -> DataFrame:
    """Return distinct requests with their ``cost``, the sender's current ``balance`` and an ``overspend`` flag."""
    costs = requests.select(
        "request_id", "sender", payment_cost().alias("cost")
    ).distinct()
    return with_sender_balance(costs, txns).withColumn(
        "overspend", col("cost") > col("balance")
    )
