"""Ledger views shared by the jobs: transactions, payments, shop receipts and voucher purchases.

Exports contain exact duplicates of transactions. Functions that take ``columns`` deduplicate after filtering
and select only ``id`` and those columns, to minimise the amount of data shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from bookchit.functions.times import is_in_period
from bookchit.operators.joins import broadcast_if_small, lookup, filter_not_null
from bookchit.programme import COUNCIL, PROBE_AMOUNT, Period

# The order in which transactions take effect.
LEDGER_ORDER = ("round_time", "seq", "id")
_UNIQUE_METADATA_KEY = "bookchit.unique"


def flatten_payment(txns: DataFrame) -> DataFrame:
    """Flatten the payment struct into ``amount`` and ``receiver``. An already flat ledger is returned unchanged."""
    if "payment_transaction" not in txns.columns:
        return txns
    return txns.select("*", "payment_transaction.*").drop("payment_transaction")


def nest_payment(flat_txns: DataFrame) -> DataFrame:
    """Invert :func:`flatten_payment`. The payment struct is null when both amount and receiver are null."""
    payment = when(
        isnotnull("amount") | isnotnull("receiver"), struct("amount", "receiver")
    )
    return flat_txns.withColumn("payment_transaction", payment).drop(
        "amount", "receiver"
    )


def filter_payments(txns: DataFrame) -> DataFrame:
    """Return flattened ``pay`` transactions, including duplicates and rows with a null amount or receiver."""
    return flatten_payment(txns).filter("tx_type = 'pay'")


def filter_complete_payments(txns: DataFrame) -> DataFrame:
    """Return flattened ``pay`` transactions with a non-null amount and receiver, including duplicates."""
    return filter_not_null(filter_payments(txns), "amount", "receiver")


def filter_by_period(txns: DataFrame, period: Period) -> DataFrame:
    """Return transactions confirmed in ``period``, pruning partitions if the ledger is partitioned by UTC ``day``."""
    if "day" in txns.columns:
        txns = txns.filter((col("day") >= period.start) & (col("day") < period.end))
    return txns.filter(is_in_period(col("round_time"), period))


def exclude_council(txns: DataFrame, council: str = COUNCIL) -> DataFrame:
    """Drop transactions sent by the council, since they are not voucher spending."""
    return txns.filter(~col("sender").eqNullSafe(council))


def mark_unique(txns: DataFrame) -> DataFrame:
    """Mark ``id`` as unique, without checking it, so that :func:`each_once` skips deduplication.

    The flag propagates with the ``id`` column's metadata. Do not add other rows to the result.
    """
    return txns.withMetadata("id", {_UNIQUE_METADATA_KEY: True})


def each_once(
    txns: DataFrame, *columns: Column | str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Select ``id`` and ``columns`` and deduplicate the transactions.

    With ``sort_by``, deduplication uses a sort led by those columns instead of hash aggregation. Input already
    partitioned by some of them is not reshuffled, and a downstream window with that ordering needs no extra sort.
    """
    df = txns.select("id", *columns)
    if df.schema["id"].metadata.get(_UNIQUE_METADATA_KEY):
        return df
    if not sort_by:
        return df.distinct()
    dedup_window = Window.partitionBy(
        *sort_by, *(name for name in df.columns if name not in sort_by)
    ).orderBy("id")
    return (
        df.withColumn("_copy", row_number().over(dedup_window))
        .filter("_copy = 1")
        .drop("_copy")
    )


def payments(
    txns: DataFrame, *columns: Column | str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Return deduplicated complete payments, which are the transactions that transfer funds."""
    return each_once(filter_complete_payments(txns), *columns, sort_by=sort_by)


def _shop_lookup(shops: DataFrame, join_key: str, *columns: Column) -> DataFrame:
    return broadcast_if_small(shops.select(col("addr").alias(join_key), *columns))


def filter_to_shops(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Keep rows whose ``shop`` is a registered shop."""
    return lookup(df, _shop_lookup(shops, "shop"), "shop", "left_semi")


def exclude_shops(df: DataFrame, shops: DataFrame, addr_col: str) -> DataFrame:
    """Drop rows whose ``addr_col`` is the address of a registered shop."""
    return lookup(df, _shop_lookup(shops, addr_col), addr_col, "left_anti")


def flag_shop(
    df: DataFrame, shops: DataFrame, addr_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether ``addr_col`` is the address of a registered shop."""
    flagged = lookup(
        df, _shop_lookup(shops, addr_col, lit(True).alias(flag_col)), addr_col
    )
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def expand_by_shop(flat_txns: DataFrame, shops: DataFrame) -> DataFrame:
    """Explode each transaction into one row per registered ``shop`` that is its sender or receiver."""
    parties = flat_txns.withColumn(
        "shop", explode(array_distinct(array("sender", "receiver")))
    )
    return filter_to_shops(parties, shops)


def shop_receipts(txns: DataFrame, shops: DataFrame) -> DataFrame:
    """Return payments above the probe amount from any sender to a registered ``shop``, including duplicates."""
    receipts = (
        filter_payments(txns)
        .filter(col("amount") > PROBE_AMOUNT)
        .withColumnRenamed("receiver", "shop")
    )
    return filter_to_shops(receipts, shops)


def distinct_receipts(
    txns: DataFrame, shops: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return deduplicated shop receipts with ``id``, the payer's ``addr``, ``amount`` and ``columns``."""
    return each_once(
        shop_receipts(txns, shops), col("sender").alias("addr"), "amount", *columns
    )


def totals_per_payer(
    txns: DataFrame, shops: DataFrame, **group_by: Column
) -> DataFrame:
    """Count (``purchases``) and sum (``amount``) shop receipts by payer ``addr``, ``shop`` and ``group_by``.

    Pre-aggregating reduces a high-volume payer to a few rows before any downstream join.
    """
    receipts = distinct_receipts(
        txns, shops, "shop", *(expr.alias(name) for name, expr in group_by.items())
    )
    return receipts.groupBy("addr", "shop", *group_by).agg(
        count("*").alias("purchases"), F.sum("amount").alias("amount")
    )


def filter_to_vouchers(
    df: DataFrame, vouchers: DataFrame, addr_col: str = "sender"
) -> DataFrame:
    """Keep rows whose ``addr_col`` is the address of an issued voucher."""
    return lookup(
        df, vouchers.select(col("addr").alias(addr_col)), addr_col, "left_semi"
    )


def purchases(
    txns: DataFrame, shops: DataFrame, vouchers: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return deduplicated shop receipts paid by vouchers: ``id``, ``sender``, ``shop``, ``amount`` and ``columns``."""
    return filter_to_vouchers(
        each_once(shop_receipts(txns, shops), "sender", "shop", "amount", *columns),
        vouchers,
    )
