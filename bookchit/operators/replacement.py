"""Voucher replacement. A signed voucher's shop list is immutable, so removing a shop requires a new account."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from bookchit.functions.numbers import zero_if_null
from bookchit.operators import ledger
from bookchit.operators.issuance import (
    InsufficientAddressesError,
    get_first_shop_addresses,
)
from bookchit.operators.joins import lookup, filter_not_null
from bookchit.operators.ordered import with_row_number
from bookchit.operators.rows import union_by_name
from bookchit.operators.students import current_accounts
from bookchit.programme import PROBE_AMOUNT, RESERVE, SHOPS_PER_POLICY
from bookchit.workspace import materialize, materialize_and_measure


def find_vouchers_to_replace(
    vouchers: DataFrame,
    shops: DataFrame,
    txns: DataFrame,
    registry: DataFrame,
    removed_shops: Collection[str],
) -> DataFrame:
    """Find active vouchers with unspent value that reference an unlisted shop or one in ``removed_shops``.

    Returns ``old_addr``, the number of ``students`` using that account, the unspent ``cap``, and the new
    ``receivers``: the voucher's remaining shops, padded to two with the first active shops in the list.
    """
    active_shops = shops.filter(~col("addr").isin(list(removed_shops)))
    student_counts = (
        current_accounts(registry).groupBy("addr").agg(count("*").alias("students"))
    )
    affected = materialize(
        _vouchers_with_removed_shops(vouchers, active_shops).join(
            student_counts, "addr"
        ),
        "affected-vouchers",
    )
    fallback_shops = lit(
        [shop for shop in get_first_shop_addresses(active_shops) if shop is not None]
    ).cast("array<string>")
    candidates = affected.join(
        _spending_per_voucher(affected, shops, txns), "addr", "left"
    ).select(
        col("addr").alias("old_addr"),
        "students",
        (col("max_amount") - zero_if_null("spent")).try_cast("bigint").alias("cap"),
        F.slice(array_union("kept_shops", fallback_shops), 1, SHOPS_PER_POLICY).alias(
            "receivers"
        ),
    )
    return candidates.filter("cap > 0")


def _vouchers_with_removed_shops(
    vouchers: DataFrame, active_shops: DataFrame
) -> DataFrame:
    voucher_shops = filter_not_null(
        vouchers.select(
            "addr", "max_amount", posexplode("receivers").alias("slot", "shop")
        ),
        "shop",
    )
    retained_shops = sort_array(
        collect_list(when(col("remains"), struct("slot", "shop")))
    )["shop"]
    return (
        ledger.flag_shop(voucher_shops, active_shops, "shop", "remains")
        .groupBy("addr", "max_amount")
        .agg(
            retained_shops.alias("kept_shops"),
            collect_set(when(~col("remains"), col("shop"))).alias("lost_shops"),
        )
        .filter(size("lost_shops") > 0)
    )


def _spending_per_voucher(
    affected: DataFrame, shops: DataFrame, txns: DataFrame
) -> DataFrame:
    """Sum each affected voucher's payments to listed shops and its own shops. Filters before deduplicating."""
    payments = (
        ledger.filter_complete_payments(txns)
        .filter(col("amount") > PROBE_AMOUNT)
        .withColumnRenamed("sender", "addr")
    )
    payments = lookup(payments, affected.select("addr", "lost_shops"), "addr", "inner")
    purchases = ledger.flag_shop(payments, shops, "receiver", "listed").filter(
        "listed OR array_contains(lost_shops, receiver)"
    )
    amounts = ledger.each_once(purchases, "addr", col("amount").cast("decimal(19)"))
    return amounts.groupBy("addr").agg(F.sum("amount").alias("spent"))


def assign_new_addresses(
    replacements: DataFrame, pool: DataFrame, *in_use_dfs: DataFrame
) -> DataFrame:
    """Add ``new_addr`` and ``funding_amount``, pairing the n-th ``old_addr`` with the n-th available pool address.

    Addresses in ``in_use_dfs`` are excluded. Raises :class:`InsufficientAddressesError` if too few remain.
    """
    used = union_by_name(*(df.select("addr") for df in in_use_dfs)).distinct()
    available = (
        filter_not_null(pool, "addr")
        .groupBy("addr")
        .agg(F.min("ordinal").alias("ordinal"))
        .join(used, "addr", "left_anti")
    )
    replacements, replacement_stats = materialize_and_measure(
        replacements, "vouchers-due", rows=count("*")
    )
    available, available_stats = materialize_and_measure(
        available, "free-addresses", rows=count("*")
    )
    if replacement_stats["rows"] > available_stats["rows"]:
        raise InsufficientAddressesError(
            f"{replacement_stats['rows']} vouchers need an address, but the pool has only {available_stats['rows']} free"
        )
    addresses = with_row_number(available, ["ordinal"], "turn").select(
        "turn", col("addr").alias("new_addr")
    )
    assigned = (
        with_row_number(replacements, ["old_addr"], "turn")
        .join(addresses, "turn")
        .drop("turn")
    )
    return assigned.withColumn("funding_amount", col("cap") + RESERVE)


def update_registry_addresses(
    registry: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return the full registry, updating ``addr`` on the latest record of each student whose voucher is replaced."""
    latest_records = filter_not_null(registry, "stud_id").groupBy("stud_id")
    latest_records = latest_records.agg(
        F.max("line_no").alias("line_no"), max_by("addr", "line_no").alias("old_addr")
    )
    updates = lookup(
        latest_records, replacements.select("old_addr", "new_addr"), "old_addr", "inner"
    )
    joined = registry.join(updates.select("line_no", "new_addr"), "line_no", "left")
    return joined.select(
        "line_no", "stud_id", coalesce("new_addr", "addr").alias("addr")
    )
