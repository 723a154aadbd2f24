"""Compute how much of each balance is council money, after it has been pooled with other funds and transferred.

Payments from the master or council account are council money; payments back to them are treated as settled. Each
day, an account's opening funds and inflows form a pool, and that day's payments and fees draw on it pro rata. The
export has no opening balances, so an account that pays more than it holds is assumed to add its own funds.

The council money in each pool is therefore a linear function of that in other pools. Solving the whole system of
equations traces money through any number of transfers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    try_divide,
)

from bookchit.functions.numbers import floor_div, zero_if_null, sum_where, sums
from bookchit.operators import ledger
from bookchit.operators.balances import payment_legs
from bookchit.operators.equations import TERMS_PER_BLOCK, solve_shares
from bookchit.operators.joins import lookup
from bookchit.operators.rows import union_by_name
from bookchit.programme import COUNCIL, DAY, MASTER
from bookchit.workspace import checkpoint, keeps_only_result, materialize


@keeps_only_result
def attribute_council_money(
    txns: DataFrame,
    vouchers: DataFrame,
    master: str = MASTER,
    council: str = COUNCIL,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Return the council money attributed to each account other than master and council.

    ``held`` is the account's ``balance`` plus its inferred own funds, ``council_money`` is the part of that which
    came from the council, and ``council_share`` is their ratio (0 for an empty account). ``council_received`` is
    the total council money it ever received. ``terms_per_block`` controls task size and does not affect the result.
    """
    official_addrs = [master, council]
    day = floor_div(col("round_time"), DAY).alias("day")
    payments = ledger.payments(txns, "sender", "receiver", "amount", "fee", day)
    flows = checkpoint(
        payments.groupBy("sender", "receiver", "day").agg(*sums("amount", "fee"))
    )
    pools = materialize(
        _daily_account_pools(
            payment_legs(flows).filter(~col("addr").isin(official_addrs))
        ),
        "pools",
    )
    node_stages = pools.selectExpr("node", "day AS stage")
    solved_pools = pools.join(
        solve_shares(
            _terms(flows, pools, official_addrs), terms_per_block, node_stages
        ),
        "node",
        "left",
    )
    retained = zero_if_null(col("value") * try_divide("held", "pool"))
    accounts = solved_pools.groupBy("addr").agg(
        F.sum("change").alias("balance"),
        max_by("held", "day").alias("held"),
        max_by(retained, "day").alias("kept"),
        F.sum(zero_if_null("value") - retained).alias("spent"),
    )
    return accounts.join(
        vouchers.select("addr", lit(True).alias("is_voucher")), "addr", "left"
    ).select(
        "addr",
        col("is_voucher").isNotNull().alias("is_voucher"),
        "balance",
        "held",
        _round_to_micro(col("kept")).alias("council_money"),
        F.round(zero_if_null(try_divide("kept", "held")), 9).alias("council_share"),
        _round_to_micro(col("kept") + col("spent")).alias("council_received"),
    )


def _round_to_micro(amount: Column) -> Column:
    return F.round(amount).cast("bigint")


def _daily_account_pools(account_legs: DataFrame) -> DataFrame:
    """Return the ``pool``, closing funds (``held``) and ``next_day`` with a payment for each account and day.

    The window leaves each account's days sorted within one partition, so their ``node`` ids are consecutive.
    """
    by_day = Window.partitionBy("addr").orderBy("day")
    return (
        account_legs.groupBy("addr", "day")
        .agg(
            F.sum("change").alias("change"),
            sum_where(col("pays"), -col("change")).alias("paid"),
        )
        .withColumns(
            {
                "balance": F.sum("change").over(by_day),
                "next_day": lead("day").over(by_day),
            }
        )
        .withColumn(
            "held", col("balance") - least(F.min("balance").over(by_day), lit(0))
        )
        .select(
            "addr",
            "day",
            "next_day",
            "change",
            "held",
            (col("held") + col("paid")).alias("pool"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _terms(flows: DataFrame, pools: DataFrame, official_addrs: list[str]) -> DataFrame:
    """Build each pool's equation terms: official payments in full, plus shares of sender pools and its previous pool."""
    transfers = flows.filter("amount > 0 AND sender != receiver").filter(
        ~col("receiver").isin(official_addrs)
    )
    transfers = lookup(
        transfers,
        pools.selectExpr("addr AS receiver", "day", "node"),
        ["receiver", "day"],
        "inner",
    )
    sender_pools = pools.selectExpr("addr AS sender", "day", "node AS source", "pool")
    inflow_terms = lookup(transfers, sender_pools, ["sender", "day"]).selectExpr(
        "node", "source", "amount / coalesce(pool, 1) AS weight"
    )
    carryover = pools.filter("next_day IS NOT NULL AND held > 0")
    return union_by_name(
        inflow_terms,
        carryover.selectExpr(
            "node + 1 AS node", "node AS source", "held / pool AS weight"
        ),
    )
