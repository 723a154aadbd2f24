"""Plan the master account's transfers, estimate their cost, and reconcile them against the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from bookchit.functions.cases import first_matching_case
from bookchit.functions.numbers import zero_if_null, sum_or_zero, sum_where
from bookchit.operators import ledger
from bookchit.operators.balances import get_account_balance, payment_legs
from bookchit.operators.joins import filter_not_null
from bookchit.operators.ordered import RunningSum, with_running_values
from bookchit.operators.rows import union_by_name
from bookchit.operators.students import current_students, add_entitlements
from bookchit.programme import (
    COUNCIL,
    FUNDING_NOTE,
    MASTER,
    MINIMUM_BALANCE,
    RESERVE,
    RESERVE_NOTE,
    TRANSFER_FEE,
)


def _build_transfers(
    accounts: DataFrame, kind: str, amount: Column, note: str, master: str, fee: int
) -> DataFrame:
    return accounts.select(
        lit(kind).alias("kind"),
        col("addr").alias("receiver"),
        "id_minore",
        lit(master).alias("sender"),
        amount.cast("bigint").alias("amount"),
        lit(fee).cast("bigint").alias("fee"),
        lit(note).alias("note"),
    )


def plan_student_funding(
    accounts: DataFrame, master: str = MASTER, fee: int = TRANSFER_FEE
) -> DataFrame:
    """Plan one transfer per entitled account, combining the voucher amount and the reserve to save a fee."""
    entitled_accounts = filter_not_null(accounts, "entitlement")
    return _build_transfers(
        entitled_accounts,
        "funding",
        col("entitlement") + RESERVE,
        FUNDING_NOTE,
        master,
        fee,
    )


def plan_reserve_deposits(
    shops: DataFrame, master: str = MASTER, fee: int = TRANSFER_FEE
) -> DataFrame:
    """Plan one transfer per address for the reserve that an account needs before it can transact."""
    accounts = shops.select("addr", lit(None).cast("bigint").alias("id_minore"))
    return _build_transfers(
        accounts, "reserve", lit(RESERVE), RESERVE_NOTE, master, fee
    )


def build_transfer_plan(
    accounts: DataFrame, shops: DataFrame, master: str = MASTER, fee: int = TRANSFER_FEE
) -> DataFrame:
    """Return all transfers for an issuance: a reserve for each shop and funding for each entitled student."""
    return plan_reserve_deposits(shops, master, fee).unionByName(
        plan_student_funding(accounts, master, fee)
    )


def estimate_issuance_cost(
    roster: DataFrame,
    tariffs: DataFrame,
    shops: DataFrame,
    pool: DataFrame,
    txns: DataFrame,
    master: str = MASTER,
) -> DataFrame:
    """Return a one-row summary of whether the master balance and the address pool cover a new issuance."""
    student_totals = add_entitlements(current_students(roster), tariffs).agg(
        count("*").alias("students"),
        count("entitlement").alias("entitled"),
        F.sum("entitlement").alias("value"),
    )
    totals = union_by_name(
        student_totals,
        shops.agg(count("*").alias("shops")),
        pool.agg(count("*").alias("addresses")),
        get_account_balance(txns, master).withColumnRenamed(
            "balance", "master_balance"
        ),
    )
    transfer_count = col("entitled") + col("shops")
    required_amount = col("value") + transfer_count * (RESERVE + TRANSFER_FEE)
    shortfall = greatest(required_amount - col("master_balance"), lit(0))
    return totals.agg(
        *(sum_or_zero(name).alias(name) for name in totals.columns)
    ).select(
        "students",
        "entitled",
        (col("addresses") - col("students")).alias("spare_addresses"),
        transfer_count.alias("transfers"),
        required_amount.alias("required"),
        "master_balance",
        shortfall.alias("shortfall"),
        (shortfall == 0).alias("sufficient"),
    )


def _funding_to_date(
    vouchers: DataFrame, shops: DataFrame, txns: DataFrame, master: str
) -> DataFrame:
    """Return the ``planned`` and ``received`` amounts for every voucher, shop and payee of the master account."""
    master_payments = ledger.payments(
        txns.filter(col("sender") == master), col("receiver").alias("addr"), "amount"
    )
    planned_funding = vouchers.select(
        "addr", (col("max_amount") + RESERVE).alias("planned")
    )
    return (
        union_by_name(
            master_payments.drop("id"),
            planned_funding,
            shops.select("addr", lit(True).alias("is_shop")),
        )
        .groupBy("addr")
        .agg(
            F.max("planned").alias("planned"),
            count("amount").alias("transfers"),
            sum_or_zero("amount").alias("received"),
            (count("is_shop") > 0).alias("is_shop"),
        )
    )


def reconcile_funding(
    vouchers: DataFrame,
    shops: DataFrame,
    txns: DataFrame,
    master: str = MASTER,
    council: str = COUNCIL,
) -> DataFrame:
    """Compare planned and received funding per voucher account, and report funding with no matching voucher."""
    is_unplanned = col("planned").isNull()
    difference = col("received") - zero_if_null("planned")
    status = first_matching_case(
        {
            "unplanned": is_unplanned,
            "missing": col("transfers") == 0,
            "short": difference < 0,
            "over": difference > 0,
        },
        "exact",
    )
    return (
        _funding_to_date(vouchers, shops, txns, master)
        .filter(~(is_unplanned & (col("is_shop") | (col("addr") == council))))
        .select(
            "addr",
            "planned",
            "transfers",
            "received",
            difference.alias("difference"),
            status.alias("status"),
        )
    )


def plan_remaining_transfers(
    vouchers: DataFrame, shops: DataFrame, txns: DataFrame, master: str = MASTER
) -> DataFrame:
    """Plan outstanding transfers, reserves first. ``covered`` is true while the master balance covers the running cost."""
    amount_due = coalesce("planned", when(col("is_shop"), RESERVE))
    outstanding = _funding_to_date(vouchers, shops, txns, master).select(
        col("addr").alias("receiver"),
        when(col("planned").isNull(), "reserve").otherwise("funding").alias("kind"),
        (amount_due - col("received")).alias("amount"),
        lit(TRANSFER_FEE).cast("bigint").alias("fee"),
    )
    transfers = with_running_values(
        outstanding.filter("amount > 0"),
        [],
        [col("kind") != "reserve", "receiver"],
        {
            "transfer_no": RunningSum(lit(1)),
            "running_cost": RunningSum(col("amount") + col("fee")),
        },
    )
    is_covered = col("running_cost") <= get_account_balance(txns, master).scalar()
    return transfers.select(
        "receiver",
        "transfer_no",
        "kind",
        "amount",
        "fee",
        "running_cost",
        is_covered.alias("covered"),
    )


def plan_recalls(
    txns: DataFrame,
    vouchers: DataFrame,
    shops: DataFrame,
    master: str = MASTER,
    council: str = COUNCIL,
) -> DataFrame:
    """Plan a transfer to the master account from each voucher account with unspent voucher funds.

    Voucher funds are treated as spent first. Each account retains its private ``top_ups`` and the minimum balance, and
    pays the transfer fee.
    """
    payments = ledger.flag_shop(
        ledger.payments(txns, "sender", "receiver", "amount", "fee"),
        shops,
        "sender",
        "refund",
    )
    is_top_up = ~col("pays") & ~col("refund") & ~col("sender").isin(master, council)
    accounts = payment_legs(payments).groupBy("addr")
    accounts = accounts.agg(
        F.sum("change").alias("balance"),
        sum_where(is_top_up, "amount").alias("top_ups"),
    )
    recalls = accounts.join(vouchers, "addr", "left_semi").select(
        col("addr").alias("sender"),
        lit(master).alias("receiver"),
        "balance",
        "top_ups",
        (col("balance") - col("top_ups") - MINIMUM_BALANCE - TRANSFER_FEE).alias(
            "amount"
        ),
        lit(TRANSFER_FEE).cast("bigint").alias("fee"),
    )
    return recalls.filter("amount > 0")
