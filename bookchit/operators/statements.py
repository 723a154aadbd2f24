"""Account statements: monthly shop balances, daily programme balances and FIFO matching of cash-outs to receipts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    lead,
    least,
    lit,
    sequence,
    when,
)

from bookchit.functions.numbers import sum_where
from bookchit.functions.times import utc_day, utc_month
from bookchit.operators import ledger
from bookchit.operators.balances import payment_legs
from bookchit.operators.joins import lookup
from bookchit.operators.ordered import LastValue, RunningSum, with_running_values
from bookchit.operators.rows import explode_structs, make_struct, union_by_name
from bookchit.programme import MASTER, RESERVE

_UNBOUNDED = 2**63 - 1


def monthly_shop_statements(
    txns: DataFrame, shops: DataFrame, vouchers: DataFrame, master: str = MASTER
) -> DataFrame:
    """Compute opening and closing balances, cash flows by type and fees for each shop and month with payments."""
    shop_payments = ledger.expand_by_shop(ledger.filter_complete_payments(txns), shops)
    deduplicated = ledger.each_once(
        shop_payments,
        "shop",
        "sender",
        "amount",
        "fee",
        utc_month(col("round_time")).alias("month_start"),
        (col("receiver") == col("shop")).alias("receives"),
        (col("receiver") == master).alias("to_master"),
    )
    deduplicated = lookup(
        deduplicated,
        vouchers.select(col("addr").alias("sender"), lit(True).alias("voucher")),
        "sender",
    )
    is_receiver = col("receives")
    is_sender = col("sender") == col("shop")
    flows = {
        "voucher_income": sum_where(is_receiver & col("voucher").isNotNull(), "amount"),
        "other_income": sum_where(is_receiver & col("voucher").isNull(), "amount"),
        "cashed_out": sum_where(is_sender & col("to_master"), "amount"),
        "other_sent": sum_where(is_sender & ~col("to_master"), "amount"),
        "fees": sum_where(is_sender, "fee"),
    }
    monthly_totals = deduplicated.groupBy("shop", "month_start").agg(
        *(flow.alias(name) for name, flow in flows.items())
    )
    net = expr("voucher_income + other_income - cashed_out - other_sent - fees")
    monthly_totals = monthly_totals.withColumn(
        "closing", F.sum(net).over(Window.partitionBy("shop").orderBy("month_start"))
    )
    return monthly_totals.select(
        "shop",
        "month_start",
        (col("closing") - net).alias("opening"),
        *flows,
        "closing"
    )


def outstanding_funds(txns: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and total balance of voucher accounts, and the number above the reserve.

    Balances are computed only on days with account activity, recording when they cross the reserve. Both
    windows have at most one row per day in a partition, so partition size is bounded by the date range.
    """
    payments = ledger.payments(
        txns,
        "sender",
        "receiver",
        "amount",
        "fee",
        utc_day(col("round_time")).alias("day"),
    )
    account_days = (
        payment_legs(payments)
        .groupBy("addr", "day")
        .agg(
            sum_where(col("receives"), "amount").alias("inflow"),
            F.sum("change").alias("change"),
        )
        .join(vouchers, "addr", "left_semi")
        .withColumn(
            "balance", F.sum("change").over(Window.partitionBy("addr").orderBy("day"))
        )
    )
    is_open = col("balance") > RESERVE
    was_open = col("balance") - col("change") > RESERVE
    daily_totals = account_days.groupBy("day").agg(
        F.sum("inflow").alias("inflow"),
        F.sum("change").alias("change"),
        F.sum(is_open.cast("int") - was_open.cast("int")).alias("opened"),
    )
    day_window = Window.orderBy("day")
    daily_totals = daily_totals.withColumns(
        {
            "outstanding": F.sum("change").over(day_window),
            "open_accounts": F.sum("opened").over(day_window),
            "holds_until": coalesce(date_sub(lead("day").over(day_window), 1), "day"),
        }
    )
    has_activity = (col("calendar_day") == col("day")).cast("int")
    return daily_totals.withColumn(
        "calendar_day", explode(sequence("day", "holds_until"))
    ).select(
        col("calendar_day").alias("day"),
        (has_activity * col("inflow")).alias("inflow"),
        (has_activity * (col("inflow") - col("change"))).alias("outflow"),
        "outstanding",
        "open_accounts",
    )


def match_cash_outs(
    txns: DataFrame, shops: DataFrame, master: str = MASTER
) -> DataFrame:
    """Match each shop's cash-outs to its receipts in FIFO order. Unredeemed amounts have a null ``cash_out_id``.

    Running sums map receipts and cash-outs to contiguous intervals in micro-units. In a sweep ordered by
    interval start, each start begins at most one overlap between the current receipt and the current cash-out.
    """
    legs = explode_structs(
        make_struct(
            shop=when(col("sender") != master, col("receiver")), is_receipt=True
        ),
        make_struct(
            shop=when(col("receiver") == master, col("sender")), is_receipt=False
        ),
    )
    entries = (
        ledger.filter_complete_payments(txns).filter("amount > 0").select("*", legs)
    )
    entries = ledger.filter_to_shops(entries, shops)
    # Append an unbounded sentinel cash-out with a null id for each shop to match any unredeemed remainder.
    sentinels = shops.select(
        col("addr").alias("shop"),
        lit(False).alias("is_receipt"),
        lit(0).alias("amount"),
    )
    running_totals = with_running_values(
        union_by_name(
            ledger.each_once(
                entries, "shop", "is_receipt", "round_time", "seq", "amount"
            ),
            sentinels,
        ),
        ["shop", "is_receipt"],
        [asc_nulls_last("round_time"), "seq", "id"],
        {"total": RunningSum(col("amount"))},
    )
    end = when(col("id").isNull(), _UNBOUNDED).otherwise(col("total"))
    intervals = running_totals.select(
        "shop",
        "is_receipt",
        (col("total") - col("amount")).alias("start"),
        make_struct(id="id", round_time="round_time", end=end).alias("entry"),
    )
    is_receipt = col("is_receipt")
    entry = col("entry")
    forward_filled = with_running_values(
        intervals,
        ["shop"],
        ["start", "is_receipt"],
        {
            "receipt": LastValue(when(is_receipt, entry)),
            "cash_out": LastValue(when(~is_receipt, entry)),
        },
    )
    return forward_filled.filter("receipt.end > start AND cash_out.end > start").select(
        "shop",
        col("receipt.id").alias("receipt_id"),
        col("cash_out.id").alias("cash_out_id"),
        (least("receipt.end", "cash_out.end") - col("start")).alias("amount"),
        (col("cash_out.round_time") - col("receipt.round_time")).alias("wait_seconds"),
    )
