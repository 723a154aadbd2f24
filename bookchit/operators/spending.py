"""Voucher spending metrics by student, school, shop, day, funding week and class."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    trunc,
    when,
)

from bookchit.functions.cases import first_matching_case, holds
from bookchit.functions.labels import class_label, extract_class_name
from bookchit.functions.numbers import floor_div, zero_if_null, sum_where, sums
from bookchit.functions.times import utc_day
from bookchit.operators import ledger
from bookchit.operators.joins import lookup, filter_not_null
from bookchit.operators.ordered import RunningSum, with_rank, with_running_values
from bookchit.operators.rows import explode_structs, make_struct, union_by_name
from bookchit.operators.students import resolve_account_owners, join_student_accounts
from bookchit.programme import MASTER, PROBE_AMOUNT, WEEK
from bookchit.workspace import checkpoint, materialize, materialize_and_measure

_ROLLING_DAYS = 7


def student_statements(
    roster: DataFrame,
    registry: DataFrame,
    vouchers: DataFrame,
    shops: DataFrame,
    txns: DataFrame,
) -> DataFrame:
    """Return each enrolled student's voucher cap, amount spent, amount remaining and ``status``."""
    per_payer = (
        ledger.distinct_receipts(txns, shops, "round_time")
        .groupBy("addr")
        .agg(
            count("*").alias("purchases"),
            F.sum("amount").alias("spent"),
            F.max("round_time").alias("last_time"),
        )
    )
    per_voucher = vouchers.select("addr", col("max_amount").alias("cap")).join(
        per_payer, "addr", "left"
    )
    remaining = col("cap") - zero_if_null("spent")
    status = first_matching_case(
        {
            "no_account": col("addr").isNull(),
            "no_voucher": col("cap").isNull(),
            "unused": col("purchases").isNull(),
            "partial": remaining > 0,
            "full": remaining == 0,
        },
        "over",
    )
    return lookup(join_student_accounts(roster, registry), per_voucher, "addr").select(
        "id_minore",
        "codice_scuola",
        "classe",
        "addr",
        "cap",
        zero_if_null("purchases").alias("purchases"),
        zero_if_null("spent").alias("spent"),
        remaining.alias("remaining"),
        "last_time",
        status.alias("status"),
    )


def purchases_by_student(
    roster: DataFrame,
    registry: DataFrame,
    vouchers: DataFrame,
    shops: DataFrame,
    txns: DataFrame,
) -> DataFrame:
    """Join each purchase to the roster attributes of the single enrolled student who owns the paying account."""
    owners = (
        resolve_account_owners(roster, registry)
        .join(vouchers, "addr", "left_semi")
        .withColumnRenamed("addr", "sender")
    )
    receipts = ledger.each_once(
        ledger.shop_receipts(txns, shops), "sender", "shop", "amount", "round_time"
    )
    return lookup(receipts, owners, "sender", "inner").drop("sender")


def uptake_by_school(statements: DataFrame) -> DataFrame:
    """Compute each school's uptake rate, uptake rank and median spend per buyer from :func:`student_statements`.

    The exact median is computed without loading a whole school into one task: students are counted per amount,
    and a cumulative count locates the two middle values.
    """
    spent = when(col("purchases") > 0, col("spent")).alias("spent")
    histogram = checkpoint(
        statements.groupBy("codice_scuola", spent).agg(count("*").alias("students"))
    )
    # A school's totals row has null `spent`, so it sorts first and the running sum propagates it to the other rows.
    totals = histogram.groupBy("codice_scuola").agg(
        F.sum("students").alias("enrolled"),
        sum_where(col("spent").isNotNull(), "students").alias("bought"),
    )
    cumulative_counts = with_running_values(
        union_by_name(totals, filter_not_null(histogram, "spent")),
        ["codice_scuola"],
        ["spent"],
        {"buyers": RunningSum(col("bought")), "up_to": RunningSum(col("students"))},
    )
    is_median_bucket = col("buyers").between(
        2 * (col("up_to") - col("students")), 2 * col("up_to")
    )
    schools = cumulative_counts.groupBy("codice_scuola").agg(
        F.max("enrolled").alias("students"),
        F.max("buyers").alias("buyers"),
        (F.max("buyers") / F.max("enrolled")).alias("uptake"),
        avg(when(is_median_bucket, col("spent"))).alias("median_spent"),
    )
    return with_rank(schools, col("uptake"), "codice_scuola", "uptake_rank")


def top_shops(
    roster: DataFrame,
    registry: DataFrame,
    vouchers: DataFrame,
    shops: DataFrame,
    txns: DataFrame,
    top_n: int = 3,
) -> DataFrame:
    """Return each school's ``top_n`` shops by voucher revenue. Window partitions contain one row per shop."""
    owners = filter_not_null(
        resolve_account_owners(roster, registry), "codice_scuola"
    ).join(vouchers, "addr", "left_semi")
    revenue = (
        ledger.totals_per_payer(txns, shops)
        .join(owners, "addr")
        .groupBy("codice_scuola", "shop")
        .agg(*sums("purchases", "amount"))
    )
    school_window = Window.partitionBy("codice_scuola")
    rank = (
        row_number().over(school_window.orderBy(desc("amount"), "shop")).alias("place")
    )
    share = (col("amount") / F.sum("amount").over(school_window)).alias("share")
    return revenue.select(
        "codice_scuola", rank, "shop", "purchases", "amount", share
    ).filter(col("place") <= top_n)


def daily_revenue(txns: DataFrame, shops: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Aggregate purchases per shop for every day of the season, with rolling seven-day and season-to-date totals.

    The rolling distinct buyer count is a running sum of deltas, which avoids collecting sets: +1 on the day of a
    purchase, and -1 seven days later or on the buyer's next purchase day at that shop, whichever comes first.
    """
    buyer_days = (
        ledger.totals_per_payer(txns, shops, day=utc_day(col("round_time")))
        .join(vouchers, "addr", "left_semi")
        .withColumn(
            "next_day",
            lead("day").over(Window.partitionBy("addr", "shop").orderBy("day")),
        )
    )
    deltas = explode_structs(
        make_struct(
            day="day", purchases="purchases", buyers=1, amount="amount", joined=1
        ),
        make_struct(
            day=least("next_day", date_add("day", _ROLLING_DAYS)),
            purchases=0,
            buyers=0,
            amount=0,
            joined=-1,
        ),
    )
    measures = ("purchases", "buyers", "amount", "joined")
    shop_days, season_bounds = materialize_and_measure(
        buyer_days.select("shop", deltas).groupBy("shop", "day").agg(*sums(*measures)),
        "shop-days",
        first=F.min("day"),
        last=F.max(when(col("purchases") > 0, col("day"))),
    )
    days = sequence(
        lit(season_bounds["first"]).cast("date"),
        lit(season_bounds["last"]).cast("date"),
    )
    date_spine = shops.select(col("addr").alias("shop"), explode(days).alias("day"))
    shop_window = Window.partitionBy("shop").orderBy("day")
    return (
        date_spine.join(shop_days, ["shop", "day"], "left")
        .fillna(0, list(measures))
        .withColumns(
            {
                "amount_7d": F.sum("amount").over(
                    shop_window.rowsBetween(1 - _ROLLING_DAYS, 0)
                ),
                "buyers_7d": F.sum("joined").over(shop_window),
                "amount_to_date": F.sum("amount").over(shop_window),
            }
        )
        .drop("joined")
    )


def first_event_times(
    txns: DataFrame, shops: DataFrame, master: str = MASTER
) -> DataFrame:
    """Return when each ``addr`` was first funded by the master account, first sent a probe and first made a purchase.

    Duplicates do not affect minimum timestamps, so this needs a single scan and no deduplication.
    """
    amount = col("amount")
    addr_by_event = {
        "funded_at": when((col("sender") == master) & (amount > 0), col("receiver")),
        "probed_at": when(amount == PROBE_AMOUNT, col("sender")),
        "bought_at": when(col("to_shop") & (amount > PROBE_AMOUNT), col("sender")),
    }
    payments = ledger.flag_shop(
        ledger.filter_complete_payments(txns), shops, "receiver", "to_shop"
    )
    events = explode_structs(
        *(
            make_struct(addr=addr, event=lit(name))
            for name, addr in addr_by_event.items()
        )
    )
    min_times = (
        F.min(when(col("event") == name, col("round_time"))).alias(name)
        for name in addr_by_event
    )
    return (
        filter_not_null(payments.select("round_time", events), "addr")
        .groupBy("addr")
        .agg(*min_times)
    )


def funding_cohorts(
    txns: DataFrame, shops: DataFrame, vouchers: DataFrame, master: str = MASTER
) -> DataFrame:
    """Count accounts per weekly funding cohort by whole weeks from funding to first purchase (null if none).

    Individual purchases are joined only for the few accounts that made a purchase before they were funded.
    """
    funded = filter_not_null(first_event_times(txns, shops, master), "funded_at").drop(
        "probed_at"
    )
    first_events = checkpoint(funded.join(vouchers, "addr", "left_semi"))
    receipts = (
        ledger.shop_receipts(txns, shops)
        .select("sender", "round_time")
        .toDF("addr", "bought_at")
    )
    is_before_funding = holds(col("bought_at") < col("funded_at"))
    early_buyers = materialize(
        first_events.filter(is_before_funding).drop("bought_at"), "hasty-accounts"
    )
    funded_purchases = lookup(receipts, early_buyers, "addr", "inner").filter(
        ~is_before_funding
    )
    corrected = (
        union_by_name(early_buyers, funded_purchases)
        .groupBy("addr", "funded_at")
        .agg(F.min("bought_at").alias("bought_at"))
    )
    cohort_counts = (
        union_by_name(first_events.filter(~is_before_funding), corrected)
        .groupBy(
            trunc(utc_day(col("funded_at")), "week").alias("cohort_week"),
            floor_div(col("bought_at") - col("funded_at"), WEEK)
            .cast("int")
            .alias("weeks_waited"),
        )
        .agg(count("*").alias("accounts"))
    )
    cohort_window = Window.partitionBy("cohort_week")
    cohort_size = F.sum("accounts").over(cohort_window)
    cumulative_accounts = F.sum("accounts").over(
        cohort_window.orderBy(asc_nulls_last("weeks_waited"))
    )
    return cohort_counts.withColumns(
        {
            "cohort_size": cohort_size,
            "used_share": when(
                isnotnull("weeks_waited"), cumulative_accounts / cohort_size
            ),
        }
    )


def revenue_by_class(
    txns: DataFrame, shops: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Aggregate each shop's purchases by the class entered in the cashier's note, normalising spelling variants."""
    return (
        ledger.totals_per_payer(txns, shops, typed=extract_class_name(col("note")))
        .join(vouchers, "addr", "left_semi")
        .groupBy("shop", class_label(col("typed")).alias("class_label"))
        .agg(
            F.sum("purchases").alias("purchases"),
            count_distinct("addr").alias("buyers"),
            F.sum("amount").alias("amount"),
            count_distinct("typed").alias("spellings"),
        )
    )
