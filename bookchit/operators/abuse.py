"""Detect misuse that the spending policy cannot prevent because it validates each payment in isolation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from bookchit.functions.cases import first_matching_case, holds
from bookchit.functions.numbers import floor_div, sums
from bookchit.functions.times import MICROS_PER_SECOND, epoch_micros
from bookchit.operators import ledger
from bookchit.operators.joins import lookup, filter_not_null
from bookchit.operators.ordered import (
    LastValue,
    PreviousValue,
    RunningSum,
    with_running_values,
)
from bookchit.operators.rows import explode_structs, make_struct, union_by_name
from bookchit.operators.vouchers import split_payload_fields
from bookchit.programme import PROBE_AMOUNT
from bookchit.workspace import materialize


def _filter_to_suspects(df: DataFrame, suspects: DataFrame, *keys: str) -> DataFrame:
    """Semi-join ``df`` to ``suspects`` on ``keys``, so that only the few matches need deduplicating and sorting."""
    return lookup(
        df, materialize(suspects.select(*keys), "suspects"), keys, "left_semi"
    )


def find_cap_breaches(
    txns: DataFrame, shops: DataFrame, vouchers: DataFrame
) -> DataFrame:
    """Return vouchers whose total spend exceeds their cap, with the purchase that first exceeded it."""
    receipts = ledger.shop_receipts(txns, shops).withColumnRenamed("sender", "addr")
    caps = vouchers.select("addr", col("max_amount").alias("cap"))
    # Duplicates can only increase a sum, so filtering before deduplication misses no breach.
    suspects = (
        receipts.groupBy("addr")
        .agg(*sums("amount"))
        .join(caps, "addr")
        .filter("amount > cap")
    )
    suspect_receipts = lookup(
        receipts, materialize(suspects.drop("amount"), "suspects"), "addr", "inner"
    )
    history = with_running_values(
        ledger.each_once(
            suspect_receipts, "addr", "cap", "amount", "round_time", "seq"
        ),
        ["addr"],
        ledger.LEDGER_ORDER,
        {"place": RunningSum(lit(1)), "so_far": RunningSum(col("amount"))},
    )
    first_breach = F.min(
        when(col("so_far") > col("cap"), struct("place", "id", "round_time"))
    )
    return (
        history.groupBy("addr", "cap")
        .agg(
            count("*").alias("purchases"),
            F.sum("amount").alias("spent"),
            (F.sum("amount") - col("cap")).alias("excess"),
            first_breach["id"].alias("breach_id"),
            first_breach["round_time"].alias("breach_time"),
            first_breach["place"].alias("breach_no"),
        )
        .filter("excess > 0")
    )


def find_repeated_charges(
    txns: DataFrame, shops: DataFrame, vouchers: DataFrame, within_seconds: int = 120
) -> DataFrame:
    """Return purchases that follow one with the same voucher, shop and amount within ``within_seconds``.

    Consecutive repeats form a run. Each row includes the id of the run's first purchase and its own position in the run.
    """
    charge_keys = ["sender", "shop", "amount"]
    receipts = ledger.shop_receipts(txns, shops).withColumn(
        "terms_hash", xxhash64(*charge_keys)
    )
    # Most keys occur once, so filter those out first. Duplicates and hash collisions only add a few extra candidates.
    recurring = _filter_to_suspects(
        receipts,
        receipts.groupBy("terms_hash").count().filter("count > 1"),
        "terms_hash",
    )
    suspects = ledger.filter_to_vouchers(
        ledger.each_once(recurring, *charge_keys, "round_time", "seq"), vouchers
    )
    gap = col("round_time") - col("time_before")
    is_repeat = holds(gap <= within_seconds)
    runs = with_running_values(
        suspects,
        charge_keys,
        ledger.LEDGER_ORDER,
        {"place": RunningSum(lit(1)), "time_before": PreviousValue(col("round_time"))},
        {"first": LastValue(when(~is_repeat, struct("id", "place")))},
    )
    return runs.filter(is_repeat).select(
        "id",
        *charge_keys,
        col("first.id").alias("first_id"),
        gap.alias("gap_seconds"),
        (col("place") - col("first.place") + 1).alias("charge_no"),
    )


def check_refunds(txns: DataFrame, shops: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Return each payment from a shop to a voucher account, with the account's prior spend there as ``bought``.

    ``refunded`` is the running total of the shop's payments to the account, and ``purchase_id`` is the latest purchase.
    ``status`` is ``no_purchase``, ``excess`` if total refunds exceed total spend, or ``covered``.
    """
    is_refund = col("is_refund")
    amount = col("amount")
    is_transfer = (amount > 0) & (col("sender") != col("receiver"))
    directions = explode_structs(
        make_struct(
            shop=when(is_transfer, col("sender")), addr="receiver", is_refund=True
        ),
        make_struct(
            shop=when(amount > PROBE_AMOUNT, col("receiver")),
            addr="sender",
            is_refund=False,
        ),
    )
    shop_payments = ledger.filter_to_shops(
        ledger.filter_complete_payments(txns).select("*", directions), shops
    )
    refund_pairs = ledger.filter_to_vouchers(
        shop_payments.filter(is_refund).select("addr", "shop").distinct(),
        vouchers,
        "addr",
    )
    pair_payments = _filter_to_suspects(shop_payments, refund_pairs, "addr", "shop")
    history = with_running_values(
        ledger.each_once(
            pair_payments, "shop", "addr", "round_time", "seq", "amount", "is_refund"
        ),
        ["addr", "shop"],
        ledger.LEDGER_ORDER,
        {
            "purchase_id": LastValue(when(~is_refund, col("id"))),
            "bought": RunningSum(when(~is_refund, amount)),
            "refunded": RunningSum(when(is_refund, amount)),
        },
    )
    status_cases = {
        "no_purchase": isnull("purchase_id"),
        "excess": col("refunded") > col("bought"),
    }
    return (
        history.filter(is_refund)
        .drop("seq", "is_refund")
        .withColumn("status", first_matching_case(status_cases, "covered"))
    )


def find_cloned_vouchers(
    scans: DataFrame, vouchers: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """For each voucher and pair of shops, count pairs of distinct scans, one at each shop, within ``within_seconds``.

    The pairs are counted without being materialized. For each scan and each other shop that scanned the voucher
    around that time, a running count gives the number of that shop's scans in the following time window.
    """
    window_micros = within_seconds * MICROS_PER_SECOND
    voucher_scans = _voucher_scans(scans, vouchers)
    following_counts = _count_following_scans(voucher_scans, window_micros)
    # A scan logged under two shops is counted as a match with itself, so subtract those matches.
    other_scans = voucher_scans.select(
        "addr", "scan_id", col("shop").alias("other"), col("at").alias("other_at")
    )
    self_matches = (
        voucher_scans.join(other_scans, ["addr", "scan_id"])
        .filter(
            (col("shop") < col("other"))
            & (F.abs(col("at") - col("other_at")) <= window_micros)
        )
        .select("addr", "shop", "other", lit(-1).alias("ahead"))
    )
    return (
        union_by_name(following_counts, self_matches)
        .groupBy(
            "addr",
            least("shop", "other").alias("shop_a"),
            greatest("shop", "other").alias("shop_b"),
        )
        .agg(
            F.sum("ahead").alias("clashes"),
            F.min(when(col("gap") <= window_micros, col("seen_at"))).alias(
                "first_seen"
            ),
            F.min("gap").alias("min_gap_micros"),
        )
        .filter("clashes > 0")
    )


def _voucher_scans(scans: DataFrame, vouchers: DataFrame) -> DataFrame:
    distinct_scans = (
        filter_not_null(scans, "shop")
        .groupBy(
            split_payload_fields(col("payload"))[1].alias("addr"), "shop", "scan_id"
        )
        .agg(F.min("seen_at").alias("seen_at"))
        .withColumn("at", epoch_micros(col("seen_at")))
    )
    return materialize(
        ledger.filter_to_vouchers(distinct_scans, vouchers, "addr"), "sightings"
    )


def _count_following_scans(scans: DataFrame, window_micros: int) -> DataFrame:
    """Per scan and ``other`` shop, count that shop's scans ``ahead`` in the window and find the ``gap`` to its next."""
    at = col("at")
    bucket = floor_div(at, window_micros + 1)
    shop_time_ranges = (
        scans.withColumn("slot", explode(array(bucket, bucket - 1)))
        .groupBy("addr", "slot", col("shop").alias("other"))
        .agg(F.min("at").alias("earliest"), F.max("at").alias("latest"))
    )
    # Events are processed in descending time order. To count a pair of simultaneous scans only once, only the shop
    # that sorts first queries the count after the other shop's scan has entered the window.
    early_query, window_enter, late_query, window_exit = range(4)
    queries = (
        lookup(
            scans.withColumn("slot", bucket),
            shop_time_ranges,
            ["addr", "slot"],
            "inner",
        )
        .filter(
            (col("other") != col("shop"))
            & (col("latest") >= at)
            & (col("earliest") <= at + window_micros)
        )
        .withColumn(
            "phase", when(col("shop") < col("other"), late_query).otherwise(early_query)
        )
        .drop("slot", "earliest", "latest")
    )
    window_events = explode_structs(
        make_struct(at=at, phase=window_enter, change=1),
        make_struct(at=at - window_micros, phase=window_exit, change=-1),
    )
    is_enter_event = col("phase") == window_enter
    timeline = with_running_values(
        union_by_name(
            queries,
            scans.select("addr", col("shop").alias("other"), "scan_id", window_events),
        ),
        ["addr", "other"],
        [at.desc(), "phase", "scan_id"],
        {
            "ahead": RunningSum(col("change")),
            "next_at": PreviousValue(when(is_enter_event, at)),
        },
        {
            "nearest": LastValue(
                when(is_enter_event, struct("scan_id", "at", "next_at"))
            )
        },
    )
    gap = expr("if(nearest.scan_id = scan_id, nearest.next_at, nearest.at) - at")
    return filter_not_null(timeline, "shop").select(
        "addr", "shop", "other", "seen_at", "ahead", gap.alias("gap")
    )
