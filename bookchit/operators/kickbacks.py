"""Detect voucher kickbacks: a purchase, a *payout* from the shop to an intermediary, and a *return* to the buyer.

Joining purchases to payouts on shop would produce the cross product of a large shop's incoming and outgoing
payments. These payment loops are therefore counted without being enumerated:

1. Bucket time into periods of the maximum loop duration, and find the *routes* (buyer, shop, intermediary, period)
   on which all three payments occur.
2. Evaluate each route at a few *probe* times. Its contribution to a purchase depends only on the purchase time, and
   changes only at a payout or when a return enters the time window. The probes are the purchase times or these
   change points, whichever are fewer, so neither a high-volume buyer nor intermediary can cause a row explosion.
3. Each probe's counts are valid for a time interval. For each purchase, sum the intervals that contain it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_first,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    struct,
    when,
)

from bookchit.functions.numbers import floor_div
from bookchit.operators import ledger
from bookchit.operators.joins import lookup, filter_not_null
from bookchit.operators.ordered import LastValue, RunningSum, with_running_values
from bookchit.operators.rows import explode_structs, make_struct, union_by_name
from bookchit.programme import COUNCIL, MASTER, WEEK
from bookchit.workspace import materialize

_ROUTE_KEYS = ["buyer", "shop", "go_between", "period"]
# Tie-break order for events in the same second when sorting by descending time.
_PROBE, _PAYOUT, _RETURN = range(3)


def find_kickbacks(
    txns: DataFrame,
    shops: DataFrame,
    vouchers: DataFrame,
    master: str = MASTER,
    council: str = COUNCIL,
    within_seconds: int = WEEK,
) -> DataFrame:
    """Find purchases followed by a payout and then a return, all within ``within_seconds`` of the purchase.

    ``loops`` counts the (payout, return) pairs, ``go_betweens`` counts the intermediary accounts, and ``returned``
    sums the return amounts, counting each return once.
    """
    period = floor_div(col("round_time"), within_seconds)
    # A payout or return can match a purchase in the same period or the previous one.
    candidate_periods = explode(array(period, period - 1))
    payouts = _shop_payouts(txns, shops, [master, council]).withColumn(
        "period", candidate_periods
    )
    returns = _return_payments(txns, payouts, vouchers).withColumn(
        "period", candidate_periods
    )
    purchases = _candidate_purchases(txns.withColumn("period", period), shops, returns)

    routes = _find_closed_routes(purchases, payouts, returns)
    returns = lookup(returns, routes, ["buyer", "go_between", "period"], "inner")
    probes = _build_probe_times(routes, purchases, payouts, returns, within_seconds)
    intervals = _count_loops(
        _count_later_payouts(probes, payouts, returns), within_seconds
    )
    return _sum_over_intervals(purchases, intervals)


def _shop_payouts(
    txns: DataFrame, shops: DataFrame, official_accounts: list[str]
) -> DataFrame:
    payments = ledger.filter_complete_payments(txns).withColumnsRenamed(
        {"sender": "shop", "receiver": "go_between"}
    )
    payouts = ledger.exclude_shops(
        ledger.filter_to_shops(payments, shops), shops, "go_between"
    )
    payouts = payouts.filter(~col("go_between").isin(official_accounts))
    return materialize(
        ledger.each_once(payouts, "shop", "go_between", "round_time"), "payouts"
    )


def _return_payments(
    txns: DataFrame, payouts: DataFrame, vouchers: DataFrame
) -> DataFrame:
    payments = ledger.filter_complete_payments(txns).withColumnsRenamed(
        {"sender": "go_between", "receiver": "buyer"}
    )
    forwarded = lookup(
        payments, payouts.select("go_between").distinct(), "go_between", "left_semi"
    )
    returns = ledger.each_once(
        forwarded.filter("go_between != buyer"),
        "go_between",
        "buyer",
        "amount",
        "round_time",
    )
    return materialize(ledger.filter_to_vouchers(returns, vouchers, "buyer"), "returns")


def _candidate_purchases(
    txns: DataFrame, shops: DataFrame, returns: DataFrame
) -> DataFrame:
    receipts = ledger.shop_receipts(txns, shops).withColumnRenamed("sender", "buyer")
    candidates = lookup(
        receipts,
        returns.select("buyer", "period").distinct(),
        ["buyer", "period"],
        "left_semi",
    )
    return materialize(
        ledger.each_once(candidates, "buyer", "shop", "amount", "round_time", "period"),
        "purchases",
    )


def _find_closed_routes(
    purchases: DataFrame, payouts: DataFrame, returns: DataFrame
) -> DataFrame:
    """Find routes with all three payments and add a ``few_purchases`` flag. The shop registry bounds the map sizes."""

    def count_by_shop(
        payments: DataFrame, party_col: str, output_col: str
    ) -> DataFrame:
        counts = map_from_entries(collect_list(struct("shop", "count"))).alias(
            output_col
        )
        return (
            payments.groupBy(party_col, "period", "shop")
            .count()
            .groupBy(party_col, "period")
            .agg(counts)
        )

    edges = returns.select("go_between", "buyer", "period").distinct()
    edges = lookup(
        edges,
        count_by_shop(payouts, "go_between", "payouts"),
        ["go_between", "period"],
        "inner",
    )
    edges = lookup(
        edges,
        count_by_shop(purchases, "buyer", "purchases"),
        ["buyer", "period"],
        "inner",
    )
    routes = edges.withColumn(
        "shop", explode(array_intersect(map_keys("payouts"), map_keys("purchases")))
    )
    return materialize(
        routes.selectExpr(
            *_ROUTE_KEYS, "purchases[shop] <= payouts[shop] AS few_purchases"
        ),
        "routes",
    )


def _build_probe_times(
    routes: DataFrame,
    purchases: DataFrame,
    payouts: DataFrame,
    returns: DataFrame,
    within_seconds: int,
) -> DataFrame:
    """Return each route's probe times (``round_time``), with ``until`` as an upper bound on their counts' validity."""
    event_time = col("round_time")
    period_start = col("period") * within_seconds
    purchase_probes = lookup(
        purchases, routes.filter("few_purchases"), ["buyer", "shop", "period"], "inner"
    )
    change_points = union_by_name(
        lookup(
            payouts,
            routes.filter("NOT few_purchases"),
            ["shop", "go_between", "period"],
            "inner",
        ),
        returns.filter("NOT few_purchases").withColumn(
            "round_time", event_time - within_seconds
        ),
    )
    probes = union_by_name(
        purchase_probes.withColumn("until", event_time + 1),
        change_points.withColumns(
            {
                "round_time": greatest(event_time, period_start),
                "until": period_start + within_seconds,
            }
        ),
    )
    return (
        probes.filter("round_time < until")
        .select(*_ROUTE_KEYS, "round_time", "until")
        .distinct()
    )


def _count_later_payouts(
    probes: DataFrame, payouts: DataFrame, returns: DataFrame
) -> DataFrame:
    """Add ``later``, the route's payout count after a probe or at or after a return, and the ``next_payout`` time."""
    events_by_kind = {_PROBE: probes, _PAYOUT: payouts, _RETURN: returns}
    is_payout = col("kind") == _PAYOUT
    return with_running_values(
        union_by_name(
            *(df.withColumn("kind", lit(kind)) for kind, df in events_by_kind.items())
        ),
        ["shop", "go_between", "period"],
        [desc("round_time"), "kind", "buyer", "id"],
        {
            "later": RunningSum(is_payout.cast("int")),
            "next_payout": LastValue(when(is_payout, col("round_time"))),
        },
    )


def _count_loops(events: DataFrame, within_seconds: int) -> DataFrame:
    """Compute ``loops``, the ``returned`` amount and the interval end ``until`` for each probe that has a loop.

    Qualifying returns fall after the probe's next payout and no later than its deadline, so their totals are the
    difference of two running sums. Each return contributes the probe's ``later`` count minus its own to ``loops``.
    """
    is_return = col("kind") == _RETURN
    deadline = col("round_time") + within_seconds
    is_candidate_probe = (col("kind") == _PROBE) & (col("next_payout") < deadline)
    sweep_points = explode_structs(
        make_struct(at=when(is_return, col("round_time")), sign=0),
        make_struct(at=when(is_candidate_probe, col("next_payout")), sign=1),
        make_struct(at=when(is_candidate_probe, deadline), sign=-1),
    )
    running_totals = with_running_values(
        filter_not_null(events.select("*", sweep_points), "at"),
        _ROUTE_KEYS,
        [desc("at"), "kind", "round_time", "id"],
        {
            "returns": RunningSum(is_return.cast("int")),
            "their_later": RunningSum(when(is_return, col("later"))),
            "their_amount": RunningSum(when(is_return, col("amount"))),
            "next_return": LastValue(when(is_return, col("at"))),
        },
    )

    def sum_over_range(running_total: Column) -> Column:
        return F.sum(col("sign") * running_total)

    next_return_entry_time = when(
        col("at") == deadline, col("next_return") - within_seconds
    )
    return (
        running_totals.filter(~is_return)
        .groupBy(*_ROUTE_KEYS, "round_time")
        .agg(
            sum_over_range(col("returns") * col("later") - col("their_later")).alias(
                "loops"
            ),
            sum_over_range(col("their_amount")).alias("returned"),
            F.min(least("until", "next_payout", next_return_entry_time)).alias("until"),
        )
        .filter("loops > 0")
    )


def _sum_over_intervals(purchases: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the purchases that fall in at least one interval, with totals summed over those intervals."""
    endpoints = explode_structs(
        make_struct(round_time="round_time", sign=1),
        make_struct(round_time="until", sign=-1),
    )
    sign = col("sign")
    timeline = with_running_values(
        union_by_name(
            purchases,
            intervals.select(
                "buyer", "shop", struct("loops", "returned").alias("route"), endpoints
            ),
        ),
        ["buyer", "shop"],
        ["round_time", asc_nulls_first("id")],
        {
            "loops": RunningSum(sign * col("route.loops")),
            "go_betweens": RunningSum(sign),
            "returned": RunningSum(sign * col("route.returned")),
        },
    )
    kickbacks = timeline.filter("id IS NOT NULL AND loops > 0").withColumnRenamed(
        "buyer", "sender"
    )
    return kickbacks.select(
        "id", "sender", "shop", "amount", "loops", "go_betweens", "returned"
    )
