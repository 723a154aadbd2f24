"""Forecast daily revenue per shop from a weekly trend and day-of-week seasonality.

Most shops have too few daily sales to estimate either, so they are allocated a share of the programme-wide forecast.
Shops with sales on most days may follow a different pattern, so their shop-level forecast gets up to 50% of the weight.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    pmod,
    try_divide,
)

from bookchit.functions.numbers import floor_div, zero_if_null, sum_where, sums
from bookchit.functions.times import utc_day
from bookchit.operators import ledger
from bookchit.programme import to_midnight_epoch
from bookchit.workspace import materialize_and_measure

# Weekly exponential decay, applied to the full history when estimating shop shares and day-of-week seasonality.
_DECAY_FACTOR = 0.8
# Weeks used to fit the trend, as offsets from the forecast origin.
_TREND_WEEKS = (-4, -3, -2, -1)
_BASELINE_DAYS = 28
# Clamp the weekly growth factor so that a single outlier week cannot dominate the forecast.
_STEEPEST_FALL, _STEEPEST_RISE = 0.5, 1.25


def forecast_revenue(
    txns_df: DataFrame,
    shops_df: DataFrame,
    vouchers_df: DataFrame,
    origin: date,
    days: int = 14,
) -> DataFrame:
    """Return a ``forecast`` per shop and day starting at ``origin``, using only purchases before that date.

    Each row also includes ``actual`` revenue, to the extent the ledger covers it, and a ``baseline``: the shop's
    mean daily revenue over the four weeks before ``origin``.
    """
    txns_to_horizon_df = txns_df.filter(
        col("round_time") < to_midnight_epoch(origin + timedelta(days=days))
    )
    offset = datediff(utc_day(col("round_time")), lit(origin))
    payer_totals_df = ledger.totals_per_payer(
        txns_to_horizon_df, shops_df, offset=offset
    )
    daily_revenue_df = (
        payer_totals_df.join(vouchers_df, "addr", "left_semi")
        .groupBy("shop", "offset")
        .agg(*sums("amount"))
    )

    history_aggs = _history_aggregates()
    daily_revenue_df, global_metrics = materialize_and_measure(
        daily_revenue_df, "shop-days", **history_aggs
    )
    shop_history_df = daily_revenue_df.groupBy("shop").agg(
        *(agg_expr.alias(name) for name, agg_expr in history_aggs.items())
    )
    shop_share = try_divide("weighted", lit(global_metrics["weighted"]))
    top_down_forecast = zero_if_null(
        shop_share
        * _trend_forecast({name: lit(value) for name, value in global_metrics.items()})
    )
    shop_forecast = _trend_forecast({name: col(name) for name in history_aggs})
    shop_weight = 0.5 * (col("days_with_sales") / _BASELINE_DAYS) ** 4
    return (
        shops_df.selectExpr(
            "addr AS shop", f"explode(sequence(0, {days - 1})) AS offset"
        )
        .join(shop_history_df, "shop", "left")
        .join(daily_revenue_df, ["shop", "offset"], "left")
        .select(
            "shop",
            date_add(lit(origin), col("offset")).alias("day"),
            zero_if_null("amount").alias("actual"),
            zero_if_null("baseline").alias("baseline"),
            zero_if_null(
                shop_weight * shop_forecast + (1 - shop_weight) * top_down_forecast
            ).alias("forecast"),
        )
    )


def _history_aggregates() -> dict[str, Column]:
    """Build aggregate expressions over the days before the origin, usable per shop or programme-wide."""
    offset = col("offset")
    week = floor_div(offset, 7)
    is_historical = offset < 0
    in_baseline_window = offset.between(-_BASELINE_DAYS, -1)
    decay_weight = F.pow(_DECAY_FACTOR, -1 - week)

    def sum_revenue(days: Column, weight: Column | int = 1) -> Column:
        # Sum as decimals so that the result does not depend on aggregation order.
        return sum_where(days, (col("amount") * weight).cast("decimal(28,3)")).cast(
            "double"
        )

    return {
        "weeks": array(
            *(sum_revenue(week == week_offset) for week_offset in _TREND_WEEKS)
        ),
        "weekdays": array(
            *(
                sum_revenue(is_historical & (pmod(offset, 7) == weekday), decay_weight)
                for weekday in range(7)
            )
        ),
        "weighted": sum_revenue(is_historical, decay_weight),
        "baseline": sum_revenue(in_baseline_window) / _BASELINE_DAYS,
        "days_with_sales": count_if(in_baseline_window),
    }


def _trend_forecast(history: Mapping[str, Column]) -> Column:
    """Forecast revenue ``offset`` days after the origin using a log-linear least-squares fit to weekly totals."""
    weekly_totals = {
        week: history["weeks"][index] for index, week in enumerate(_TREND_WEEKS)
    }
    mean_week = sum(weekly_totals) / len(weekly_totals)
    sum_of_squares = sum((week - mean_week) ** 2 for week in weekly_totals)
    # The log is null for a week with no sales, in which case the slope defaults to zero.
    slope = zero_if_null(
        sum((week - mean_week) * log(total) for week, total in weekly_totals.items())
        / sum_of_squares
    )
    growth_factor = least(
        greatest(exp(slope), lit(_STEEPEST_FALL)), lit(_STEEPEST_RISE)
    )
    first_week_revenue = sum(
        2.0**week * total / growth_factor**week for week, total in weekly_totals.items()
    ) / sum(2.0**week for week in weekly_totals)
    offset = col("offset")
    weekday_share = try_divide(history["weekdays"][offset % 7], history["weighted"])
    return zero_if_null(
        first_week_revenue * growth_factor ** floor_div(offset, 7) * weekday_share
    )
