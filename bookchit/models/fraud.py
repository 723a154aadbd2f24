"""Train a fraud classifier on the ledger activity of reviewed vouchers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    try_divide,
    weekday,
    when,
)

from bookchit.functions.numbers import zero_if_null, sum_where
from bookchit.functions.times import utc_day, utc_hour
from bookchit.models.logistic import LogisticModel, is_held_out
from bookchit.operators import ledger
from bookchit.operators.joins import lookup
from bookchit.operators.rows import explode_structs, make_struct
from bookchit.programme import COUNCIL, HOUR, MASTER, PROBE_AMOUNT, TRANSFER_FEE

_OPENING_HOURS = (7, 19)
_SUNDAY = 6
_NON_FEATURE_COLUMNS = ("addr", "held_out", "fraud_label")


def _aggregate_activity(
    txns_df: DataFrame,
    shops_df: DataFrame,
    vouchers_df: DataFrame,
    master: str,
    council: str,
) -> DataFrame:
    """Aggregate each voucher account's activity into integer counts, amounts and timestamps."""
    is_value_transfer = (col("tx_type") == "pay") & (col("amount") > PROBE_AMOUNT)
    flattened_df = ledger.flatten_payment(txns_df).filter(
        is_value_transfer | (col("tx_type") != "pay")
    )
    no_note = isnull("note").alias("no_note")
    deduplicated_df = ledger.each_once(
        flattened_df,
        "sender",
        "receiver",
        "tx_type",
        "amount",
        "fee",
        "round_time",
        no_note,
    )
    txn_legs = explode_structs(
        make_struct(addr="sender", other="receiver", sends=True),
        make_struct(addr="receiver", other="sender", sends=False),
    )
    legs_df = ledger.flag_shop(
        deduplicated_df.select("*", txn_legs).filter(col("sends") | is_value_transfer),
        shops_df,
        "other",
        "with_shop",
    )

    is_sender = col("sends")
    is_shop_txn = col("with_shop")
    txn_time = col("round_time")
    is_outflow = is_sender & is_value_transfer
    is_inflow = ~is_sender & is_value_transfer
    is_private_txn = ~is_shop_txn & ~col("other").isin(master, council)
    count_conditions = {
        "payments": is_outflow,
        "at_night": is_outflow & ~utc_hour(txn_time).between(*_OPENING_HOURS),
        "on_sunday": is_outflow & (weekday(utc_day(txn_time)) == _SUNDAY),
        "raised_fee": is_outflow & (col("fee") > TRANSFER_FEE),
        "without_note": is_outflow & col("no_note"),
        "to_private": is_outflow & is_private_txn,
        "from_private": is_inflow & is_private_txn,
        "from_shop": is_inflow & is_shop_txn,
        "other_types": is_sender & (col("tx_type") != "pay"),
    }
    aggregations = {
        **{
            name: (F.sum, zero_if_null(condition.cast("int")))
            for name, condition in count_conditions.items()
        },
        "spent": (F.sum, when(is_outflow, col("amount")).otherwise(0)),
        "topped_up": (
            F.sum,
            when(is_inflow & is_private_txn, col("amount")).otherwise(0),
        ),
        "largest": (F.max, when(is_outflow, col("amount"))),
        "funded_at": (F.min, when(is_inflow & (col("other") == master), txn_time)),
        "first_at": (F.min, when(is_outflow, txn_time)),
        "last_at": (F.max, when(is_outflow, txn_time)),
    }
    # The policy check only needs the payee, so pre-aggregate everything else before joining the vouchers.
    per_payee = legs_df.groupBy("addr", when(is_outflow, col("other")).alias("payee"))
    per_payee = per_payee.agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    per_account = lookup(
        per_payee, vouchers_df.select("addr", "receivers"), "addr", "inner"
    ).groupBy("addr")
    return per_account.agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()),
        sum_where(array_position("receivers", col("payee")) == 0, "payments").alias(
            "off_policy"
        ),
    )


def build_behaviour_features(
    txns_df: DataFrame,
    shops_df: DataFrame,
    vouchers_df: DataFrame,
    master: str = MASTER,
    council: str = COUNCIL,
) -> DataFrame:
    """Return ``addr``, ``held_out``, ``fraud_label`` and features per voucher. No feature is derived from any label."""

    def fraction_of_payments(col_name: str) -> Column:
        return try_divide(col_name, "payments")

    def normalise_by_cap(col_name: str) -> Column:
        return least(zero_if_null(col_name) / greatest("max_amount", lit(1)), lit(2.0))

    def log_hours_between(start_col: str, end_col: str) -> Column:
        return log1p(greatest(col(end_col) - col(start_col), lit(0)) / HOUR)

    features = {
        "used": col("payments") > 0,
        "log_payments": log1p("payments"),
        "spent_of_cap": normalise_by_cap("spent"),
        "over_cap": col("spent") > col("max_amount"),
        "largest_of_cap": normalise_by_cap("largest"),
        "emptied_at_once": normalise_by_cap("largest") >= 0.9,
        "night_share": fraction_of_payments("at_night"),
        "sunday_share": fraction_of_payments("on_sunday"),
        "raised_fee_share": fraction_of_payments("raised_fee"),
        "no_note_share": fraction_of_payments("without_note"),
        "paid_off_policy": col("off_policy") > 0,
        "paid_private": col("to_private") > 0,
        "paid_by_private": col("from_private") > 0,
        "topped_up_of_cap": normalise_by_cap("topped_up"),
        "refunded": col("from_shop") > 0,
        "sent_other_types": col("other_types") > 0,
        "never_funded": col("funded_at").isNull(),
        "log_hours_to_first_use": log_hours_between("funded_at", "first_at"),
        "log_hours_in_use": log_hours_between("first_at", "last_at"),
    }
    return vouchers_df.join(
        _aggregate_activity(txns_df, shops_df, vouchers_df, master, council),
        "addr",
        "left",
    ).select(
        "addr",
        is_held_out(col("addr")).alias("held_out"),
        "fraud_label",
        *(
            zero_if_null(value.cast("double")).alias(name)
            for name, value in features.items()
        ),
    )


def is_confirmed_fraud() -> Column:
    """Return whether a voucher's review confirmed fraud, or null if it was not reviewed."""
    return when(col("fraud_label").isin(0, 1), col("fraud_label") == 1)


def fit_fraud_model(features_df: DataFrame) -> LogisticModel:
    """Fit the fraud model on reviewed vouchers, excluding the holdout set."""
    train_df = features_df.filter(~col("held_out") & is_confirmed_fraud().isNotNull())
    return LogisticModel.fit(
        train_df,
        [name for name in features_df.columns if name not in _NON_FEATURE_COLUMNS],
        is_confirmed_fraud(),
    )


def score_vouchers(features_df: DataFrame, model: LogisticModel) -> DataFrame:
    """Return a ``score`` per voucher. Higher scores indicate behaviour closer to that of confirmed fraud."""
    return features_df.select(*_NON_FEATURE_COLUMNS, model.score().alias("score"))
