"""Predict which vouchers will never be used, from the data available at the start of term."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, get, greatest, lit, log, log1p, when

from bookchit.functions.cases import holds
from bookchit.functions.numbers import zero_if_null
from bookchit.models.logistic import LogisticModel, is_held_out
from bookchit.operators import ledger
from bookchit.operators.joins import lookup
from bookchit.operators.spending import first_event_times
from bookchit.operators.students import resolve_account_owners
from bookchit.programme import (
    MASTER,
    MICRO_PER_UNIT,
    SHOPS_PER_POLICY,
    WEEK,
    to_midnight_epoch,
)
from bookchit.workspace import checkpoint_and_measure

# Smoothing prior: at this many vouchers, a school's own rate has the same weight as the programme-wide rate.
_SCHOOL_PRIOR = 8
_NON_FEATURE_COLUMNS = ("addr", "held_out", "unused")


def _voucher_facts(
    txns: DataFrame,
    shops: DataFrame,
    vouchers: DataFrame,
    owners: DataFrame,
    cutoff: int,
    master: str,
) -> DataFrame:
    """Return each voucher's policy, student, funding and probe times before ``cutoff``, and label."""
    times_before_cutoff = {
        name: when(col(name) < cutoff, col(name)) for name in ("funded_at", "probed_at")
    }
    first_events = first_event_times(txns, shops, master).withColumns(
        times_before_cutoff
    )
    policies = vouchers.select("addr", "receivers", "max_amount")
    for slot in range(SHOPS_PER_POLICY):
        policies = policies.withColumn("shop", get("receivers", slot))
        policies = ledger.flag_shop(policies, shops, "shop", f"listed_{slot}")
    return (
        policies.drop("receivers", "shop")
        .join(first_events, "addr", "left")
        .join(owners, "addr", "left")
        .withColumns(
            {
                "held_out": is_held_out(col("addr")),
                "unused": col("bought_at").isNull(),
                "used_early": holds(col("bought_at") < cutoff),
            }
        )
        .drop("bought_at")
    )


def build_term_start_features(
    txns: DataFrame,
    shops: DataFrame,
    vouchers: DataFrame,
    roster: DataFrame,
    registry: DataFrame,
    term_start: date,
    master: str = MASTER,
) -> DataFrame:
    """Return ``addr``, ``held_out``, ``unused`` and the features for each voucher not used before ``term_start``.

    The strongest feature is the school's unused rate. It is a leave-one-out target encoding over the training set,
    so neither a voucher's own label nor any held-out label leaks into the feature.
    """
    cutoff = to_midnight_epoch(term_start)
    is_train = ~col("held_out") & ~col("used_early")
    is_train_unused = is_train & col("unused")
    count_exprs = {"training": count_if(is_train), "idle": count_if(is_train_unused)}
    facts = _voucher_facts(
        txns, shops, vouchers, resolve_account_owners(roster, registry), cutoff, master
    )
    facts, totals = checkpoint_and_measure(facts, **count_exprs)
    school_counts = facts.groupBy("codice_scuola").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    peer_count = zero_if_null(col("training") - is_train.cast("int"))
    unused_peer_count = zero_if_null(col("idle") - is_train_unused.cast("int"))
    prior_rate = (totals["idle"] + 1) / (totals["training"] + 2)
    school_rate = (unused_peer_count + _SCHOOL_PRIOR * prior_rate) / (
        peer_count + _SCHOOL_PRIOR
    )
    features = {
        "school_log_odds": log(school_rate / (1 - school_rate)),
        "no_grade": col("classe").isNull(),
        "log_grade": log1p(greatest("classe", lit(0))),
        "log_cap": log1p(greatest("max_amount", lit(0)) / MICRO_PER_UNIT),
        "not_funded": col("funded_at").isNull(),
        "log_weeks_funded": log1p((cutoff - col("funded_at")) / WEEK),
        "not_probed": col("probed_at").isNull(),
        **{
            f"shop_{slot + 1}_unlisted": ~col(f"listed_{slot}")
            for slot in range(SHOPS_PER_POLICY)
        },
    }
    return lookup(
        facts.filter("NOT used_early"), school_counts, "codice_scuola"
    ).select(
        *_NON_FEATURE_COLUMNS,
        *(
            zero_if_null(value.cast("double")).alias(name)
            for name, value in features.items()
        ),
    )


def fit_unused_model(features: DataFrame) -> LogisticModel:
    """Fit a logistic regression on the vouchers that are not held out."""
    feature_columns = [
        name for name in features.columns if name not in _NON_FEATURE_COLUMNS
    ]
    return LogisticModel.fit(
        features.filter("NOT held_out"), feature_columns, col("unused")
    )


def score_vouchers(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each voucher's ``score``, the predicted probability that it stays unused."""
    return features.select(*_NON_FEATURE_COLUMNS, model.score().alias("score"))
