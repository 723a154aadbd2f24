"""Test that the models generalise to unseen data and that their scores are free of data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from bookchit import cli
from bookchit.catalog import get_expected_sql
from bookchit.models import anomalies, forecast, fraud, segments, unused
from bookchit.models.logistic import is_held_out
from bookchit.plans import predictions
from bookchit.programme import AUTUMN_TERM, to_midnight_epoch
from bookchit.sources.tables import PURCHASE_TABLES, load_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_df,
    make_payment,
    get_sample_data_dir,
    voucher,
)

FEATURE_SCHEMA = "purchases bigint, spent bigint, n_shops bigint, span_days int"


@pytest.fixture(scope="module")
def data():
    return get_sample_data_dir("sf0.1")


def auc(positives, negatives):
    differences = np.subtract.outer(positives, negatives)
    return (differences > 0).mean() + (differences == 0).mean() / 2


def scores(rows):
    return {row.addr: row.score for row in rows}


def test_fraud_model_meets_holdout_auc_without_label_leakage(
    spark, cluster_like, data, tmp_path
):
    scored = predictions.fraud_voucher_scores(spark, data, str(tmp_path)).collect()
    holdout_auc = auc(
        *(
            [row.score for row in scored if row.held_out and row.fraud_label == label]
            for label in (1, 0)
        )
    )
    assert holdout_auc >= 0.82
    assert spark.read.parquet(
        f"{tmp_path}/quality.parquet"
    ).first().auc == pytest.approx(holdout_auc)

    txns, shops, vouchers = load_tables(cluster_like, data, *PURCHASE_TABLES)
    label = col("fraud_label")
    flipped_labels_df = vouchers.withColumn(
        "fraud_label", when(is_held_out(col("addr")), 1 - label).otherwise(label)
    )
    features = fraud.build_behaviour_features(
        txns, shops, flipped_labels_df
    ).checkpoint()
    assert scores(
        fraud.score_vouchers(features, fraud.fit_fraud_model(features)).collect()
    ) == scores(scored)

    non_fraud_df = features.filter(~label.eqNullSafe(1))
    assert set(
        scores(
            fraud.score_vouchers(
                features, fraud.fit_fraud_model(non_fraud_df)
            ).collect()
        ).values()
    ) == {0.5}

    cli.main(["score", f"--data={data}", f"--model={tmp_path}", f"--output={tmp_path}"])
    assert scores(
        spark.read.parquet(f"{tmp_path}/fraud_scores.parquet").collect()
    ) == scores(scored)


def test_unused_voucher_model_meets_holdout_auc_without_temporal_leakage(
    spark, cluster_like, data
):
    scored = predictions.unused_voucher_prediction(spark, data).collect()
    holdout_auc = auc(
        *(
            [row.score for row in scored if row.held_out and row.unused == label]
            for label in (True, False)
        )
    )
    assert holdout_auc >= 0.68

    txns, *other_tables = load_tables(
        cluster_like, data, *PURCHASE_TABLES, "roster", "student_accounts"
    )
    censored = txns.filter(
        ~is_held_out(col("sender"))
        | (col("round_time") < to_midnight_epoch(AUTUMN_TERM.start))
    )
    features = unused.build_term_start_features(
        censored, *other_tables, AUTUMN_TERM.start
    ).checkpoint()
    assert scores(
        unused.score_vouchers(features, unused.fit_unused_model(features)).collect()
    ) == scores(scored)


def test_forecast_beats_both_baselines_without_temporal_leakage(spark, data):
    rows = predictions.shop_takings_forecast(spark, data).collect()
    actual, baseline, predicted = np.array(
        [row[2:] for row in sorted(rows)], dtype=float
    ).T.reshape(3, 160, 14)

    def sum_squared_errors(estimate):
        return ((actual - estimate) ** 2).sum()

    # Even an oracle with the true per-shop and per-day totals cannot remove the noise from individual purchases.
    oracle = np.outer(actual.sum(axis=1), actual.sum(axis=0)) / actual.sum()
    assert sum_squared_errors(predicted) < min(
        sum_squared_errors(baseline),
        sum_squared_errors(0),
        1.3 * sum_squared_errors(oracle),
    )
    txns, *other_tables = load_tables(spark, data, *PURCHASE_TABLES)
    origin = predictions.FORECAST_ORIGIN
    history_only_rows = forecast.forecast_revenue(
        txns.filter(col("round_time") < to_midnight_epoch(origin)),
        *other_tables,
        origin,
    ).collect()
    assert {(*row[:2], *row[3:]) for row in history_only_rows} == {
        (*row[:2], *row[3:]) for row in rows
    }


def test_forecast_continues_stable_weekly_pattern(spark):
    origin = date(2024, 11, 4)
    txns = [
        make_payment(
            f"T{week}", "V", "SHOP0", 7000, to_midnight_epoch(origin) + week * 604_800
        )
        for week in range(-10, 1)
    ]
    inputs = {
        "ledger_txns": txns,
        "shops": [("SHOP0", 1), ("NEW", 2)],
        "issued_vouchers": [voucher("V")],
    }
    result = forecast.forecast_revenue(
        *(make_df(spark, name, rows) for name, rows in inputs.items()), origin, days=2
    )
    tuesday = date(2024, 11, 5)
    assert_rows_equal(
        result,
        [("SHOP0", origin, 7000, 1000.0, 7000.0), ("SHOP0", tuesday, 0, 1000.0, 0.0)]
        + [("NEW", day, 0, 0.0, 0.0) for day in (origin, tuesday)],
    )


def test_forecast_follows_opposite_trends_for_high_volume_shops(spark):
    origin = date(2024, 11, 4)
    txns = [
        make_payment(
            f"{shop} {day}",
            "V",
            shop,
            round(1e6 * growth_factor ** (day // 7)),
            to_midnight_epoch(origin) + day * 86_400,
        )
        for shop, growth_factor in {"SHOP0": 1.2, "SHOP1": 0.85}.items()
        for day in range(-56, 0)
    ]
    inputs = {
        "ledger_txns": txns,
        "shops": [("SHOP0", 1), ("SHOP1", 2)],
        "issued_vouchers": [voucher("V")],
    }
    result = forecast.forecast_revenue(
        *(make_df(spark, name, rows) for name, rows in inputs.items()), origin
    )
    rising, falling = (
        np.array([row.forecast for row in sorted(result.collect())])
        .reshape(2, 2, 7)
        .sum(axis=2)
    )
    assert rising[1] > rising[0] and falling[1] < falling[0]


def test_old_purchases_contribute_to_forecast(spark):
    origin = date(2024, 11, 4)
    day_offsets = {"SHOP0": range(-28, 0), "SHOP1": [-100]}
    txns = [
        make_payment(
            f"{shop} {day}", "V", shop, 10**6, to_midnight_epoch(origin) + day * 86_400
        )
        for shop in day_offsets
        for day in day_offsets[shop]
    ]
    inputs = {
        "ledger_txns": txns,
        "shops": [(f"SHOP{n}", n) for n in range(3)],
        "issued_vouchers": [voucher("V")],
    }
    result = forecast.forecast_revenue(
        *(make_df(spark, name, rows) for name, rows in inputs.items()), origin
    )
    totals = dict(result.groupBy("shop").sum("forecast").collect())
    assert totals["SHOP0"] > totals["SHOP1"] > totals["SHOP2"] == 0


def test_segments_are_converged_near_optimal_and_deterministic(
    spark, cluster_like, data, tmp_path
):
    rows = predictions.spending_segments(spark, data, str(tmp_path)).collect()
    points, labels = np.array([row[1:5] for row in rows], dtype=float), np.array(
        [row.segment for row in rows]
    )
    points /= points.std(axis=0)

    def compute_squared_distances(labels):
        return np.stack(
            [
                ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
                for k in np.unique(labels)
            ],
            axis=1,
        )

    def compute_kmeans_inertia(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(30):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assert set(labels) == set(range(5))
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.99
    assert compute_squared_distances(labels)[
        np.arange(len(rows)), labels
    ].sum() <= 1.05 * min(map(compute_kmeans_inertia, range(20)))
    profiles = spark.read.parquet(f"{tmp_path}/segments.parquet").select(
        "segment", "vouchers"
    )
    assert_rows_equal(profiles, enumerate(np.bincount(labels).tolist()))
    assert_rows_equal(predictions.spending_segments(cluster_like, data), rows)


def test_distinct_points_get_separate_segments_when_fewer_than_k(spark):
    txns = [
        make_payment("A1", "A", "SHOP0", 2000, 0),
        make_payment("A2", "A", "SHOP1", 3000, 2 * 86_400 - 1),
    ]
    txns += [make_payment(addr, addr, "SHOP0", 5000, 0) for addr in "BC"] + [
        make_payment("probe", "D", "SHOP0", 1000, 0)
    ]
    inputs = {
        "ledger_txns": txns * 2,
        "shops": [("SHOP0", 1), ("SHOP1", 2)],
        "issued_vouchers": map(voucher, "ABCD"),
    }
    features = segments.spending_measures(
        *(make_df(spark, name, rows) for name, rows in inputs.items())
    ).checkpoint()
    assert_rows_equal(
        segments.with_segments(features),
        [("A", 2, 5000, 2, 1, 1), ("B", 1, 5000, 1, 0, 0), ("C", 1, 5000, 1, 0, 0)],
    )


def test_outlier_does_not_collapse_other_segments(spark):
    rows = [
        (1, cluster * 100_000 + n, 1, 0) for cluster in range(4) for n in range(100)
    ] + [(1, 10**10, 1, 0)]
    features = make_df(spark, FEATURE_SCHEMA, rows)
    assert_rows_equal(
        segments.with_segments(features).groupBy("segment").count(),
        enumerate([100, 100, 100, 100, 1]),
    )


def test_segments_converge_from_poor_initial_centroids(spark, monkeypatch):
    monkeypatch.setattr(segments, "_CANDIDATES_PER_DRAW", 1)
    features = make_df(
        spark,
        FEATURE_SCHEMA,
        [(1, spent, 1, 0) for spent in (*range(50), *range(53, 103))],
    )
    assert_rows_equal(
        segments.with_segments(features, segments=2).groupBy("segment").count(),
        [(0, 50), (1, 50)],
    )


def test_anomaly_scores_use_per_shop_baselines(spark):
    noon, night = 12 * 3600, 3 * 3600
    txns = [make_payment(f"day{n}", "V", "SHOP0", 3000, noon + n) for n in range(600)]
    txns += [
        make_payment(f"night{n}", "V", "SHOP1", 900_000, night + n) for n in range(600)
    ]
    txns += [
        make_payment("hour", "V", "SHOP0", 3000, night),
        make_payment("amount", "V", "SHOP0", 900_000, noon),
        make_payment("fee", "V", "SHOP0", 3000, noon, fee=9000),
    ]
    inputs = {
        "ledger_txns": txns,
        "shops": [("SHOP0", 1), ("SHOP1", 2)],
        "issued_vouchers": [voucher("V")],
    }
    features = anomalies.build_purchase_features(
        *(make_df(spark, name, rows) for name, rows in inputs.items())
    )
    ranked = (
        anomalies.score_purchases(features, anomalies.fit_rarity_scores(features))
        .orderBy(desc("score"))
        .collect()
    )
    assert len(ranked) == len(txns)
    assert {(row.id, row.main_reason) for row in ranked[:3]} == {
        (name, name) for name in ("hour", "amount", "fee")
    }


def test_single_purchase_shop_is_scored_against_global_baseline(spark):
    txns = [make_payment(f"T{n}", "V", "SHOP0", 3000, 12 * 3600) for n in range(600)]
    txns += [
        make_payment("at night", "V", "SHOP1", 3000, 3 * 3600),
        make_payment("at noon", "V", "SHOP2", 3000, 12 * 3600),
    ]
    inputs = {
        "ledger_txns": txns,
        "shops": [(f"SHOP{n}", n) for n in range(3)],
        "issued_vouchers": [voucher("V")],
    }
    features = anomalies.build_purchase_features(
        *(make_df(spark, name, rows) for name, rows in inputs.items())
    )
    scored = anomalies.score_purchases(features, anomalies.fit_rarity_scores(features))
    assert_rows_equal(
        scored.filter("score > 1").select("id", "main_reason"), [("at night", "hour")]
    )
    assert_rows_equal(
        scored.filter("score = 0").select("main_reason").distinct(), [(None,)]
    )


def test_unsupervised_anomaly_scores_detect_fraud(spark, data):
    labels = dict(
        load_tables(spark, data, "issued_vouchers")[0]
        .select("addr", "fraud_label")
        .collect()
    )
    max_scores = (
        predictions.payment_anomaly_scores(spark, data)
        .groupBy("sender")
        .max("score")
        .collect()
    )
    assert (
        auc(
            *(
                [score for sender, score in max_scores if labels[sender] == label]
                for label in (1, 0)
            )
        )
        >= 0.7
    )


@pytest.mark.parametrize(
    ("name", "learned", "exact_part"),
    [
        ("fraud_voucher_scores", "score", "voucher_review_labels"),
        ("unused_voucher_prediction", "score", "unused_voucher_outcomes"),
        ("shop_takings_forecast", "forecast", "takings_and_baseline"),
        ("spending_segments", "segment", "spending_measures"),
        ("payment_anomaly_scores", "score", "purchases_with_hour"),
    ],
)
def test_edge_case_rows_are_preserved_with_finite_predictions(
    spark, awkward_dir, side_by_side, name, learned, exact_part
):
    def check(name, learned, exact_part):
        result = getattr(predictions, name)(spark, awkward_dir)
        assert (
            assert_matches_sql(
                result.drop(learned, "main_reason"),
                awkward_dir,
                get_expected_sql(exact_part),
            )
            > 0
        )
        assert all(
            math.isfinite(value) and value >= 0
            for (value,) in result.select(learned).collect()
        )

    side_by_side(check)
