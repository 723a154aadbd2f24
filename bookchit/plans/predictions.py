"""Jobs that train and apply the models in :mod:`bookchit.models` using the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bookchit.models import anomalies, forecast, fraud, segments, unused
from bookchit.models.logistic import LogisticModel, evaluate_holdout
from bookchit.programme import AUTUMN_TERM, COUNCIL, MASTER
from bookchit.sources import writers
from bookchit.sources.tables import PURCHASE_TABLES, load_tables
from bookchit.workspace import checkpoint, new_folder_path

FORECAST_ORIGIN = date(2024, 11, 4)


def fraud_voucher_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    master: str = MASTER,
    council: str = COUNCIL,
) -> DataFrame:
    """Train on reviewed vouchers, save the model and its holdout metrics, and score every voucher for review."""
    output = output or new_folder_path(spark, "fraud-model")
    features = checkpoint(
        fraud.build_behaviour_features(
            *load_tables(spark, data_dir, *PURCHASE_TABLES), master, council
        )
    )
    model = fraud.fit_fraud_model(features)
    model.save(spark, output)
    scored = fraud.score_vouchers(features, model)
    writers.write_table(
        evaluate_holdout(scored, fraud.is_confirmed_fraud()), output, "quality"
    )
    return scored


def run_fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    model_folder: str,
    master: str = MASTER,
    council: str = COUNCIL,
) -> DataFrame:
    """Score the vouchers in ``data_dir`` with a model saved by :func:`fraud_voucher_scores`."""
    features = fraud.build_behaviour_features(
        *load_tables(spark, data_dir, *PURCHASE_TABLES), master, council
    )
    return fraud.score_vouchers(features, LogisticModel.load(spark, model_folder))


def unused_voucher_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = AUTUMN_TERM.start,
    master: str = MASTER,
) -> DataFrame:
    """Predict the probability that each voucher unused at term start remains unused, and write holdout metrics."""
    output = output or new_folder_path(spark, "unused-model")
    inputs = load_tables(
        spark, data_dir, *PURCHASE_TABLES, "roster", "student_accounts"
    )
    features = checkpoint(unused.build_term_start_features(*inputs, day, master))
    scored = unused.score_vouchers(features, unused.fit_unused_model(features))
    writers.write_table(evaluate_holdout(scored, col("unused")), output, "quality")
    return scored


def shop_takings_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_ORIGIN
) -> DataFrame:
    """Forecast each shop's daily revenue two weeks ahead so that the council can plan for cash-outs."""
    return forecast.forecast_revenue(
        *load_tables(spark, data_dir, *PURCHASE_TABLES), day
    )


def spending_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group used vouchers into five spending segments and write each segment's size and feature means."""
    output = output or new_folder_path(spark, "segments")
    features = checkpoint(
        segments.spending_measures(*load_tables(spark, data_dir, *PURCHASE_TABLES))
    )
    segmented = segments.with_segments(features)
    writers.write_table(segments.segment_profiles(segmented), output, "segments")
    return segmented


def payment_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and write baseline rarity scores for each shop and hour, then compute an anomaly score per purchase."""
    output = output or new_folder_path(spark, "anomalies")
    features = checkpoint(
        anomalies.build_purchase_features(
            *load_tables(spark, data_dir, *PURCHASE_TABLES)
        )
    )
    rarity_scores = writers.write_table(
        anomalies.fit_rarity_scores(features), output, "rarities"
    )
    return anomalies.score_purchases(features, rarity_scores)
