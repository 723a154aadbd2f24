"""Logistic regression over named feature columns, with holdout evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit, map_from_arrays

from bookchit.sources.writers import reserve_result_path

# Spark sums gradients in non-deterministic order. Rounding the weights keeps that floating-point noise out of scores.
_WEIGHT_DECIMALS = 4


def is_held_out(addr: Column) -> Column:
    """Return whether a voucher is in the evaluation holdout set: the 25% of addresses starting with A to H."""
    return addr.rlike(r"\A[A-H]")


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per feature column, stored as readable JSON for explainability."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: Sequence[str],
        label: Column,
        reg_param: float = 0.01,
    ) -> LogisticModel:
        """Fit a model to the boolean ``label``. If either class is missing, the model predicts 0.5 for every row."""
        examples_df = train_df.select(
            label.cast("double"), array_to_vector(array(*feature_cols))
        ).toDF("label", "features")
        if not examples_df.agg(F.min("label") < F.max("label")).first()[0]:
            return cls(0.0, dict.fromkeys(feature_cols, 0.0))
        spark_model = LogisticRegression(regParam=reg_param, tol=1e-5).fit(examples_df)
        weights = (
            round(float(weight), _WEIGHT_DECIMALS)
            for weight in spark_model.coefficients
        )
        return cls(
            round(spark_model.intercept, _WEIGHT_DECIMALS),
            dict(zip(feature_cols, weights, strict=True)),
        )

    def score(self) -> Column:
        """Return an expression that computes the predicted probability from the feature columns."""
        margin = sum(
            (col(name) * weight for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as JSON in ``model_dir``."""
        weights = map_from_arrays(
            lit(list(self.weights)), lit(list(self.weights.values()))
        )
        model_df = spark.range(1, numPartitions=1).select(
            lit(self.intercept).alias("intercept"), weights.alias("weights")
        )
        model_df.write.json(
            reserve_result_path(spark, model_dir, "model.json"), mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LogisticModel:
        """Load a model written to ``model_dir`` by :meth:`save`."""
        row = (
            spark.read.schema("intercept double, weights map<string, double>")
            .json(f"{model_dir}/model.json")
            .first()
        )
        return cls(row["intercept"], row["weights"])


def evaluate_holdout(scored_df: DataFrame, label: Column) -> DataFrame:
    """Return a single row with the holdout set's ``positives`` and ``negatives`` counts and its ROC ``auc``."""
    holdout_df = scored_df.filter(col("held_out") & label.isNotNull()).select(
        label.cast("double").alias("label"), "score"
    )
    n_positives, n_negatives = holdout_df.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    auc = None
    if n_positives and n_negatives:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(holdout_df)
    return scored_df.sparkSession.range(1, numPartitions=1).select(
        lit(n_positives).cast("bigint").alias("positives"),
        lit(n_negatives).cast("bigint").alias("negatives"),
        lit(auc).cast("double").alias("auc"),
    )
