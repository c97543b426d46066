"""Predict a run's multi-core score from its single-core score, core count and processor."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.learning.splits import TEST, TRAIN, data_split, filter_by_split
from chipledger.operators.joins import lookup
from chipledger.operators.statistics import MODEL_KEY, MULTI, SINGLE
from chipledger.sources.saved_models import load_model, save_model
from chipledger.sources.scratch import materialize, scratch_scope
from chipledger.sources.storage import PathArgument

log = logging.getLogger(__name__)

# Pseudo-count of zero-residual runs that shrinks each processor's correction toward zero.
_PRIOR_RUNS = 2
# L2 penalty that keeps the fit solvable with collinear features and is otherwise negligible.
_RIDGE = 1e-6
# Log-scale bounds that clamp predictions between 1 and roughly the maximum 64-bit integer.
_LOG_SCORE_RANGE = (0.0, 43.0)


@dataclass(frozen=True)
class MultiCoreModel:
    """A linear regression on log scores, with a correction for each processor seen in training.

    The correction is the processor's mean residual, which captures how well its design scales.
    """

    intercept: float
    weights: list[float]
    corrections: DataFrame
    test_error: float | None = None

    @classmethod
    def fit(cls, train_df: DataFrame) -> MultiCoreModel:
        """Fit on runs with positive scores and core counts. If empty, assume linear scaling."""
        intercept, weights = 0.0, [1.0, 1.0]
        if not train_df.isEmpty():
            examples = train_df.select(
                array_to_vector(F.array(_feature_columns())).alias("features"),
                F.log(MULTI).alias("label"),
            )
            lr_model = LinearRegression(solver="normal", regParam=_RIDGE).fit(examples)
            intercept = lr_model.intercept
            weights = lr_model.coefficients.toArray().tolist()
        residual = F.log(MULTI) - _line(intercept, weights)
        correction = F.sum(residual) / (F.count("*") + _PRIOR_RUNS)
        corrections = (
            train_df.dropna(subset=MODEL_KEY)
            .groupBy(MODEL_KEY)
            .agg(correction.alias("correction"))
        )
        return cls(intercept, weights, materialize(corrections))

    @classmethod
    def load(cls, spark: SparkSession, path: PathArgument) -> MultiCoreModel:
        """Load the latest model saved to ``path`` by :func:`train_multi_core_model`."""
        corrections, metadata = load_model(spark, path)
        return cls(corrections=corrections, **metadata)

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_multi`` to runs with a positive single-core score and core count."""
        log_min, log_max = map(F.lit, _LOG_SCORE_RANGE)
        log_score = _line(self.intercept, self.weights) + F.zeroifnull("correction")
        return (
            lookup(runs, self.corrections, MODEL_KEY)
            .withColumn(
                "predicted_multi",
                F.exp(F.least(F.greatest(log_score, log_min), log_max)),
            )
            .drop("correction")
        )

    def error(self, runs: DataFrame) -> float | None:
        """Return the mean absolute error between predicted and actual log scores."""
        abs_log_error = F.abs(F.log("predicted_multi") - F.log(MULTI))
        return self.predict(runs).agg(F.avg(abs_log_error)).first()[0]


def split_runs(results: DataFrame) -> DataFrame:
    """Filter to runs with valid features, deduplicate them and add ``data_split``."""
    valid_runs = results.where((F.col(SINGLE) > 0) & (F.col("cores") > 0)).distinct()
    return valid_runs.withColumn(
        "data_split", data_split(F.col(MULTI) > 0, F.col("cpu_result_id"))
    )


@scratch_scope()
def train_multi_core_model(runs: DataFrame, path: PathArgument) -> MultiCoreModel:
    """Fit on the train split of :func:`split_runs`; save the model and test error."""
    model = MultiCoreModel.fit(filter_by_split(runs, TRAIN))
    error = model.error(filter_by_split(runs, TEST))
    log.info("multi-core model: mean absolute log error on the test runs is %s", error)
    save_model(
        path,
        model.corrections,
        intercept=model.intercept,
        weights=model.weights,
        test_error=error,
    )
    return MultiCoreModel.load(runs.sparkSession, path)


def _feature_columns() -> list[Column]:
    return [F.log(SINGLE), F.log("cores")]


def _line(intercept: float, weights: list[float]) -> Column:
    return intercept + sum(
        weight * feature for weight, feature in zip(weights, _feature_columns())
    )
