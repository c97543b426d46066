"""Predict a processor's codename (chip generation) from its name and scores.

The model is a decision list. Each processor has a few categorical features, such as its vendor
combined with the first digit of its model number. Each feature seen in training becomes a rule that
predicts its most frequent codename, and the highest-confidence matching rule is applied. Rules are
stored in a DataFrame, so neither processors nor codenames have to fit on one machine.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.text import first_match
from chipledger.learning.splits import TEST, TRAIN, data_split, filter_by_split
from chipledger.operators.details import get_model_codenames
from chipledger.operators.dimensions import MODELS
from chipledger.operators.joins import lookup
from chipledger.operators.statistics import MODEL_KEY, SINGLE
from chipledger.sources.saved_models import load_model, save_model
from chipledger.sources.scratch import materialize, scratch_scope
from chipledger.sources.storage import PathArgument

log = logging.getLogger(__name__)

# Pseudo-count of counterexamples added when computing a rule's confidence.
_CONFIDENCE_SMOOTHING = 1
# Scores within a speed band differ by at most about 10%.
_SPEED_BANDS_PER_LOG = 10


@dataclass(frozen=True)
class CodenameModel:
    """A decision list of ``clue -> predicted_codename`` rules, each with a ``confidence``."""

    rules: DataFrame
    test_accuracy: float | None = None

    @classmethod
    def fit(cls, train_df: DataFrame) -> CodenameModel:
        """Fit on rows from :func:`build_model_features` that have a ``known_codename``."""
        label_count = F.col("count")
        most_frequent_codename = F.min(
            F.struct(-label_count, "known_codename")
        ).known_codename
        rules = (
            train_df.select(
                F.explode(_candidate_features()).alias("clue"), "known_codename"
            )
            .groupBy("clue", "known_codename")
            .count()
            .groupBy("clue")
            .agg(
                most_frequent_codename.alias("predicted_codename"),
                (
                    F.max(label_count) / (F.sum(label_count) + _CONFIDENCE_SMOOTHING)
                ).alias("confidence"),
            )
        )
        return cls(materialize(rules))

    @classmethod
    def load(cls, spark: SparkSession, path: PathArgument) -> CodenameModel:
        """Load the latest model saved to ``path`` by :func:`train_codename_model`."""
        rules, metadata = load_model(spark, path)
        return cls(rules, **metadata)

    def predict(self, models: DataFrame) -> DataFrame:
        """Add ``predicted_codename`` and ``confidence``; both are null if there are no rules."""
        return (
            lookup(
                models.withColumn("clue", F.explode(_candidate_features())),
                self.rules,
                "clue",
            )
            .groupBy(models.columns)
            .agg(F.max(F.struct("confidence", "predicted_codename")).alias("best"))
            .select(*models.columns, "best.predicted_codename", "best.confidence")
        )

    def accuracy(self, models: DataFrame) -> float | None:
        """Return the fraction of processors whose prediction matches their known codename."""
        is_correct = F.col("predicted_codename").eqNullSafe(F.col("known_codename"))
        return self.predict(models).agg(F.avg(is_correct.cast("double"))).first()[0]


def build_model_features(
    model_names: DataFrame, details: DataFrame, results: DataFrame
) -> DataFrame:
    """Return each named processor's name, log speed, ``known_codename`` and ``data_split``."""
    speeds = results.groupBy(MODEL_KEY).agg(F.log(F.avg(SINGLE)).alias("log_speed"))
    labels = get_model_codenames(details).withColumnRenamed(
        "cpu_codename", "known_codename"
    )
    return (
        MODELS.name_per_id(model_names.dropna())
        .join(labels, MODEL_KEY, "left")
        .join(speeds, MODEL_KEY, "left")
        .withColumn(
            "data_split",
            data_split(F.col("known_codename").isNotNull(), F.col(MODEL_KEY)),
        )
    )


@scratch_scope()
def train_codename_model(models: DataFrame, path: PathArgument) -> CodenameModel:
    """Fit on the train split of :func:`build_model_features`; save the model and test accuracy."""
    model = CodenameModel.fit(filter_by_split(models, TRAIN))
    accuracy = model.accuracy(filter_by_split(models, TEST))
    log.info("codename model: accuracy on the test processors is %s", accuracy)
    save_model(path, model.rules, test_accuracy=accuracy)
    return CodenameModel.load(models.sparkSession, path)


def _candidate_features() -> Column:
    """Build a processor's array of categorical features, omitting any with a null component."""
    name = F.regexp_replace(F.lower("cpu_model"), r"\((?:r|tm)\)", " ")
    vendor = first_match(name, r"(\p{L}+)")
    series = first_match(name, r"\A\P{L}*+\p{L}++\P{L}++(\p{L}+)")
    model_number = first_match(name, r"(\d{3,})")
    # Vendors encode the generation in the digits before the last three, e.g. 7600, 13700.
    generation = F.left(model_number, F.greatest(F.length(model_number) - 3, F.lit(1)))
    speed_band = F.floor(F.col("log_speed") * _SPEED_BANDS_PER_LOG).cast("string")
    feature_parts = {
        "any": [],
        "maker": [vendor],
        "speed": [vendor, speed_band],
        "series": [vendor, series],
        "generation": [vendor, generation],
        "series generation": [vendor, series, generation],
        "number": [vendor, series, model_number],
    }
    features = [
        F.concat(F.lit(feature_name), *(F.concat(F.lit("|"), part) for part in parts))
        for feature_name, parts in feature_parts.items()
    ]
    return F.array_compact(F.array(features))
