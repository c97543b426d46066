"""Assign rows to train, test and fill (imputation) splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST, FILL = "train", "test", "fill"

_SPLIT_BUCKETS = 5


def data_split(has_label: Column, row_id: Column) -> Column:
    """Return ``fill`` if there is no label, ``test`` if the id is divisible by 5, else ``train``.

    Splitting by id is deterministic across runs and keeps all versions of a row in the same split.
    """
    train_or_test = F.when(row_id % _SPLIT_BUCKETS == 0, TEST).otherwise(TRAIN)
    return F.when(has_label, train_or_test).otherwise(FILL)


def filter_by_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows whose ``data_split`` equals ``split``."""
    return df.where(F.col("data_split") == split)
