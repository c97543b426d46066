"""Intermediate table storage and join helpers for a single operator run."""

from __future__ import annotations

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.session import preferring
from chipledger.sources.scratch import get_scratch_root
from chipledger.sources.storage import Folder, OwnedFolder

# With a few numeric values per entry, a broadcast of this size stays well under 100 MB.
BROADCAST_ENTRIES = 1_000_000

_WRITE_CONF = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once the result is on shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace:
    """Parquet tables under ``spark.checkpoint.dir``, which outlive any executor.

    Leaving the ``with`` block removes the tables made by :meth:`save`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = Folder(spark, get_scratch_root(spark))
        self._saved: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*self._saved)

    def save(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows`` for use in the ``with`` block. Partition columns must come last."""
        folder = self._root.new_subfolder("corpus")
        try:
            with preferring(self._spark, _WRITE_CONF):
                rows.write.mode("append").parquet(
                    folder.path, partitionBy=partition_by or None
                )
        except Exception:
            folder.remove()
            raise
        saved = self._spark.read.schema(rows.schema).parquet(folder.path)
        self._saved[saved] = folder
        return saved

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`save`, but skip cleanup because the operator's result reads the table."""
        saved = rows if rows in self._saved else self.save(rows)
        del self._saved[saved]
        return saved

    def discard(self, *tables: DataFrame) -> None:
        """Delete saved tables that are no longer needed."""
        for table in tables:
            self._saved.pop(table).remove()


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(key).agg(...)`` for joining back to rows that may be skewed on ``key``.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. Deriving
    the key from an aggregate hides the summary's existing partitioning, which forces that shuffle.
    """
    summary = rows.groupBy(F.col(key).alias("_key")).agg(
        F.max(key).alias(key), *aggregates
    )
    return summary.drop("_key")


def broadcast_if_small(df: DataFrame, array_col: str | None = None) -> DataFrame:
    """Add a broadcast hint to a saved table of ids and positions if its measured size is small.

    This avoids shuffling the texts. The size is the row count plus the number of elements in
    ``array_col``. Above :data:`BROADCAST_ENTRIES`, the join shuffles as usual.
    """
    n_entries = F.count("*") + (
        F.zeroifnull(F.sum(F.size(array_col))) if array_col else 0
    )
    return F.broadcast(df) if df.agg(n_entries).first()[0] <= BROADCAST_ENTRIES else df
