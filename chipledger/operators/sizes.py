"""DataFrame size estimates and the broadcast and partitioning decisions based on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.session import get_shuffle_partitions

# Scraped text compresses about 20x; below this size per core, some cores get no input split.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 8 << 20
_FILE_BYTES_PER_CACHED_PARTITION = 32 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file size for a scan, an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_cache_partitions(df: DataFrame) -> int:
    """Return a size-based partition count, since Spark does not adapt it for a cached DataFrame."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, estimate_size_bytes(df) // _FILE_BYTES_PER_CACHED_PARTITION)


def repartition_for_explode(df: DataFrame) -> DataFrame:
    """Repartition rows evenly before an explode.

    AQE coalesces shuffle partitions by size in bytes, not by downstream cost. An explicit count
    prevents that, and a dedicated hash key keeps Spark from removing the exchange as redundant.
    """
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), F.xxhash64(*df.columns)
    )


def spread_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table across all cores before expensive parsing.

    A large table already has enough input splits.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(df) < num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE:
        return df.repartition(num_cores, key)
    return df
