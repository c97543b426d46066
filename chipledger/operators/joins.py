"""Skew-tolerant joins and deduplication for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from chipledger.operators.sizes import can_broadcast
from chipledger.session import get_shuffle_partitions
from chipledger.sources.scratch import materialize

# A hot key is split into salt buckets of about one eighth of an average partition.
_SALT_BUCKETS_PER_PARTITION = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    skewed_like: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup ``table`` that has few rows per join key.

    The table is broadcast if its estimated size or, failing that, its materialized size allows.
    Otherwise a salted shuffle join splits each hot key of ``rows`` into buckets and replicates the
    matching table rows for every bucket. Detecting hot keys takes an extra scan of the key columns.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        match_nulls: Use null-safe equality on the join keys.
        skewed_like: A DataFrame with a similar key distribution, used to detect hot keys when
            ``rows`` is expensive to compute. It affects only partition balance, never the result.
        broadcast: Disable this for a table of exploded rows. Neither Spark's estimate nor the
            compressed file size reflects the in-memory size of such a table.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if broadcast and not can_broadcast(table):
        table = materialize(table)
    if broadcast and can_broadcast(table):
        return _join(rows, F.broadcast(table), keys, how, match_nulls)

    hot_keys = _find_hot_keys(rows if skewed_like is None else skewed_like, keys)
    num_buckets = F.coalesce("_pieces", F.lit(1))
    # The salt must be deterministic so that task retries reproduce it. Numeric columns vary
    # within a key, and the source partition id spreads even identical rows.
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *numeric_cols), num_buckets)
    salted_rows = _join(rows, hot_keys, keys, "left", True).withColumn("_salt", salt)
    salted_table = _join(table, hot_keys, keys, "left", True).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    if not broadcast:
        salted_table = salted_table.hint("merge")
    join_inputs = salted_rows.drop("_pieces"), salted_table.drop("_pieces")
    return _join(*join_inputs, [*keys, "_salt"], how, match_nulls).drop("_salt")


def distinct_except(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` absent from ``existing``, compared null-safely on their columns.

    ``DataFrame.subtract`` shuffles every duplicate before deduplicating. This uses a single
    aggregation, so partial aggregation removes duplicates before the shuffle.
    """
    flagged = rows.withColumn("_known", F.lit(False)).unionByName(
        existing.select(*rows.columns, F.lit(True).alias("_known"))
    )
    deduplicated = flagged.groupBy(rows.columns).agg(
        F.bool_or("_known").alias("_known")
    )
    return deduplicated.where(~F.col("_known")).drop("_known")


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts last by the ``order_by`` columns."""
    value_cols = [name for name in rows.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return (
        rows.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(rows.columns)
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count in ``_pieces``.

    The bucket counts sum to at most ``max_buckets``, so the broadcast size is bounded by the
    number of shuffle partitions regardless of the data.
    """
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        rows.sparkSession
    )
    key_counts = rows.groupBy(keys).agg(F.count("*").alias("_size"))
    fraction = F.col("_size") / key_counts.select(F.sum("_size")).scalar()
    buckets = key_counts.select(
        *keys, F.floor(fraction * max_buckets).cast("int").alias("_pieces")
    )
    return F.broadcast(materialize(buckets.where(F.col("_pieces") > 1)))


def _join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, match_nulls: bool
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    operator = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())
