"""Materialized views of incoming benchmark runs, updated after each micro-batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chipledger.operators.batches import find_duplicate_candidates
from chipledger.operators.joins import distinct_except
from chipledger.operators.statistics import MULTI, SINGLE
from chipledger.operators.summaries import (
    SUMMARY_SCHEMA,
    merge_into_summary,
    finalize_summary,
)
from chipledger.schemas import LONG, RESULTS_SCHEMA, RUNS_SCHEMA, TEXT, struct
from chipledger.sources.tables import MonthPartitionedTable
from chipledger.sources.warehouse import Warehouse
from chipledger.streaming.inbox import Inbox, start
from chipledger.streaming.upserts import KeyedTable

_BATCH_SCHEMA = struct(batch=LONG)


@dataclass(frozen=True)
class LiveView:
    """A warehouse table that holds the result of a streaming aggregation."""

    name: str
    keys: tuple[str, ...]

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the aggregates as of the last batch written."""
        return self._table(warehouse).read().drop("batch")

    def maintain(
        self, agg_df: DataFrame, inbox: Inbox, warehouse: Warehouse
    ) -> StreamingQuery:
        """Start the streaming aggregation ``agg_df`` and upsert the groups updated by each batch."""
        warehouse.table(
            self.name, StructType([*agg_df.schema, *_BATCH_SCHEMA])
        ).create()
        keyed_table = self._table(warehouse)

        def write_batch(updates_df: DataFrame, batch_id: int) -> None:
            keyed_table.upsert(
                updates_df.withColumn("batch", F.lit(batch_id).cast(LONG))
            )

        return start(
            self.name, agg_df, inbox, warehouse, write_batch, output_mode="update"
        )

    def _table(self, warehouse: Warehouse) -> KeyedTable:
        return KeyedTable(warehouse.table(self.name), self.keys, ["batch"])


DISTINCT_RUNS_TABLE = "distinct_runs"
SCORE_STATS_TABLE = "live_score_stats"
UPLOAD_WINDOWS = LiveView("upload_windows", ("window_start", "platform"))


def stream_distinct_results(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Append scraped runs to ``distinct_runs``, dropping duplicates no matter how late they arrive.

    Each batch is deduplicated against the target table, so replays are idempotent.
    """
    table = MonthPartitionedTable(
        warehouse.spark, warehouse.path(DISTINCT_RUNS_TABLE), RUNS_SCHEMA
    )

    def write_batch(runs_df: DataFrame, _batch_id: int) -> None:
        table.append(
            _filter_new_runs(runs_df, table, table.months_of(runs_df)), distinct=True
        )

    return start(
        DISTINCT_RUNS_TABLE,
        inbox.read(warehouse.spark, RUNS_SCHEMA),
        inbox,
        warehouse,
        write_batch,
    )


def stream_score_stats(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Maintain :func:`live_score_stats`: per-model statistics and high-water marks over distinct runs.

    Each run stores the ID of the batch it first appeared in, and each summary row stores the last
    batch merged into it. A batch replayed after either write is therefore counted exactly once.
    """
    schema = StructType([*RUNS_SCHEMA, *_BATCH_SCHEMA])
    counted_runs_table = MonthPartitionedTable(
        warehouse.spark, warehouse.path("counted_runs"), schema
    )
    summary_table = _get_score_stats_table(warehouse)

    def write_batch(runs_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast(LONG)
        months = counted_runs_table.months_of(runs_df)
        new_runs_df = _filter_new_runs(runs_df, counted_runs_table, months)
        counted_runs_table.append(
            new_runs_df.withColumn("batch", batch_id_col), distinct=True
        )
        if summary_table.table.read().where(F.col("batch") == batch_id_col).isEmpty():
            batch_runs_df = counted_runs_table.read_months(months).where(
                F.col("batch") == batch_id_col
            )
            merged_df = merge_into_summary(
                summary_table.read(), batch_runs_df, key="cpu_model"
            )
            updates_df = merged_df.where(F.col("change_kind") != "unchanged")
            summary_table.upsert(updates_df.withColumn("batch", batch_id_col))

    return start(
        SCORE_STATS_TABLE,
        inbox.read(warehouse.spark, RUNS_SCHEMA),
        inbox,
        warehouse,
        write_batch,
    )


def live_score_stats(warehouse: Warehouse) -> DataFrame:
    """Return the statistics from :func:`stream_score_stats` as of the last batch written."""
    return finalize_summary(
        _get_score_stats_table(warehouse).read(), key="cpu_model"
    ).drop("change_kind")


def stream_upload_windows(
    warehouse: Warehouse, inbox: Inbox, days: int = 7
) -> StreamingQuery:
    """Maintain :data:`UPLOAD_WINDOWS`: upload counts and scores per platform over sliding windows.

    A window starts every midnight. There is no watermark, so late results update existing windows.
    """
    windowed_df = (
        inbox.read(warehouse.spark, RESULTS_SCHEMA)
        .groupBy(F.window("uploaded", f"{days} days", "1 day"), "platform")
        .agg(
            F.count("*").alias("data_count"),
            F.avg(SINGLE).alias(f"mean_{SINGLE}"),
            F.max(MULTI).alias(f"max_{MULTI}"),
        )
        .select(F.col("window.start").cast("date").alias("window_start"), "*")
        .drop("window")
    )
    return UPLOAD_WINDOWS.maintain(windowed_df, inbox, warehouse)


def _filter_new_runs(
    runs_df: DataFrame, table: MonthPartitionedTable, months: list[str]
) -> DataFrame:
    return distinct_except(
        runs_df, find_duplicate_candidates(table.read_months(months), runs_df)
    )


def _get_score_stats_table(warehouse: Warehouse) -> KeyedTable:
    schema = StructType([*struct(cpu_model=TEXT), *SUMMARY_SCHEMA[1:], *_BATCH_SCHEMA])
    return KeyedTable(
        warehouse.table(SCORE_STATS_TABLE, schema), ["cpu_model"], ["batch"]
    )
