"""A Parquet streaming source and helpers for writing its micro-batches to the warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chipledger.session import is_local_mode, preferring
from chipledger.sources.editions import drafting
from chipledger.sources.scratch import scratch_scope
from chipledger.sources.storage import Folder, PathArgument
from chipledger.sources.warehouse import Warehouse

# Window state is never evicted, so use RocksDB to keep it on disk instead of on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """An input folder that receives Parquet files, individually or as complete subfolders.

    Attributes:
        max_files: Maximum number of files per micro-batch. Leave unset when files that arrive
            together must be processed together, such as the pages of one search.
        poll_interval: If set, keep running and poll for files at this interval, e.g. ``5 minutes``.
    """

    path: PathArgument
    max_files: int | None = None
    poll_interval: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read incoming files as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.max_files is not None:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(str(self.path))

    def add(self, df: DataFrame) -> None:
        """Add ``df`` to the input folder atomically, so a stream never sees a partial write."""
        inbox = Folder(df.sparkSession, self.path)
        with drafting(inbox) as staging_path:
            df.write.parquet(staging_path)
            inbox.move_in(staging_path, uuid.uuid4().hex)

    def deliver(
        self, df: DataFrame, partition_keys: Sequence[str], num_batches: int
    ) -> Iterator[int]:
        """Split ``df`` into batches and add one to the input folder each time the iterator advances.

        This replays historical data through a stream. Rows with equal ``partition_keys`` share a batch.
        """
        spark = df.sparkSession
        inbox = Folder(spark, self.path)
        replay_id = uuid.uuid4().hex
        # Streams skip folders whose name starts with an underscore.
        staging_folder = Folder(spark, inbox.child(f"_{replay_id}"))
        part = F.pmod(F.xxhash64(*partition_keys), F.lit(num_batches))
        df.withColumn("part", part).write.partitionBy("part").parquet(
            staging_folder.path
        )
        staged_names = staging_folder.names()
        for index in range(num_batches):
            if f"part={index}" in staged_names:
                inbox.move_in(
                    staging_folder.child(f"part={index}"), f"{replay_id}-{index}"
                )
            yield index


def start(
    name: str,
    stream_df: DataFrame,
    inbox: Inbox,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its batch ID.

    The checkpoint is stored in the warehouse and advances only after ``write_batch`` returns. An
    interrupted batch is therefore replayed, so ``write_batch`` must be idempotent.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.foreachBatch(write_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", _checkpoint_path(warehouse, name))
    )
    if inbox.poll_interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=inbox.poll_interval)

    spark = stream_df.sparkSession
    settings = dict(_STATE_STORE_CONFIG)
    if is_local_mode(spark):
        # Each partition opens a state store, and AQE does not coalesce stateful shuffle partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session's settings when it starts.
    with preferring(spark, settings):
        return writer.start()


def has_unfinished_batch(warehouse: Warehouse, name: str) -> bool:
    """Return whether the named stream has an uncommitted batch that will be replayed on restart."""

    def get_last_batch_id(log_name: str) -> int:
        names = Folder(
            warehouse.spark, f"{_checkpoint_path(warehouse, name)}/{log_name}"
        ).names()
        return max(map(int, filter(str.isdigit, names)), default=-1)

    return get_last_batch_id("offsets") > get_last_batch_id("commits")


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path(f"checkpoints/{name}")
