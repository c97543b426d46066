"""Apply NumPy functions to DataFrame partitions in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chipledger.llm.arrays import RaggedArray, flag_key_changes, iter_chunk_bounds
from chipledger.session import set_default_arrow_batch_size

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Any]

# Sized so the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19


def map_arrow(
    rows: DataFrame, task: Callable[[Batches], Batches], schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` with a small batch size, unless the session already configures one.

    Tasks process much smaller chunks, so larger batches would only waste off-heap memory.
    """
    set_default_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(task, schema)


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a task that yields array-like columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run_task(batches: Batches) -> Batches:
        for columns in task(batches):
            if len(columns[0]):
                arrays = [
                    pa.array(c, field.type) for c, field in zip(columns, arrow_schema)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return map_arrow(rows, run_task, spark_schema)


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch, RaggedArray], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Call ``kernel(chunk, texts)`` with each chunk of whole rows and its ``text`` bytes."""

    def apply_kernel(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, "text", chunk_bytes):
            yield kernel(chunk, RaggedArray.of_bytes(chunk["text"]))

    return map_batches(rows, apply_kernel, schema)


def split_batches(
    batches: Batches, column: str, max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks of at most ``max_bytes`` in ``column``, or one oversized row."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            RaggedArray.of_bytes(batch[column]).offsets, max_bytes
        ):
            yield batch.slice(start, end - start)


def split_batches_by_group(
    batches: Batches, keys: Sequence[str], column: str, max_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split rows sorted by ``keys`` like :func:`split_batches`, but only at group boundaries.

    The caller must ensure that group sizes are bounded.
    """
    pending: list[pa.RecordBatch] = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*pending, input_batch])
        starts = np.flatnonzero(flag_key_changes(*columns_to_numpy(batch, *keys)))
        for first, last in iter_chunk_bounds(
            RaggedArray.of_bytes(batch[column]).offsets[starts], max_bytes
        ):
            yield batch.slice(starts[first], starts[last] - starts[first])
        pending = [batch.take(np.arange(starts[-1], len(batch)))]
    yield from pending


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert numeric or boolean columns without nulls to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
