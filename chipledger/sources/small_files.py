"""Executor-side utilities for writing, listing and reading large numbers of small files.

Spark's built-in sources list and commit every file on the driver, which takes milliseconds per file.
Using Arrow filesystems (local, HDFS, S3, GCS or Azure) in tasks distributes that work and is far faster.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chipledger.session import set_default_arrow_batch_size

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def open_storage(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop folder URI to an Arrow filesystem and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def arrow_reaches(uri: str) -> bool:
    """Return whether Arrow can access the folder. Some storage is accessible only through Spark."""
    try:
        filesystem, base_path = open_storage(uri)
        return filesystem.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def write_file(
    filesystem: fs.FileSystem, folder: str, name: str, chunks: Iterable[bytes]
) -> None:
    """Write to a temporary file, then rename it so readers never see a partial file."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 16) as file:
        for chunk in chunks:
            file.write(chunk)
    filesystem.move(temp_path, f"{folder}/{name}")


def entries(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries, skipping those that Spark treats as hidden."""
    for entry in filesystem.get_file_info(fs.FileSelector(folder)):
        name = entry.base_name
        if not name.startswith(".") and (not name.startswith("_") or "=" in name):
            yield entry


def map_files(
    df: DataFrame,
    uri: str,
    func: Callable[[fs.FileSystem, str, Batches], Iterable[list]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func(filesystem, folder, batches)`` to each partition.

    ``func`` must yield lists of columns matching ``schema``.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(*open_storage(uri), batches):
            yield pa.record_batch(columns, schema=arrow_schema)

    set_default_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def repartition_names(names_df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition names across all cores, since their size does not reflect the data they refer to."""
    return names_df.repartition(
        2 * names_df.sparkSession.sparkContext.defaultParallelism, key
    )
