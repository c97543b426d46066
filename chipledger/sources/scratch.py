"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A frame that is costly to compute or is read more than once is written there as Parquet. That
survives the loss of any executor, cuts the lineage, lets readers prune columns, and tells the
optimizer the frame's real size.
"""

from __future__ import annotations

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chipledger.session import is_local_mode
from chipledger.sources.storage import Folder, OwnedFolder

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's shared scratch folder. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local_mode(spark):
        return _get_local_scratch_root()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


@functools.cache
def _get_local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="chipledger-")).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder and return its path. The library never deletes it."""
    return Folder(spark, get_scratch_root(spark)).new_subfolder(label).path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage once, and return a DataFrame that reads it back."""
    spark = df.sparkSession
    folder = Folder(spark, get_scratch_root(spark)).new_subfolder("stage")
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    df.write.mode("append").parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote in the block or decorated job.

    DataFrames that depend on those tables must not be used outside the scope.
    """
    created_folders: list[OwnedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()
