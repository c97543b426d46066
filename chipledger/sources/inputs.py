"""Readers for the input tables of jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chipledger.sources.storage import PathArgument
from chipledger.sources.warehouse import Warehouse


def read_input(spark: SparkSession, data_dir: PathArgument, name: str) -> DataFrame:
    """Read a table with its schema from :data:`chipledger.schemas.TABLE_SCHEMAS`.

    ``data_dir`` is either a warehouse or a directory with a ``<name>.parquet`` file or folder.

    Raises:
        FileNotFoundError: If the table is missing. A missing input is never treated as empty.
    """
    table = Warehouse(spark, data_dir).table(name)
    if not table.exists():
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    return table.read()


def read_inputs(
    spark: SparkSession, data_dir: PathArgument, *names: str
) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [read_input(spark, data_dir, name) for name in names]
