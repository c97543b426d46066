"""Sources for migrating legacy tables into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chipledger.sources.storage import PathArgument

RowFilter = Column | str | None


class Source(Protocol):
    """Interface for reading a migration's source table."""

    def read(self, spark: SparkSession, row_filter: RowFilter = None) -> DataFrame:
        """Read the rows that match ``row_filter``, pushing the predicate down to the source."""


@dataclass(frozen=True)
class FileSource:
    """A table stored as files in any format that Spark reads."""

    path: PathArgument
    format: str = "parquet"
    schema: StructType | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, row_filter: RowFilter = None) -> DataFrame:
        """Read matching rows from all files, failing on corrupt files."""
        reader = spark.read.options(**self.options).option("ignoreCorruptFiles", False)
        return _apply_row_filter(
            reader.load(str(self.path), self.format, self.schema), row_filter
        )


@dataclass(frozen=True)
class JdbcSource:
    """A relational table, read in parallel over multiple JDBC connections.

    Attributes:
        split_by: The numeric, date or timestamp column used to partition the read.
        options: Additional JDBC options, such as the user and password.
    """

    url: str = field(repr=False)
    table: str
    split_by: str
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, row_filter: RowFilter = None) -> DataFrame:
        """Read matching rows, including those where ``split_by`` is null.

        Partition bounds are computed from the matching rows only.
        """
        return _apply_row_filter(
            self._split(spark, *self._bounds(spark, row_filter)), row_filter
        )

    def _bounds(
        self, spark: SparkSession, row_filter: RowFilter
    ) -> tuple[object, object]:
        bounds_sql = f"MIN({self.split_by}) AS lowest, MAX({self.split_by}) AS highest"
        query = f"SELECT {bounds_sql} FROM {self.table}"
        if row_filter is None:
            return self._load(spark, query=query).first()
        if isinstance(row_filter, str):
            with suppress(PySparkException, Py4JJavaError):
                return self._load(spark, query=f"{query} WHERE {row_filter}").first()
        # The database cannot evaluate this filter as is, so Spark applies it and fetches one column.
        filtered_df = self.read(spark).where(row_filter)
        return filtered_df.agg(F.min(self.split_by), F.max(self.split_by)).first()

    def _split(
        self, spark: SparkSession, lower_bound: object, upper_bound: object
    ) -> DataFrame:
        if lower_bound is None:
            return self._load(spark, dbtable=self.table)
        return self._load(
            spark,
            dbtable=self.table,
            partitionColumn=self.split_by,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.connections,
        )

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        defaults = {"url": self.url, "fetchsize": 10_000, "preferTimestampNTZ": True}
        return spark.read.load(format="jdbc", **{**defaults, **self.options, **options})


def _apply_row_filter(df: DataFrame, row_filter: RowFilter) -> DataFrame:
    return df if row_filter is None else df.where(row_filter)
