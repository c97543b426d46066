"""Parquet tables that support appends and overwrites without exposing partial writes.

A table is plain Parquet in named partitions (*parts*), such as months. Each write has its own folder::

    <table>/rows.2/part=2025-03.1/write=<id>/*.parquet

The numeric suffixes are the table and partition :mod:`versions <chipledger.sources.editions>`.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chipledger.functions.dates import month_label
from chipledger.sources.editions import VersionedFolder, drafting
from chipledger.sources.storage import Folder, PathArgument

# Default partition for writes that do not specify one.
MAIN_PART = "main"

_ROWS = "rows"
_PART_PREFIX = "part="
# Empty marker file for a month partition that may contain duplicates.
_UNCHECKED = "_unchecked"


class TableNotEmptyError(RuntimeError):
    """Raised when writing to a non-empty table in ``fail`` mode."""


def read_parquet(
    spark: SparkSession, schema: StructType | None, *paths: str, nested: bool = False
) -> DataFrame:
    """Read Parquet, failing on corrupt or missing files regardless of the session configuration.

    Args:
        nested: Read subfolders recursively, without inferring partition columns.
    """
    reader = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False, recursiveFileLookup=nested
    )
    return (reader if schema is None else reader.schema(schema)).parquet(*paths)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


@dataclass(frozen=True)
class WriteResult:
    """The output of a single table write."""

    spark: SparkSession = field(repr=False)
    schema: StructType = field(repr=False)
    paths: Sequence[str]

    @cached_property
    def row_count(self) -> int:
        """The number of rows written, read from the Parquet footers."""
        return self.read().count() if self.paths else 0

    def read(self) -> DataFrame:
        """Read only this write's rows back from the table's files."""
        if not self.paths:
            return create_empty_df(self.spark, self.schema)
        return read_parquet(self.spark, self.schema, *self.paths, nested=True)


class Table:
    """A versioned Parquet table stored in a folder.

    Args:
        schema: The declared schema. If omitted, the table uses the schema of the written data.
        seed: Parquet files containing the table's initial rows. They are read in place until the
            table is first overwritten, are never modified, and do not belong to any partition.
        sort_by: Columns to sort each file by, enabling data skipping when filtering on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathArgument,
        schema: StructType | None = None,
        *,
        seed: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.schema = None if schema is None else schema.toNullable()
        self._seed = seed
        self._sort_by = sort_by

    def paths(self) -> list[str]:
        """Return the seed paths and all current write folders, for external readers."""
        seed, parts = self._open()
        folders = [Folder(self.spark, parts.path(name)) for name in parts.names()]
        return [
            *seed,
            *(f.child(name) for f in folders for name in f.names() if "=" in name),
        ]

    def exists(self) -> bool:
        """Return whether the table has been seeded or written, even if it is empty."""
        return bool(self._seed or VersionedFolder(self.spark, self.path).names())

    def create(self) -> None:
        """Create an empty table with the declared schema, unless it already has files."""
        if not self.paths():
            self._append(self.read(), MAIN_PART)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to the partitions in ``parts``.

        The snapshot is unaffected by later writes and stays readable through two overwrites. A
        table with a declared schema that does not exist yet reads as empty.
        """
        seed, stored = self._open()
        names = [
            n
            for n in stored.names()
            if parts is None or n.removeprefix(_PART_PREFIX) in parts
        ]
        # Infer partition columns only for seed data; the table's own subfolders are never columns.
        sources = {
            False: seed if parts is None else [],
            True: list(map(stored.path, names)),
        }
        dfs = [
            read_parquet(self.spark, self.schema, *paths, nested=nested)
            for nested, paths in sources.items()
            if paths
        ]
        if dfs:
            return reduce(DataFrame.unionByName, dfs)
        if self.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return create_empty_df(self.spark, self.schema)

    def append(self, rows: DataFrame) -> WriteResult:
        """Append ``rows`` to the table."""
        return self._append(rows, MAIN_PART)

    def append_if_any(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` if non-empty and return them as written. They should be cheap to compute.

        Skipping empty writes keeps frequent runs from accumulating empty files.
        """
        if rows.isEmpty():
            return create_empty_df(self.spark, self.schema or rows.schema)
        return self.append(rows).read()

    def replace(self, rows: DataFrame) -> WriteResult:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        return self._replace(rows, MAIN_PART)

    def write_part(self, rows: DataFrame, part: str, *, replace: bool) -> WriteResult:
        """Append to or overwrite one partition, leaving the others unchanged."""
        return (
            self._replace_parts(rows, part, [part])
            if replace
            else self._append(rows, part)
        )

    def write(self, rows: DataFrame, mode: str = "fail") -> WriteResult:
        """Write in ``append``, ``replace`` or ``fail`` mode, creating the table if it is missing.

        ``fail`` writes only to an empty table. An unknown mode is treated as ``fail``, so a typo
        can never modify existing rows.

        Raises:
            ValueError: If ``rows`` has a column that is not in the declared schema. :meth:`append`
                and :meth:`replace` drop such columns instead.
        """
        declared_columns = {
            name.lower() for name in (self.schema or rows.schema).fieldNames()
        }
        if extra_columns := [
            name for name in rows.columns if name.lower() not in declared_columns
        ]:
            raise ValueError(f"{self.path} has no columns {extra_columns}")
        if mode == "replace" or not self.exists():
            return self.replace(rows)
        if mode != "append" and not self.read().isEmpty():
            raise TableNotEmptyError(f"{self.path} already has rows (mode {mode!r})")
        return self.append(rows)

    def compact(self) -> int:
        """Compact each partition that has multiple writes and return the number of writes merged."""
        _, parts = self._open()
        merged_count = 0
        for name in parts.names():
            entries = Folder(self.spark, parts.path(name)).names()
            if (write_count := sum("=" in entry for entry in entries)) > 1:
                part = name.removeprefix(_PART_PREFIX)
                rows = self.read([part]).hint("rebalance", *self._sort_by)
                self._replace_parts(rows, part, [part], unchecked=_UNCHECKED in entries)
                merged_count += write_count
        return merged_count

    def _open(self) -> tuple[Sequence[str], VersionedFolder]:
        """Return the seed paths (empty after a table overwrite) and the current partition root."""
        root = VersionedFolder(self.spark, self.path)
        return () if root.number(_ROWS) else self._seed, VersionedFolder(
            self.spark, root.path(_ROWS)
        )

    def _append(
        self, rows: DataFrame, part: str | Column, unchecked: bool = False
    ) -> WriteResult:
        _, parts = self._open()
        with drafting(Folder(self.spark, self.path)) as staging_path:
            names, write_dir = self._draft(rows, part, staging_path)
            for name in names:
                target = Folder(self.spark, parts.path(name))
                if unchecked and not target.has(_UNCHECKED):
                    target.create(_UNCHECKED)
                target.move_in(f"{staging_path}/{name}.0/{write_dir}", write_dir)
        return self._written(rows, names, write_dir)

    def _replace(
        self, rows: DataFrame, part: str | Column, unchecked: bool = False
    ) -> WriteResult:
        root = VersionedFolder(self.spark, self.path)
        with drafting(root.folder) as staging_path:
            names, write_dir = self._draft(rows, part, staging_path, unchecked)
            root.replace({_ROWS: staging_path})
        return self._written(rows, names, write_dir)

    def _replace_parts(
        self,
        rows: DataFrame,
        part: str | Column,
        target_parts: Collection[str],
        unchecked: bool = False,
    ) -> WriteResult:
        _, parts = self._open()
        with drafting(Folder(self.spark, self.path)) as staging_path:
            names, write_dir = self._draft(rows, part, staging_path, unchecked)
            staged = {
                f"{_PART_PREFIX}{p}": f"{staging_path}/{_PART_PREFIX}{p}.0"
                for p in target_parts
            }
            if unexpected := set(names) - staged.keys():
                raise ValueError(
                    f"rows belong to {sorted(unexpected)}, which are not being replaced"
                )
            for empty_part in staged.keys() - set(names):
                Folder(self.spark, staged[empty_part]).make()
            parts.replace(staged)
        return self._written(rows, names, write_dir)

    def _draft(
        self,
        rows: DataFrame,
        part: str | Column,
        staging_path: str,
        unchecked: bool = False,
    ) -> tuple[list[str], str]:
        """Stage rows in the table's layout; return the partitions with files and the write folder name."""
        if self.schema is not None:
            rows = rows.select(self.schema.fieldNames()).to(self.schema)
        write_id = uuid.uuid4().hex
        if isinstance(part, str):
            rows = rows.sortWithinPartitions(*self._sort_by) if self._sort_by else rows
            rows.write.parquet(
                f"{staging_path}/{_PART_PREFIX}{part}.0/write={write_id}"
            )
        else:
            (
                rows.withColumns(
                    {"part": F.concat(part, F.lit(".0")), "write": F.lit(write_id)}
                )
                # Rebalance so small partitions produce few files and large ones are split across tasks.
                .hint("rebalance", "part")
                .write.partitionBy("part", "write")
                .parquet(staging_path)
            )
        staged = VersionedFolder(self.spark, staging_path)
        for name in staged.names() if unchecked else []:
            staged.folder.create(f"{name}.0/{_UNCHECKED}")
        return staged.names(), f"write={write_id}"

    def _written(
        self, rows: DataFrame, names: list[str], write_dir: str
    ) -> WriteResult:
        _, parts = self._open()
        paths = [f"{parts.path(name)}/{write_dir}" for name in names]
        return WriteResult(self.spark, self.schema or rows.schema, paths)


class MonthPartitionedTable(Table):
    """A table partitioned by the month of ``uploaded``, with undated rows in ``unknown``.

    Duplicate rows always share a month, so loads and repairs read only the affected partitions.
    By passing ``distinct``, the caller guarantees that a write introduces no duplicates; any other
    write marks its months as unchecked. Appends and :meth:`replace_months` commit one month at a
    time, so an interruption may leave some months unwritten.
    """

    def months_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct upload months in ``rows``."""
        return sorted(
            month for (month,) in rows.select(_upload_month()).distinct().collect()
        )

    def months_from(self, start_month: str) -> list[str] | None:
        """Return the stored months from ``start_month`` onward.

        Returns ``None`` while the table uses seed data, which is not partitioned by month.
        """
        seed, parts = self._open()
        months = [name.removeprefix(_PART_PREFIX) for name in parts.names()]
        # Years after 9999 are formatted with a leading plus sign.
        matching_months = [
            m
            for m in months
            if m.startswith("+") or (m[0].isdigit() and m >= start_month)
        ]
        return None if seed else matching_months

    def unchecked_months(self) -> list[str] | None:
        """Return the months that may contain duplicates.

        Returns ``None`` while the table uses seed data, since any month may contain them.
        """
        seed, parts = self._open()
        if seed:
            return None
        markers = {
            name: f"{name}.{parts.number(name)}/{_UNCHECKED}" for name in parts.names()
        }
        return [
            name.removeprefix(_PART_PREFIX)
            for name, path in markers.items()
            if parts.folder.has(path)
        ]

    def read_months(self, months: Collection[str] | None) -> DataFrame:
        """Read the given months, or all if ``None``. Seed data is unpartitioned and needs a full scan."""
        if months is None:
            return self.read()
        seed, _ = self._open()
        return (
            self.read().where(_upload_month().isin(*months))
            if seed
            else self.read(months)
        )

    def append(self, rows: DataFrame, *, distinct: bool = False) -> WriteResult:
        """Append ``rows`` to their month partitions. Empty input writes nothing."""
        return self._append(rows, _upload_month(), unchecked=not distinct)

    def replace(self, rows: DataFrame, *, distinct: bool = False) -> WriteResult:
        """Atomically overwrite the whole table with ``rows``."""
        return self._replace(rows, _upload_month(), unchecked=not distinct)

    def replace_months(
        self, rows: DataFrame, months: Collection[str] | None, *, distinct: bool = False
    ) -> WriteResult:
        """Overwrite the given months, or all if ``None``, with ``rows``.

        Seed data triggers a one-time rewrite of the whole table into month partitions.
        """
        if months is None:
            return self.replace(rows, distinct=distinct)
        seed, _ = self._open()
        if seed:
            return self.replace(
                self.read().where(~_upload_month().isin(*months)).unionByName(rows)
            )
        return self._replace_parts(
            rows, _upload_month(), months, unchecked=not distinct
        )


def _upload_month() -> Column:
    return month_label(F.col("uploaded"))
