"""Migrate tables from a legacy system into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.functions.records import parse_record, record_labels
from chipledger.functions.text import strip
from chipledger.schemas import NESTED_COLUMNS
from chipledger.sources.legacy import FileSource, JdbcSource, RowFilter, Source
from chipledger.sources.tables import Table
from chipledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Migration:
    """The source, target and optional row filter for one table migration."""

    source: Source
    target: Table
    row_filter: RowFilter = None

    @classmethod
    def from_settings(
        cls, warehouse: Warehouse, settings: Mapping[str, Any]
    ) -> Migration:
        """Build a migration from the keys ``target``, ``row_filter``, and ``jdbc`` or ``files``."""
        is_jdbc = "jdbc" in settings
        source = (
            JdbcSource(**settings["jdbc"])
            if is_jdbc
            else FileSource(**settings["files"])
        )
        return cls(
            source, warehouse.table(settings["target"]), settings.get("row_filter")
        )


@dataclass(frozen=True)
class MigrationResult:
    """The outcome of a migration, with status ``copied``, ``empty`` or ``failed``."""

    migration: Migration
    status: str
    rows_copied: int = 0
    error: str | None = None


def migrate_tables(migrations: Iterable[Migration]) -> list[MigrationResult]:
    """Overwrite each target with its source's rows, in order.

    If a source is empty or fails, even mid-copy, its target is unchanged and the remaining
    migrations still run. Detail records stored as JSON strings are parsed into structs. A value
    that is not a JSON object fails its migration; unknown labels are dropped as in a regular load.
    """
    return [_migrate_table(migration) for migration in migrations]


def _migrate_table(migration: Migration) -> MigrationResult:
    try:
        source_df = migration.source.read(migration.target.spark, migration.row_filter)
        if source_df.isEmpty():
            log.warning("nothing to migrate from %s", migration.source)
            return MigrationResult(migration, "empty")
        parsed = _parse_nested_columns(source_df, migration.target)
        return MigrationResult(
            migration, "copied", migration.target.write(parsed, "replace").row_count
        )
    except (PySparkException, Py4JJavaError, ValueError) as error:
        log.error("could not migrate %s: %s", migration.source, error)
        return MigrationResult(migration, "failed", error=str(error))


def _parse_nested_columns(df: DataFrame, target: Table) -> DataFrame:
    string_columns = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    target_types = {field.name: field.dataType for field in target.schema or []}
    parsed_columns = {}
    for record in NESTED_COLUMNS:
        if (
            record.column in string_columns
            and target_types.get(record.column) == record.stored_type
        ):
            raw_json = F.nullif(strip(F.col(record.column)), F.lit("null"))
            parse_error = F.when(
                raw_json.isNotNull(),
                F.raise_error(f"{record.column} is no JSON object"),
            )
            value = parse_record(raw_json, record_labels(raw_json), record)
            parsed_columns[record.column] = F.coalesce(value, parse_error)
    return df.withColumns(parsed_columns)
