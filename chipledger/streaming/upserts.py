"""Merge-on-read and copy-on-write upserts. Both are idempotent and use null-safe key matching."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chipledger.operators.joins import keep_last, lookup
from chipledger.sources.tables import Table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, for streams with widely scattered updates.

    Upsert cost depends only on the incoming rows: they are appended, and reads select the latest row
    per key by ``order``. Once the table reaches ``max_writes`` writes, compaction drops outdated rows.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str]
    max_writes: int = 16

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return keep_last(self.table.read(), self.keys, self.order)

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows by key. An existing row stays current if it is newer according to ``order``."""
        self.table.append(updates_df)
        if len(self.table.paths()) >= self.max_writes:
            self.table.replace(self.read())


def upsert(table: Table, part: str, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``updates_df``, which must be materialized, into one table partition by ``keys``.

    Use this copy-on-write approach for tables that other jobs read without deduplicating. The
    partition is rewritten only if an incoming key already exists in it.
    """
    existing_df = table.read([part])

    def join_updated_keys(how: str) -> DataFrame:
        return lookup(
            existing_df, updates_df.select(*keys), keys, how, match_nulls=True
        )

    if join_updated_keys("left_semi").isEmpty():
        table.write_part(updates_df, part, replace=False)
    else:
        merged_df = join_updated_keys("left_anti").unionByName(
            updates_df.select(existing_df.columns)
        )
        table.write_part(merged_df, part, replace=True)
