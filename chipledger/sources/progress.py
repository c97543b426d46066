"""Checkpoints for resuming interrupted jobs."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.sources.editions import archive
from chipledger.sources.storage import Folder, PathArgument
from chipledger.sources.tables import Table

log = logging.getLogger(__name__)

_CHECKPOINT_FILE_PATTERN = re.compile(r"\d+\.json")
_SNAPSHOT_FOLDER = "frozen"


def content_digest(df: DataFrame) -> str:
    """Return a short fingerprint of a DataFrame's contents, independent of row order."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def pages_digest(pages_df: DataFrame) -> str:
    """Return the :func:`content_digest` of pages, using keys and fetch times as a proxy for HTML."""
    return content_digest(pages_df.drop("html"))


class JobCheckpoint:
    """A job's state and input snapshots, persisted on shared storage.

    Each update writes a new numbered JSON file, and the highest number is current. A missing or
    corrupt checkpoint restarts the job from the beginning; unreachable storage raises an error.
    """

    def __init__(self, spark: SparkSession, path: PathArgument) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def load(self) -> dict[str, Any]:
        """Return the saved state, or an empty dict if it is missing or corrupt."""
        version = self._last_number()
        if version == 0:
            return {}
        try:
            state = json.loads(self._folder.read_text(self._note_name(version)))
        except ValueError:
            state = None
        if isinstance(state, dict):
            return state
        log.warning("ignoring unreadable progress in %s", self._folder.path)
        return {}

    def save(self, **values: Any) -> None:
        """Merge ``values`` into the saved state."""
        self._add_note({**self.load(), **values})

    def clear(self, **values: Any) -> None:
        """Reset the saved state to ``values``, invalidating all input snapshots."""
        self._add_note(values)

    def offset(self) -> int:
        """Return the saved offset into the job's work list, or 0 if it is missing or invalid."""
        offset = self.load().get("offset")
        return offset if type(offset) is int and offset > 0 else 0

    def begin(self, input_id: str) -> bool:
        """Record the job's input and return whether it differs from an interrupted run's input.

        If it does, the saved offset no longer applies and is reset. Input snapshots are retained.
        """
        input_changed = self.load().get("input", input_id) != input_id
        self.save(input=input_id, offset=0 if input_changed else self.offset())
        return input_changed

    def freeze(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Snapshot an input on the first call, and return that snapshot until :meth:`clear`.

        Use this for inputs derived from tables that the job itself modifies. Recomputing them
        after a restart would read partially loaded tables.
        """
        snapshot_df = self.frozen(name)
        return self.store(name, compute()) if snapshot_df is None else snapshot_df

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace the named snapshot with ``df``, and return the stored data."""
        snapshot_df = Table(self._spark, self._folder.child(name)).replace(df).read()
        self.save(**{name: _SNAPSHOT_FOLDER})
        return snapshot_df

    def frozen(self, name: str) -> DataFrame | None:
        """Return the snapshot that :meth:`freeze` stored under ``name``, if any."""
        if self.load().get(name) != _SNAPSHOT_FOLDER:
            return None
        return Table(self._spark, self._folder.child(name)).read()

    def _add_note(self, state: dict[str, Any]) -> None:
        last_version = self._last_number()
        self._folder.create(self._note_name(last_version + 1), json.dumps(state))
        if last_version:
            archive(self._folder, self._note_name(last_version))

    def _last_number(self) -> int:
        checkpoint_files = filter(
            _CHECKPOINT_FILE_PATTERN.fullmatch, self._folder.names()
        )
        return max(
            (int(name.removesuffix(".json")) for name in checkpoint_files), default=0
        )

    @staticmethod
    def _note_name(version: int) -> str:
        return f"{version:06d}.json"
