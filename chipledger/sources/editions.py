"""Folder versioning and replacement using staged writes.

Overwriting a folder deletes the old rows before the new ones exist, and fails outright when the
new rows are computed from the old. New data is therefore written to a staging path and renamed.
Superseded versions are archived under ``_earlier``, which the library never lists or cleans up;
that is left to a retention policy. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chipledger.sources.storage import Folder, PathArgument

CURRENT = "current"

_VERSION_PATTERN = re.compile(r"(.+)\.(\d+)")
# Number of superseded versions left in place for DataFrames that still reference them.
_RETAINED_VERSIONS = 2


class VersionedFolder:
    """A folder of ``<name>.<version>`` subfolders. The highest version of each name is current."""

    def __init__(self, spark: SparkSession, path: PathArgument) -> None:
        self.folder = Folder(spark, path)
        self._numbers: dict[str, list[int]] = {}
        for entry in self.folder.names():
            if match := _VERSION_PATTERN.fullmatch(entry):
                self._numbers.setdefault(match[1], []).append(int(match[2]))
            elif not entry.startswith((".", "_")):
                # Treating unrecognized files as an empty table would reissue existing IDs.
                raise OSError(
                    f"{self.folder.path} holds {entry!r}, which is not an edition"
                )

    def names(self) -> list[str]:
        """Return the names that have at least one version."""
        return list(self._numbers)

    def number(self, name: str) -> int:
        """Return the current version number of ``name``, which is 0 until it is first replaced."""
        return max(self._numbers.get(name, [0]))

    def path(self, name: str) -> str:
        """Return the path of the current version of ``name``. It may not exist yet."""
        return self.folder.child(f"{name}.{self.number(name)}")

    def replace(self, staging_paths: Mapping[str, str]) -> None:
        """Commit each staged folder as the next version of its name, one at a time."""
        for name, staging_path in staging_paths.items():
            next_version = self.number(name) + 1
            old_versions = sorted(self._numbers.get(name, []))
            self.folder.move_in(staging_path, f"{name}.{next_version}")
            for expired_version in old_versions[:-_RETAINED_VERSIONS]:
                archive(self.folder, f"{name}.{expired_version}")
            self._numbers[name] = [*old_versions[-_RETAINED_VERSIONS:], next_version]


def archive(folder: Folder, name: str) -> None:
    """Move a superseded entry to ``_earlier``."""
    folder.move_in(folder.child(name), f"_earlier/{name}-{uuid.uuid4().hex}")


@contextmanager
def drafting(folder: Folder) -> Iterator[str]:
    """Yield a new staging path, and delete anything left there on exit."""
    staging_folder = folder.new_subfolder("_draft")
    try:
        yield f"{staging_folder.path}/new"
    finally:
        staging_folder.remove()


@contextmanager
def publishing(spark: SparkSession, path: PathArgument) -> Iterator[str]:
    """Yield a staging path, and move it to :func:`get_published_path` if the block succeeds.

    This gives external readers a stable path. A failed write leaves the existing data intact.
    The swap is not atomic: the path is briefly missing between the two renames.
    """
    folder = Folder(spark, path)
    with drafting(folder) as staging_path:
        yield staging_path
        if folder.has(CURRENT):
            archive(folder, CURRENT)
        folder.move_in(staging_path, CURRENT)


def get_published_path(path: PathArgument) -> str:
    """Return the stable path that contains only the latest output published at ``path``."""
    return f"{str(path).rstrip('/')}/{CURRENT}"
