"""The warehouse: five core tables, a quarantine table, and job state persisted between runs."""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from chipledger import schemas
from chipledger.sources.progress import JobCheckpoint
from chipledger.sources.scratch import create_scratch_folder
from chipledger.sources.storage import Folder, PathArgument
from chipledger.sources.tables import MonthPartitionedTable, Table

# Manifest of the seed paths for each table in a branch.
_SEEDS_FILE = "seeds.json"
_RESULTS_TABLE = "cpu_model_results"


class Warehouse:
    """The tables under one root folder. Opening it writes nothing; missing tables read as empty.

    Each table is written to ``<root>/<name>``. Plain Parquet at ``<root>/<name>.parquet`` is used
    as its seed data, so a folder of existing tables works as a warehouse without migration.
    """

    def __init__(self, spark: SparkSession, root: PathArgument) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a new folder on shared scratch storage."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    @classmethod
    def branch(
        cls, spark: SparkSession, source: PathArgument, root: PathArgument | None = None
    ) -> Warehouse:
        """Create a shallow (zero-copy) clone of the five core tables at ``source``.

        All writes go to ``root``, which defaults to a new scratch folder. The branch reads the
        source's current files, which stay in place until their table is overwritten three times.
        """
        source_warehouse = cls(spark, Folder(spark, source).uri)
        if not source_warehouse._folder.names():
            raise FileNotFoundError(f"no tables in {source_warehouse.root}")
        target = Folder(spark, root or create_scratch_folder(spark, "warehouse"))
        if target.names():
            raise FileExistsError(f"{target.path} is not empty")
        seeds = {
            name: source_warehouse.table(name).paths()
            for name in schemas.WAREHOUSE_SCHEMAS
        }
        target.create(_SEEDS_FILE, json.dumps(seeds))
        return cls(spark, target.path)

    @cached_property
    def results(self) -> MonthPartitionedTable:
        """One row per uploaded benchmark run, partitioned by upload month."""
        path = self.path(_RESULTS_TABLE)
        seed = self._seed(_RESULTS_TABLE)
        return MonthPartitionedTable(
            self.spark, path, schemas.RESULTS_SCHEMA, seed=seed
        )

    @cached_property
    def model_names(self) -> Table:
        """Dimension table of CPU model names and their immutable IDs."""
        return self.table("cpu_model_names")

    @cached_property
    def system_names(self) -> Table:
        """Dimension table of system names and their immutable IDs."""
        return self.table("system_names")

    @cached_property
    def benchmarks(self) -> Table:
        """The site's published scores for each CPU model name."""
        return self.table("cpu_model_benchmarks")

    @cached_property
    def details(self) -> Table:
        """Full details of one sample run per CPU model."""
        return self.table("cpu_model_details")

    @cached_property
    def quarantine(self) -> Table:
        """Pages that failed to parse, with their HTML and the failure reason."""
        return self.table("quarantined_pages", schemas.QUARANTINE_SCHEMA)

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return any table by name, such as a summary or a job's output."""
        if name == _RESULTS_TABLE:
            return self.results
        schema = schema or schemas.TABLE_SCHEMAS.get(name)
        return Table(self.spark, self.path(name), schema, seed=self._seed(name))

    def progress(self, job_name: str) -> JobCheckpoint:
        """Return the checkpoint for a job."""
        return JobCheckpoint(self.spark, self.path(f"progress/{job_name}"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return self._folder.child(name)

    def _seed(self, name: str) -> list[str]:
        filename = f"{name}.parquet"
        return (
            [self.path(filename)]
            if self._folder.has(filename)
            else self._seeds.get(name, [])
        )

    @cached_property
    def _seeds(self) -> dict[str, list[str]]:
        return (
            json.loads(self._folder.read_text(_SEEDS_FILE))
            if self._folder.has(_SEEDS_FILE)
            else {}
        )
