"""Persistence for fitted models and summaries: a table and its metadata, saved atomically."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from chipledger.sources.editions import VersionedFolder, drafting
from chipledger.sources.storage import Folder, PathArgument
from chipledger.sources.tables import read_parquet

_MODEL = "model"


def save_model(path: PathArgument, df: DataFrame, **metadata: Any) -> None:
    """Save a new version of the model at ``path``. It may be derived from the previous version."""
    spark = df.sparkSession
    versions = VersionedFolder(spark, path)
    with drafting(versions.folder) as staging_path:
        df.write.parquet(f"{staging_path}/table")
        Folder(spark, staging_path).create("values.json", json.dumps(metadata))
        versions.replace({_MODEL: staging_path})


def load_model(
    spark: SparkSession, path: PathArgument
) -> tuple[DataFrame, dict[str, Any]]:
    """Load the latest version's table and metadata. Raise ``FileNotFoundError`` if none exists."""
    versions = VersionedFolder(spark, path)
    if not versions.names():
        raise FileNotFoundError(f"nothing has been saved at {path}")
    model_folder = Folder(spark, versions.path(_MODEL))
    metadata = json.loads(model_folder.read_text("values.json"))
    return read_parquet(spark, None, model_folder.child("table")), metadata
