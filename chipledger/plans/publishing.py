"""Publish exports for downstream consumers.

Each export is published to ``<path>/current``, replacing the previous one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chipledger.functions.dates import TimestampLike, month_label
from chipledger.operators import report
from chipledger.operators.details import get_model_codenames
from chipledger.operators.dimensions import MODELS, SYSTEMS
from chipledger.operators.joins import lookup
from chipledger.schemas import RESULTS_SCHEMA, TEXT, struct
from chipledger.sources.editions import get_published_path, publishing
from chipledger.sources.scratch import scratch_scope
from chipledger.sources.sheets import read_numbered_sheet, read_sheet, write_sheet
from chipledger.sources.storage import PathArgument
from chipledger.sources.tables import read_parquet
from chipledger.sources.warehouse import Warehouse

MONTHLY_EXPORT_SCHEMA = StructType(
    [
        *RESULTS_SCHEMA,
        *struct(cpu_model=TEXT, system=TEXT, cpu_codename=TEXT, upload_month=TEXT),
    ]
)


def build_warehouse_score_report(
    warehouse: Warehouse, *, exact: bool = False
) -> DataFrame:
    """Build the score report from the current warehouse tables."""
    tables = (
        warehouse.results,
        warehouse.model_names,
        warehouse.benchmarks,
        warehouse.details,
    )
    return report.score_report(*(table.read() for table in tables), exact=exact)


def publish_score_report(
    warehouse: Warehouse,
    path: PathArgument,
    as_of: TimestampLike,
    *,
    header: bool = False,
    exact: bool = False,
) -> str:
    """Export the score report as text and return its stable output path.

    The directory contains the ``report`` and ``last_update`` sheets. They have no header by default
    because they are meant to be pasted below the headings of a formatted spreadsheet.
    """
    spark = warehouse.spark
    timestamp_df = report.build_timestamp_sheet(spark, as_of)
    report_df = report.format_as_sheet(
        build_warehouse_score_report(warehouse, exact=exact)
    )
    with publishing(spark, path) as export_dir:
        write_sheet(report_df, f"{export_dir}/report", header=header)
        write_sheet(timestamp_df, f"{export_dir}/last_update", header=header)
    return get_published_path(path)


def read_published_report(
    spark: SparkSession, path: PathArgument, *, header: bool = False
) -> DataFrame:
    """Read the latest export with the report's columns, plus ``sheet_row`` and ``last_update``."""
    export_dir = get_published_path(path)
    report_df = read_numbered_sheet(
        spark, f"{export_dir}/report", None if header else list(report.LABELS)
    )
    timestamp_df = read_publish_timestamp(spark, path, header=header)
    return report_df.toDF("sheet_row", *report.LABELS).withColumn(
        "last_update", timestamp_df.scalar()
    )


def read_publish_timestamp(
    spark: SparkSession, path: PathArgument, *, header: bool = False
) -> DataFrame:
    """Read the report's last publish timestamp as a single-value DataFrame."""
    columns = None if header else [report.TIMESTAMP_LABEL]
    return read_sheet(spark, f"{get_published_path(path)}/last_update", columns)


@scratch_scope()
def export_results_by_month(warehouse: Warehouse, path: PathArgument) -> str:
    """Export deduplicated results joined to their dimension names; return the stable output path.

    The output is Parquet partitioned by ``upload_month``, such as ``2025-03``. Runs without an
    upload date go to the ``unknown`` partition.
    """
    results = warehouse.results.read()
    models = MODELS.name_per_id(warehouse.model_names.read()).join(
        get_model_codenames(warehouse.details.read()), MODELS.id, "full"
    )
    systems = SYSTEMS.name_per_id(warehouse.system_names.read())
    with_models = lookup(results.distinct(), models, MODELS.id, skewed_like=results)
    with publishing(warehouse.spark, path) as export_dir:
        (
            lookup(with_models, systems, SYSTEMS.id, skewed_like=results)
            .withColumn("upload_month", month_label(F.col("uploaded")))
            .select(MONTHLY_EXPORT_SCHEMA.fieldNames())
            # Rebalance to avoid small files in low-volume months and split large ones across tasks.
            .hint("rebalance", "upload_month")
            .write.partitionBy("upload_month")
            .parquet(export_dir)
        )
    return get_published_path(path)


def read_monthly_export(spark: SparkSession, path: PathArgument) -> DataFrame:
    """Read the latest :func:`export_results_by_month` output; month filters prune partitions."""
    return read_parquet(spark, MONTHLY_EXPORT_SCHEMA, get_published_path(path))
