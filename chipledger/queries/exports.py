"""Export queries whose results are read back solely from the exported files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.dates import TimestampLike, as_datetime
from chipledger.operators.report import diff_sheets
from chipledger.plans import publishing, results
from chipledger.queries.defaults import RUN_TIME
from chipledger.schemas import BENCHMARKS_SCHEMA
from chipledger.sources import dumps
from chipledger.sources.inputs import read_input
from chipledger.sources.scratch import materialize, create_scratch_folder
from chipledger.sources.sheets import read_sheet, write_sheet
from chipledger.sources.warehouse import Warehouse


def publish_score_report(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = RUN_TIME
) -> DataFrame:
    """Publish the score report and return its string cells, row numbers and update timestamp."""
    output_dir = create_scratch_folder(spark, "report")
    publishing.publish_score_report(
        Warehouse.branch(spark, data_dir), output_dir, as_of
    )
    return publishing.read_published_report(spark, output_dir)


def republish_score_report(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = RUN_TIME
) -> DataFrame:
    """Diff the published report by processor, before and after loading the scraped results.

    The first version is timestamped a day before the second. Both are read from the same path.
    """
    warehouse = Warehouse.branch(spark, data_dir)
    output_dir = create_scratch_folder(spark, "report")
    publishing.publish_score_report(
        warehouse, output_dir, as_datetime(as_of) - timedelta(days=1)
    )
    before_df = materialize(publishing.read_published_report(spark, output_dir))

    results.append_new_results(
        warehouse, read_input(spark, data_dir, "scraped_results")
    )
    results.dedup_results(warehouse)
    publishing.publish_score_report(warehouse, output_dir, as_of)
    diff_df = diff_sheets(
        before_df, publishing.read_published_report(spark, output_dir)
    )
    return diff_df.withColumn(
        "last_update", publishing.read_publish_timestamp(spark, output_dir).scalar()
    )


def export_results_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export distinct results with names and codenames by upload month, then read them back."""
    output_dir = create_scratch_folder(spark, "results")
    publishing.export_results_by_month(Warehouse.branch(spark, data_dir), output_dir)
    return publishing.read_monthly_export(spark, output_dir)


EXPORT_RESULTS_BY_MONTH_SQL = """
SELECT r.*,
       (SELECT max(cpu_model) FROM cpu_model_names WHERE cpu_model_id = r.cpu_model_id)
           AS cpu_model,
       (SELECT max(system) FROM system_names WHERE system_id = r.system_id) AS system,
       (SELECT max(cpu_codename) FROM cpu_model_details WHERE cpu_model_id = r.cpu_model_id)
           AS cpu_codename,
       coalesce(strftime(uploaded, '%Y-%m'), 'unknown') AS upload_month
FROM (SELECT DISTINCT * FROM cpu_model_results) r
"""


def sheet_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the system names to a sheet and read every cell back as a string."""
    names_df = read_input(spark, data_dir, "system_names")
    sheet_path = f"{create_scratch_folder(spark, 'sheet')}/names"
    write_sheet(names_df.orderBy("system_id"), sheet_path)
    return read_sheet(spark, sheet_path)


SHEET_TEXT_ROUND_TRIP_SQL = """
SELECT system_id::VARCHAR AS system_id, coalesce(system, '') AS system FROM system_names
"""


def dump_results_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump scraped results to CSV by search term and return control totals per partition."""
    output_dir = create_scratch_folder(spark, "searches")
    dumps.dump_runs_by_search(
        read_input(spark, data_dir, "scraped_results"), output_dir
    )
    return (
        dumps.read_runs_by_search(spark, output_dir)
        .groupBy("search_term")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("cpu_result_id").alias("distinct_results"),
            F.max("uploaded").alias("last_uploaded"),
            F.zeroifnull(F.sum(F.length("system"))).alias("system_chars"),
        )
    )


DUMP_RESULTS_BY_SEARCH_SQL = """
SELECT search_term, count(*) AS row_count, count(DISTINCT cpu_result_id) AS distinct_results,
       max(uploaded) AS last_uploaded, coalesce(sum(length(system)), 0)::BIGINT AS system_chars
FROM scraped_results GROUP BY search_term
"""


def dump_rankings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the published scores as JSON records and read them back."""
    output_dir = create_scratch_folder(spark, "rankings")
    dumps.dump_json(read_input(spark, data_dir, "cpu_model_benchmarks"), output_dir)
    return dumps.read_json_dump(spark, output_dir, BENCHMARKS_SCHEMA)


DUMP_RANKINGS_JSON_SQL = "SELECT * FROM cpu_model_benchmarks"
