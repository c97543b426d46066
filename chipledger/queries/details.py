"""Queries over the nested CPU detail records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chipledger.operators import details
from chipledger.schemas import WORKLOAD_LABELS
from chipledger.sources.inputs import read_input


def unknown_detail_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels in scraped detail records that are missing from the stored schema."""
    scraped_df = read_input(spark, data_dir, "scraped_details")
    return details.find_unknown_labels(details.build_details_from_records(scraped_df))


def details_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the five nested detail columns as JSON strings."""
    return details.details_to_json(read_input(spark, data_dir, "cpu_model_details"))


def typed_hardware_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each detail record's hardware specs into numeric columns."""
    return details.parse_hardware_specs(
        read_input(spark, data_dir, "cpu_model_details")
    )


TYPED_HARDWARE_SPECS_SQL = r"""
SELECT cpu_model_id, cpu_result_id,
       try_cast(clock.number AS DOUBLE) * MAP {'MHz': 1, 'GHz': 1000}[clock.unit] AS base_mhz,
       try_cast(memory.number AS DOUBLE) * MAP {'MB': 1, 'GB': 1024, 'TB': 1048576}[memory.unit]
           AS memory_mb,
       [p.number::INTEGER FOR p IN pieces IF p.part = 'Processor'][1] AS processors,
       [p.number::INTEGER FOR p IN pieces IF p.part = 'Core'][1] AS cores,
       [p.number::INTEGER FOR p IN pieces IF p.part = 'Thread'][1] AS threads,
       len(list_distinct([s FOR s IN string_split(cpu_info.instruction_sets, ' ') IF s <> '']))
           ::INTEGER AS instruction_set_count
FROM (
    SELECT *,
        regexp_extract(cpu_info.base_frequency, '^(\d{1,9}(?:\.\d+)?) ?(\D+)$', ['number', 'unit'])
            AS clock,
        regexp_extract(memory_info.size, '^(\d{1,9}(?:\.\d+)?) ?(\D+)$', ['number', 'unit'])
            AS memory,
        [regexp_extract(piece, '^ *(\d{1,9}) (Processor|Core|Thread)s? *$', ['number', 'part'])
         FOR piece IN string_split(cpu_info.topology, ',')] AS pieces
    FROM cpu_model_details
)
"""


def workload_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean scores and multi-core speedup per CPU codename and workload."""
    return details.compute_workload_scaling(
        read_input(spark, data_dir, "cpu_model_details")
    )


WORKLOAD_SCALING_SQL = rf"""
WITH texts AS (
    SELECT cpu_codename, workload, '$.' || lower(replace(workload, ' ', '_')) || '.score' AS path,
           to_json(single_core_benchmarks) ->> path AS single,
           to_json(multi_core_benchmarks) ->> path AS multi
    FROM (SELECT *, unnest({list(WORKLOAD_LABELS)}) AS workload FROM cpu_model_details)
), scores AS (
    SELECT cpu_codename, workload,
           try_cast(regexp_extract(replace(COLUMNS(['single', 'multi']), ',', ''),
                                   '^[\s\pZ]*(\d{{1,9}})[\s\pZ]*$', 1) AS INTEGER)
    FROM texts
)
SELECT cpu_codename, workload, count(*) AS samples,
       avg(single) AS mean_single, avg(multi) AS mean_multi, geomean(multi / single) AS speedup
FROM scores WHERE single > 0 AND multi > 0
GROUP BY cpu_codename, workload
"""
