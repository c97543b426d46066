"""Build details rows from parsed pages or scraped records, and derive reports from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.extraction.pages import sound
from chipledger.functions import hardware, records
from chipledger.functions.dates import parse_timestamp
from chipledger.functions.text import clean_integer, parse_count, strip, remove_commas
from chipledger.operators.joins import keep_last, lookup
from chipledger.operators.sizes import spread_if_small
from chipledger.schemas import (
    DETAILS_SCHEMA,
    NESTED_COLUMNS,
    SCORE_COLUMNS,
    NESTED_SPEC_COLUMNS,
    WORKLOAD_LABELS,
    NESTED_WORKLOAD_COLUMNS,
    NestedColumn,
    label_to_field_name,
)

PLAIN_COLUMNS = DETAILS_SCHEMA.fieldNames()[: -len(NESTED_COLUMNS)]


def filter_backlog_pages(pages: DataFrame, backlog: DataFrame) -> DataFrame:
    """Filter fetched pages to the runs in the backlog, to avoid parsing the rest."""
    return lookup(
        pages, backlog.select("cpu_result_id").distinct(), "cpu_result_id", "left_semi"
    )


def build_details_from_pages(parsed_pages: DataFrame, backlog: DataFrame) -> DataFrame:
    """Build one details row per backlog processor from the latest valid fetch of its run.

    The output has the stored columns, plus ``page_id`` and each nested record's source labels.
    """
    latest_fetches = keep_last(sound(parsed_pages), ["cpu_result_id"], ["page_id"])
    return lookup(backlog, latest_fetches, "cpu_result_id", "inner").select(
        "page_id",
        *PLAIN_COLUMNS,
        *(
            records.conform_record(nested.column, nested).alias(nested.column)
            for nested in NESTED_COLUMNS
        ),
        *(
            F.map_keys(nested.column).alias(_labels(nested))
            for nested in NESTED_COLUMNS
        ),
    )


def build_details_from_records(scraped: DataFrame) -> DataFrame:
    """Build one details row per scraped record, setting unparseable values to null.

    The output has the stored columns, plus each nested record's source labels and ``unreadable``:
    the column name and text of each date or record that was present but failed to parse.
    """
    text_columns = ["upload_date", *(nested.column for nested in NESTED_COLUMNS)]
    stripped = spread_if_small(scraped, "cpu_result_id").withColumns(
        {name: strip(F.col(name)) for name in text_columns}
    )
    with_labels = stripped.withColumns(
        {
            "date": parse_timestamp(F.col("upload_date")),
            **{
                _labels(nested): records.record_labels(F.col(nested.column))
                for nested in NESTED_COLUMNS
            },
        }
    )
    raw_to_parsed = {
        "upload_date": "date",
        **{nested.column: _labels(nested) for nested in NESTED_COLUMNS},
    }
    parse_failures = [
        F.when(
            F.col(raw_column).isNotNull() & F.col(parsed_column).isNull(),
            F.struct(
                F.lit(raw_column).alias("column_name"), F.col(raw_column).alias("text")
            ),
        )
        for raw_column, parsed_column in raw_to_parsed.items()
    ]
    return with_labels.withColumns(
        {
            "upload_date": F.col("date"),
            **{
                name: clean_integer(F.col(name))
                for name in ("views", *SCORE_COLUMNS.values())
            },
            **{
                nested.column: records.parse_record(
                    F.col(nested.column), F.col(_labels(nested)), nested
                )
                for nested in NESTED_COLUMNS
            },
            "unreadable": F.array_compact(F.array(parse_failures)),
        }
    ).drop("date")


def find_unparseable_values(parsed_details: DataFrame) -> DataFrame:
    """Return one row per date or record that :func:`build_details_from_records` failed to parse."""
    return parsed_details.select("cpu_result_id", F.inline("unreadable"))


def find_unknown_labels(parsed_details: DataFrame) -> DataFrame:
    """Return the source labels that have no matching schema field, with their row counts."""
    label_structs = [
        F.struct(
            F.lit(nested.column).alias("record_name"),
            records.unknown_labels(F.col(_labels(nested)), nested).alias("labels"),
        )
        for nested in NESTED_COLUMNS
    ]
    return (
        parsed_details.select("cpu_result_id", F.inline(F.array(label_structs)))
        .select("cpu_result_id", "record_name", F.explode("labels").alias("label"))
        .groupBy("record_name", "label")
        .agg(
            F.count("*").alias("row_count"),
            F.min("cpu_result_id").alias("first_result_id"),
        )
    )


def build_details_overview(details: DataFrame, *metrics: Column) -> DataFrame:
    """Flatten details to their scalar columns, two nested fields and completeness metrics.

    Args:
        metrics: Completeness metrics to include. Defaults to the non-null spec and workload counts.
    """
    metrics = metrics or (
        records.non_null_field_count(NESTED_SPEC_COLUMNS.values()).alias("spec_count"),
        records.non_null_field_count(NESTED_WORKLOAD_COLUMNS.values()).alias(
            "workload_count"
        ),
    )
    null_record_count = sum(
        F.col(nested.column).isNull().cast("int") for nested in NESTED_COLUMNS
    )
    return details.select(
        *PLAIN_COLUMNS,
        F.col("memory_info.size").alias("memory_size"),
        F.col("single_core_benchmarks.hdr.score").alias("single_hdr_score"),
        *metrics,
        null_record_count.alias("null_records"),
    )


def details_to_json(details: DataFrame) -> DataFrame:
    """Serialize the five nested columns to JSON for sinks that do not support nested types."""
    return details.select(
        "cpu_result_id",
        "cpu_model_id",
        *(
            records.record_to_json(nested).alias(nested.column)
            for nested in NESTED_COLUMNS
        ),
        records.text_value_count(NESTED_COLUMNS).alias("value_count"),
    )


def get_model_codenames(details: DataFrame) -> DataFrame:
    """Return one codename per processor, taking the maximum if its details conflict."""
    return details.groupBy("cpu_model_id").agg(
        F.max("cpu_codename").alias("cpu_codename")
    )


def parse_hardware_specs(details: DataFrame) -> DataFrame:
    """Parse clock speed, memory, topology and instruction sets into numeric columns."""
    cpu = F.col("cpu_info")
    memory = F.col("memory_info")
    return details.select(
        "cpu_model_id",
        "cpu_result_id",
        hardware.parse_quantity(cpu.base_frequency, hardware.MEGAHERTZ_PER_UNIT).alias(
            "base_mhz"
        ),
        hardware.parse_quantity(memory.size, hardware.MEGABYTES_PER_UNIT).alias(
            "memory_mb"
        ),
        hardware.topology_count(cpu.topology, "Processor").alias("processors"),
        hardware.topology_count(cpu.topology, "Core").alias("cores"),
        hardware.topology_count(cpu.topology, "Thread").alias("threads"),
        hardware.distinct_word_count(cpu.instruction_sets).alias(
            "instruction_set_count"
        ),
    )


def compute_workload_scaling(details: DataFrame) -> DataFrame:
    """Compute mean scores and the geometric mean multi-core speedup per codename and workload."""
    workload_scores = [
        F.struct(
            F.lit(label).alias("workload"),
            *(
                F.col(f"{nested.column}.{label_to_field_name(label)}.score").alias(kind)
                for kind, nested in NESTED_WORKLOAD_COLUMNS.items()
            ),
        )
        for label in WORKLOAD_LABELS
    ]
    single, multi = F.col("single"), F.col("multi")
    return (
        details.select("cpu_codename", F.inline(F.array(workload_scores)))
        .withColumns(
            {
                kind: parse_count(strip(remove_commas(F.col(kind))))
                for kind in SCORE_COLUMNS
            }
        )
        .where((single > 0) & (multi > 0))
        .groupBy("cpu_codename", "workload")
        .agg(
            F.count("*").alias("samples"),
            F.avg(single).alias("mean_single"),
            F.avg(multi).alias("mean_multi"),
            F.exp(F.avg(F.log(multi / single))).alias("speedup"),
        )
    )


def _labels(nested: NestedColumn) -> str:
    return f"{nested.column}_labels"
