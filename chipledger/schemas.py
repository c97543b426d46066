"""Schemas for every table the library reads or writes. All columns are nullable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The two scores of a run: short name -> column name.
SCORE_COLUMNS = {"single": "single_core_score", "multi": "multi_core_score"}

# Detail page labels that map to fields of the details table, in schema order.
SYSTEM_LABELS = ("Operating System", "Model", "Motherboard", "Power Plan", "Model ID")
CPU_LABELS = (
    "Name",
    "Topology",
    "Identifier",
    "Base Frequency",
    "Maximum Frequency",
    "L1 Instruction Cache",
    "L1 Data Cache",
    "L2 Cache",
    "L3 Cache",
    "Package",
    "Codename",
    "Instruction Sets",
    "Cluster 1",
    "Cluster 2",
)
MEMORY_LABELS = ("Size", "Type", "Frequency", "Channels")
WORKLOAD_LABELS = (
    "File Compression",
    "Navigation",
    "HTML5 Browser",
    "PDF Renderer",
    "Photo Library",
    "Clang",
    "Text Processing",
    "Asset Compression",
    "Object Detection",
    "Background Blur",
    "Horizon Detection",
    "Object Remover",
    "HDR",
    "Photo Filter",
    "Ray Tracer",
    "Structure from Motion",
)

WORKLOAD_SCHEMA = struct(score=TEXT, description=TEXT)


def label_to_field_name(label: str) -> str:
    """Convert a label to its field name: ``Operating System`` -> ``operating_system``."""
    return label.lower().replace(" ", "_")


@dataclass(frozen=True)
class NestedColumn:
    """A struct column of the details table: a fixed set of labels that share one value type."""

    column: str
    labels: tuple[str, ...]
    value_type: DataType

    @property
    def stored_type(self) -> StructType:
        """The struct type stored in the table, with snake_case field names."""
        return struct(
            **{label_to_field_name(label): self.value_type for label in self.labels}
        )

    @property
    def labelled_type(self) -> StructType:
        """The struct type used in JSON records, with the original labels as field names."""
        return struct(**{label: self.value_type for label in self.labels})


# Nested columns, keyed by the page section they come from.
NESTED_SPEC_COLUMNS = {
    "system": NestedColumn("system_info", SYSTEM_LABELS, TEXT),
    "cpu": NestedColumn("cpu_info", CPU_LABELS, TEXT),
    "memory": NestedColumn("memory_info", MEMORY_LABELS, TEXT),
}
NESTED_WORKLOAD_COLUMNS = {
    "single": NestedColumn("single_core_benchmarks", WORKLOAD_LABELS, WORKLOAD_SCHEMA),
    "multi": NestedColumn("multi_core_benchmarks", WORKLOAD_LABELS, WORKLOAD_SCHEMA),
}
NESTED_COLUMNS = (*NESTED_SPEC_COLUMNS.values(), *NESTED_WORKLOAD_COLUMNS.values())

_MEASUREMENT_FIELDS = dict(
    frequency=TEXT,
    cores=LONG,
    uploaded=TIME,
    platform=TEXT,
    single_core_score=LONG,
    multi_core_score=LONG,
)

# Warehouse tables.
RESULTS_SCHEMA = struct(
    cpu_result_id=LONG, **_MEASUREMENT_FIELDS, cpu_model_id=LONG, system_id=LONG
)
MODEL_NAMES_SCHEMA = struct(cpu_model_id=LONG, cpu_model=TEXT)
SYSTEM_NAMES_SCHEMA = struct(system_id=LONG, system=TEXT)
BENCHMARKS_SCHEMA = struct(
    cpu_model=TEXT,
    frequency=TEXT,
    cores=LONG,
    single_core_score=LONG,
    multi_core_score=LONG,
)
DETAILS_SCHEMA = struct(
    cpu_result_id=LONG,
    title=TEXT,
    upload_date=TIME,
    views=LONG,
    cpu_model_id=LONG,
    cpu_codename=TEXT,
    single_core_score=LONG,
    multi_core_score=LONG,
    **{nested.column: nested.stored_type for nested in NESTED_COLUMNS},
)
QUARANTINE_SCHEMA = struct(
    kind=TEXT,
    page_id=LONG,
    url=TEXT,
    reason=TEXT,
    crawl_id=LONG,
    fetched_at=TIME,
    html=TEXT,
)

# A run is a denormalized result as listed on the site, with names instead of IDs.
RUNS_SCHEMA = struct(
    cpu_result_id=LONG, system=TEXT, cpu_model=TEXT, **_MEASUREMENT_FIELDS
)

# Scraped records that have not been loaded yet.
SCRAPED_RESULTS_SCHEMA = StructType(
    [*RUNS_SCHEMA, *struct(search_term=TEXT, batch_id=LONG)]
)
SCRAPED_DETAILS_SCHEMA = struct(
    **{
        name: LONG if name.endswith("_id") else TEXT
        for name in DETAILS_SCHEMA.fieldNames()
    }
)

# Fetched pages, one row per fetch. A refetch has a higher page_id.
_FETCH_FIELDS = dict(fetched_at=TIME, url=TEXT, html=TEXT)
SEARCH_PAGES_SCHEMA = struct(
    page_id=LONG, crawl_id=LONG, search_term=TEXT, page=INT, **_FETCH_FIELDS
)
LATEST_PAGES_SCHEMA = struct(page_id=LONG, crawl_id=LONG, page=INT, **_FETCH_FIELDS)
RANKING_PAGES_SCHEMA = struct(page_id=LONG, crawl_id=LONG, **_FETCH_FIELDS)
DETAIL_PAGES_SCHEMA = struct(page_id=LONG, cpu_result_id=LONG, **_FETCH_FIELDS)

WAREHOUSE_SCHEMAS = {
    "cpu_model_results": RESULTS_SCHEMA,
    "cpu_model_names": MODEL_NAMES_SCHEMA,
    "system_names": SYSTEM_NAMES_SCHEMA,
    "cpu_model_benchmarks": BENCHMARKS_SCHEMA,
    "cpu_model_details": DETAILS_SCHEMA,
}
TABLE_SCHEMAS = {
    **WAREHOUSE_SCHEMAS,
    "scraped_results": SCRAPED_RESULTS_SCHEMA,
    "scraped_details": SCRAPED_DETAILS_SCHEMA,
    "search_pages": SEARCH_PAGES_SCHEMA,
    "latest_pages": LATEST_PAGES_SCHEMA,
    "ranking_pages": RANKING_PAGES_SCHEMA,
    "detail_pages": DETAIL_PAGES_SCHEMA,
}
