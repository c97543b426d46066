"""Parse detail pages, which describe one run with its hardware specs and per-workload scores."""

from __future__ import annotations

from collections.abc import Mapping
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from chipledger.extraction.markup import (
    body_rows,
    find,
    find_all,
    joined_text,
    leading_text,
    next_siblings,
    text,
    find_all_in_scopes,
)
from chipledger.extraction.pages import parse_pages, sound
from chipledger.functions.dates import parse_timestamp
from chipledger.functions.text import clean_integer, strip
from chipledger.schemas import (
    NESTED_COLUMNS,
    SCORE_COLUMNS,
    NESTED_SPEC_COLUMNS,
    TEXT,
    NESTED_WORKLOAD_COLUMNS,
    NestedColumn,
    struct,
)

SUMMARY_COLUMNS = [
    "title",
    "upload_date",
    "views",
    "cpu_codename",
    *SCORE_COLUMNS.values(),
]

_SPEC_COLUMNS = [nested_col.column for nested_col in NESTED_SPEC_COLUMNS.values()]
_WORKLOAD_COLUMNS = [
    nested_col.column for nested_col in NESTED_WORKLOAD_COLUMNS.values()
]
_RAW_SCHEMA = struct(
    title=TEXT,
    upload_date=TEXT,
    views=TEXT,
    single_core_score=TEXT,
    multi_core_score=TEXT,
    **{
        nested_col.column: MapType(TEXT, nested_col.value_type)
        for nested_col in NESTED_COLUMNS
    },
)


def parse_detail_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into typed summary columns and five label-to-value maps, one per table."""
    error_checks = {"few_tables": F.col(_SPEC_COLUMNS[-1]).isNull()}
    return parse_pages(
        pages, "detail", _extract_raw_fields, _RAW_SCHEMA, error_checks
    ).withColumns(
        {
            "title": strip(F.col("title")),
            "upload_date": parse_timestamp(F.col("upload_date")),
            "cpu_codename": F.try_element_at("cpu_info", F.lit("Codename")),
            **{
                name: clean_integer(F.col(name))
                for name in ("views", *SCORE_COLUMNS.values())
            },
        }
    )


def extract_details(pages: DataFrame) -> DataFrame:
    """Return the summary columns for each valid page."""
    return sound(parse_detail_pages(pages)).select(
        "page_id", "cpu_result_id", *SUMMARY_COLUMNS
    )


def extract_detail_specs(pages: DataFrame) -> DataFrame:
    """Return one row per page, section and label from the system, processor and memory tables."""
    return _explode_table_entries(pages, NESTED_SPEC_COLUMNS)


def extract_detail_workloads(pages: DataFrame) -> DataFrame:
    """Return one row per page, section and workload, with string scores as in the details table."""
    return _explode_table_entries(pages, NESTED_WORKLOAD_COLUMNS).select(
        "page_id",
        "section",
        F.col("label").alias("workload"),
        "cpu_result_id",
        "value.*",
    )


def _explode_table_entries(
    pages: DataFrame, nested_cols: Mapping[str, NestedColumn]
) -> DataFrame:
    section_structs = [
        F.struct(
            F.lit(section).alias("section"), F.col(nested_col.column).alias("entries")
        )
        for section, nested_col in nested_cols.items()
    ]
    return (
        sound(parse_detail_pages(pages))
        .select("page_id", "cpu_result_id", F.inline(F.array(section_structs)))
        .select(
            "page_id",
            "section",
            "cpu_result_id",
            F.explode("entries").alias("label", "value"),
        )
        .select("page_id", "section", "label", "cpu_result_id", "value")
    )


def _extract_raw_fields(page: Element) -> dict:
    scores = find_all_in_scopes(find_all(page, "*", "score-container"), "*", "score")
    # Skip the first table of this class: it holds upload metadata, not hardware specs.
    spec_tables = find_all(page, "table", "system-table")[1:]
    workload_tables = find_all(page, "table", "benchmark-table")
    metadata_cells = _extract_metadata_cells(page)
    return {
        "title": text(find(page, "title")),
        "upload_date": joined_text(metadata_cells.get("Upload Date")),
        "views": joined_text(metadata_cells.get("Views")),
        **dict(zip(SCORE_COLUMNS.values(), map(text, scores))),
        **dict(zip(_SPEC_COLUMNS, map(_parse_spec_table, spec_tables))),
        **dict(zip(_WORKLOAD_COLUMNS, map(_parse_workload_table, workload_tables))),
    }


def _extract_metadata_cells(page: Element) -> dict[str, Element | None]:
    sibling_map = next_siblings(page)
    metadata_cells: dict[str, Element | None] = {}
    for label in find_all(page, "td", "system-name"):
        value = sibling_map.get(label)
        while value is not None and value.tag != "td":
            value = sibling_map.get(value)
        metadata_cells.setdefault(text(label), value)
    return metadata_cells


def _parse_spec_table(table: Element) -> dict[str, str]:
    rows = (find_all(row, "td") for row in body_rows(table))
    return {
        joined_text(cells[0]): joined_text(cells[1])
        for cells in rows
        if len(cells) == 2
    }


def _parse_workload_table(table: Element) -> dict[str, dict[str, str]]:
    workloads = {}
    for row in body_rows(table):
        name = find(row, "td", "name")
        score = find(row, "td", "score")
        if name is not None and score is not None:
            workloads[joined_text(name)] = {
                "score": leading_text(score).strip(),
                "description": joined_text(find(row, "span", "description")) or "",
            }
    return workloads
