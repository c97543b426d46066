"""Parse search pages, which list the runs matching a processor name, newest first."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from chipledger.extraction.markup import (
    find,
    find_all,
    next_siblings,
    text,
    find_all_in_scopes,
)
from chipledger.extraction.pages import parse_pages, sound
from chipledger.functions.dates import parse_timestamp
from chipledger.functions.hardware import split_cpu_info
from chipledger.functions.text import (
    first_line,
    nonblank_lines,
    parse_count,
    parse_score,
    strip,
)
from chipledger.functions.urls import RUNS_PATH, result_id_from_url
from chipledger.schemas import RUNS_SCHEMA, TEXT, struct

# Composite key identifying a search: one term within one crawl.
SEARCH_KEYS = ["crawl_id", "search_term"]

# Maps an entry label's CSS class to (label text, output field) pairs.
_LABELS = {
    "list-col-subtitle": (("Uploaded", "uploaded"), ("Platform", "platform")),
    "list-col-subtitle-score": (
        ("Single-Core Score", "single"),
        ("Multi-Core Score", "multi"),
    ),
}
_ENTRY_SCHEMA = struct(
    href=TEXT,
    system=TEXT,
    model=TEXT,
    uploaded=TEXT,
    platform=TEXT,
    single=TEXT,
    multi=TEXT,
)
_RAW_SCHEMA = struct(
    entries=ArrayType(_ENTRY_SCHEMA),
    list_is_cut=BooleanType(),
    pagination=ArrayType(TEXT),
)
_PAGINATION_SCHEMA = struct(pagination=ArrayType(TEXT))


def parse_search_pages(pages: DataFrame, *, whole_entries: bool = False) -> DataFrame:
    """Extract each page's entries and pagination labels, and set ``reason`` on invalid pages.

    Args:
        whole_entries: Drop entries left unclosed at the end of a truncated page.
    """
    error_checks = {
        "no_list": F.col("entries").isNull(),
        "bad_id": F.exists(
            "entries.href",
            lambda href: href.isNotNull() & result_id_from_url(href).isNull(),
        ),
        "no_model": F.exists("entries.model", F.isnull),
    }
    return parse_pages(
        pages,
        "search",
        partial(_extract_raw_fields, whole_entries),
        _RAW_SCHEMA,
        error_checks,
    )


def explode_runs(parsed_df: DataFrame) -> DataFrame:
    """Explode valid pages into one typed row per run, with the page keys and position ``pos``.

    ``date_text`` distinguishes a missing date (null) from an unparseable one.
    """
    keys = ["page_id", *SEARCH_KEYS, "page"]
    entry = F.col("entry")
    return (
        sound(parsed_df)
        .select(*keys, F.posexplode("entries").alias("pos", "entry"))
        .withColumn("date_text", F.nullif(first_line(entry.uploaded), F.lit("")))
        .withColumn("model_lines", nonblank_lines(entry.model))
        .withColumns(
            {
                "pos": F.col("pos") + 1,
                "cpu_result_id": result_id_from_url(entry.href),
                "system": strip(entry.system),
                **split_cpu_info(F.col("model_lines")),
                "uploaded": parse_timestamp(F.col("date_text")),
                "platform": strip(entry.platform),
                "single_core_score": parse_score(entry.single),
                "multi_core_score": parse_score(entry.multi),
            }
        )
        .drop("entry", "model_lines")
    )


def extract_results(pages: DataFrame) -> DataFrame:
    """Extract runs from search pages, keyed by ``page_id`` and ``pos``, skipping invalid pages."""
    return explode_runs(parse_search_pages(pages)).select(
        "page_id", "pos", *RUNS_SCHEMA.fieldNames()
    )


def page_counts(parsed_df: DataFrame) -> DataFrame:
    """Return the total page count per search, based on the latest response for page 1."""
    page_numbers = F.transform("pagination", lambda label: parse_count(strip(label)))
    last_page = F.coalesce(F.array_max(page_numbers), F.lit(1))
    has_response = ~F.col("reason").eqNullSafe("no_html")
    return (
        parsed_df.where((F.col("page") == 1) & has_response)
        .groupBy(SEARCH_KEYS)
        .agg(
            F.max("page_id").alias("page_id"),
            F.max_by(last_page, "page_id").alias("total_pages"),
        )
    )


def extract_page_counts(pages: DataFrame) -> DataFrame:
    """Compute :func:`page_counts` from fetched pages, parsing only page 1 of each search."""
    first_pages = pages.where(F.col("page") == 1)
    return page_counts(
        parse_pages(first_pages, "search", _extract_pagination, _PAGINATION_SCHEMA, {})
    )


def _extract_raw_fields(whole_entries: bool, page: Element) -> dict:
    main_columns = _find_divs(_find_divs([page], "row"), "col-12 col-lg-9")
    # The first div in the main column is the heading; the second contains the run list.
    run_list = find_all_in_scopes(main_columns, "div")[1:2]
    if not run_list:
        return _extract_pagination(page)
    unclosed = set(page.get("unfinished"))
    excluded = unclosed if whole_entries else ()
    entries = [
        entry
        for entry in _find_divs(run_list, "col-12 list-col")
        if entry not in excluded
    ]
    return {
        "entries": list(map(_extract_entry_fields, entries)),
        "list_is_cut": run_list[0] in unclosed,
        **_extract_pagination(page),
    }


def _extract_pagination(page: Element) -> dict:
    items = find_all_in_scopes(
        find_all(page, "ul", "pagination")[:1], "li", "page-item"
    )
    return {
        "pagination": [
            text(link) for link in find_all_in_scopes(items, "a", "page-link")
        ]
    }


def _find_divs(scopes: Sequence[Element], exact_class: str) -> list[Element]:
    classes = exact_class.split()
    return [
        div
        for div in find_all_in_scopes(scopes, "div", classes[-1])
        if div.get("class") == classes
    ]


def _extract_entry_fields(entry: Element) -> dict:
    fields = {"model": text(find(entry, "span", "list-col-model"))}
    for link in entry.iter("a"):
        if link.get("href", "").startswith(f"{RUNS_PATH}/"):
            fields.update(href=link.get("href"), system=text(link))
            break
    sibling_map = next_siblings(entry)
    for label in entry.iter("span"):
        value = sibling_map.get(label)
        if value is None or value.tag != "span":
            continue
        for css_class in label.get("class"):
            for label_text, field in _LABELS.get(css_class, ()):
                if field not in fields and label_text in text(label):
                    fields[field] = text(value)
    return fields
