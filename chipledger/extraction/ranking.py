"""Parse ranking pages, which list each processor's published single-core and multi-core scores."""

from __future__ import annotations

from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chipledger.extraction.markup import body_rows, find, text, find_all_in_scopes
from chipledger.extraction.pages import parse_pages
from chipledger.functions.hardware import parse_frequency_cores
from chipledger.functions.text import clean_integer, strip
from chipledger.schemas import TEXT, struct

# HTML ids of the two score sections.
SINGLE_CORE, MULTI_CORE = SECTIONS = ("single-core", "multi-core")

_ROW_SCHEMA = struct(link=TEXT, cell=TEXT, score=TEXT)
_RAW_SCHEMA = struct(
    sections=ArrayType(struct(section=TEXT, rows=ArrayType(_ROW_SCHEMA))),
    links=ArrayType(TEXT),
)


def parse_ranking_pages(pages: DataFrame) -> DataFrame:
    """Extract the rows of both score sections and the link text of every name cell on the page."""
    scores = F.flatten(F.transform("sections", lambda section: section.rows.score))
    error_checks = {
        "bad_score": F.exists(
            scores, lambda cell: cell.isNotNull() & clean_integer(cell).isNull()
        ),
        "no_link": _has_missing_link(),
    }
    return parse_pages(pages, "ranking", _extract_raw_fields, _RAW_SCHEMA, error_checks)


def has_invalid_scores() -> Column:
    """Check whether a page's scores are unusable. A missing link invalidates only its own row."""
    return F.coalesce(F.col("reason") != "no_link", F.lit(False))


def validate_for_name_discovery(parsed_df: DataFrame) -> DataFrame:
    """Clear ``reason`` where the only error is an invalid score, which name discovery ignores.

    Pages that remain invalid keep their original reason, so all jobs quarantine them consistently.
    """
    is_invalid = (F.col("reason") == "no_html") | _has_missing_link()
    return parsed_df.withColumn("reason", F.when(is_invalid, F.col("reason")))


def select_ranking_model_names(parsed_df: DataFrame) -> DataFrame:
    """Return ``cpu_model`` and ``fetched_at`` per name cell, skipping pages with a missing link."""
    links_df = parsed_df.where(~_has_missing_link()).select(
        "fetched_at", F.explode("links").alias("link")
    )
    return links_df.select(strip(F.col("link")).alias("cpu_model"), "fetched_at")


def ranking_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode score sections into typed rows, dropping unnamed ones; ``pos`` is per section."""
    named_rows = F.filter("rows", lambda row: strip(row.link) != "")
    row = F.col("row")
    return (
        parsed_df.where(~has_invalid_scores())
        .select("page_id", "crawl_id", F.inline("sections"))
        .select(
            "page_id",
            "section",
            F.posexplode(named_rows).alias("pos", "row"),
            "crawl_id",
        )
        .withColumn("cpu_model", strip(row.link))
        .withColumns(
            {
                "pos": F.col("pos") + 1,
                **parse_frequency_cores(row.cell, F.col("cpu_model")),
                "score": clean_integer(row.score),
            }
        )
        .drop("row")
    )


def extract_rankings(pages: DataFrame) -> DataFrame:
    """Parse fetched pages and return their :func:`ranking_rows`."""
    return ranking_rows(parse_ranking_pages(pages))


def _has_missing_link() -> Column:
    return F.exists("links", F.isnull)


def _extract_raw_fields(page: Element) -> dict:
    sections = []
    for section in SECTIONS:
        table = find(page.find(f".//div[@id='{section}']"), "table", "table")
        if table is not None:
            sections.append(
                {
                    "section": section,
                    "rows": list(map(_extract_row_fields, body_rows(table))),
                }
            )
    name_cells = find_all_in_scopes(body_rows(page), "td", "name")
    return {
        "sections": sections,
        "links": [text(find(cell, "a")) for cell in name_cells],
    }


def _extract_row_fields(row: Element) -> dict:
    name_cell = find(row, "td", "name")
    return {
        "link": text(find(name_cell, "a")),
        "cell": text(name_cell),
        "score": text(find(row, "td", "score")),
    }
