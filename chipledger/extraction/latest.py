"""Parse latest pages, which list the site's most recent runs. Only processor names are used."""

from __future__ import annotations

from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chipledger.extraction.markup import find, find_all, text
from chipledger.extraction.pages import parse_pages
from chipledger.functions.text import first_line
from chipledger.schemas import TEXT, struct

_RAW_SCHEMA = struct(models=ArrayType(TEXT))


def parse_latest_pages(pages: DataFrame) -> DataFrame:
    """Extract each entry's processor text, including sidebars. Only null HTML is invalid."""
    return parse_pages(pages, "latest", _extract_raw_fields, _RAW_SCHEMA, faults={})


def select_latest_model_names(parsed_df: DataFrame) -> DataFrame:
    """Return ``cpu_model`` and ``fetched_at`` for each entry; ``cpu_model`` is null if missing."""
    entries_df = parsed_df.select("fetched_at", F.explode("models").alias("model"))
    return entries_df.select(
        first_line(F.col("model")).alias("cpu_model"), "fetched_at"
    )


def _extract_raw_fields(page: Element) -> dict:
    entries = find_all(page, "div", "list-col-inner")
    return {
        "models": [text(find(entry, "span", "list-col-model")) for entry in entries]
    }
