"""URL builders and parsers for the results site. Pages are fetched by a crawler outside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chipledger.functions.text import parse_integer

# Path of the latest-runs listing. A run's detail page is at "<RUNS_PATH>/<id>".
RUNS_PATH = "/v6/cpu"


def encode_term(term: Column) -> Column:
    """Form-encode a search term, preserving unreserved characters and encoding spaces as ``+``."""
    # Spark follows an older standard, which escapes "~" but not "*".
    escaped = F.replace(F.url_encode(term), F.lit("*"), F.lit("%2A"))
    return F.replace(escaped, F.lit("%7E"), F.lit("~"))


def search_url(site: str, term: Column, page: Column) -> Column:
    """Build the URL for a page of search results."""
    query = F.concat(encode_term(term), F.lit("&page="), page.cast("string"))
    return F.concat(F.lit(f"{site}/search?q="), query)


def latest_url(site: str, page: Column) -> Column:
    """Build the URL for a page of the latest runs."""
    return F.concat(F.lit(f"{site}{RUNS_PATH}?page="), page.cast("string"))


def detail_url(site: str, result_id: Column) -> Column:
    """Build the URL for a run's detail page, or null if the id is null."""
    return F.concat(F.lit(f"{site}{RUNS_PATH}/"), result_id.cast("string"))


def result_id_from_url(url: Column) -> Column:
    """Parse the run id from a detail URL's last segment, or null if it is not a 64-bit integer."""
    return parse_integer(F.substring_index(url, "/", -1))
