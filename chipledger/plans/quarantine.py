"""Quarantine unparseable pages so that one bad page does not fail a large job."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame

from chipledger.extraction.detail import parse_detail_pages
from chipledger.extraction.latest import parse_latest_pages
from chipledger.extraction.ranking import parse_ranking_pages
from chipledger.extraction.search import parse_search_pages
from chipledger.schemas import QUARANTINE_SCHEMA
from chipledger.sources.scratch import materialize, scratch_scope
from chipledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_PARSERS = {
    "search": parse_search_pages,
    "latest": parse_latest_pages,
    "ranking": parse_ranking_pages,
    "detail": parse_detail_pages,
}
PAGE_KINDS = tuple(_PARSERS)


class FaultyPagesError(ValueError):
    """Raised when strict validation finds invalid pages, after they have been quarantined."""


def set_aside(
    warehouse: Warehouse, *parsed_dfs: DataFrame, strict: bool = False
) -> None:
    """Append invalid pages to the quarantine table, skipping those already there.

    The input pages should be parsed and materialized.
    """
    invalid_pages = _get_invalid_pages(*parsed_dfs)
    join_keys = ["kind", "page_id"]
    table = warehouse.quarantine
    new_pages = invalid_pages.join(
        table.read().select(join_keys), join_keys, "left_anti"
    )
    if count := new_pages.count():
        table.append(new_pages)
        log.warning("set aside %d faulty pages in %s", count, table.path)
    if strict and not invalid_pages.isEmpty():
        raise FaultyPagesError(f"found faulty pages; see {table.path}")


@scratch_scope()
def quarantine_broken_pages(
    warehouse: Warehouse, *, strict: bool = False, **pages: DataFrame
) -> None:
    """Validate fetched pages, passed by kind as in ``search=...``, and quarantine invalid ones.

    Raises:
        FaultyPagesError: In ``strict`` mode if any page is invalid, after the quarantine write.
    """
    parsed_dfs = [_PARSERS[kind](df) for kind, df in pages.items()]
    set_aside(warehouse, materialize(_get_invalid_pages(*parsed_dfs)), strict=strict)


def _get_invalid_pages(*parsed_dfs: DataFrame) -> DataFrame:
    invalid_dfs = (
        df.dropna(subset="reason").to(QUARANTINE_SCHEMA) for df in parsed_dfs
    )
    return reduce(DataFrame.union, invalid_dfs)
