"""Load processor details into the details table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from chipledger.extraction.detail import parse_detail_pages
from chipledger.operators.details import (
    filter_backlog_pages,
    build_details_from_pages,
    build_details_from_records,
    find_unknown_labels,
    find_unparseable_values,
)
from chipledger.operators.frontier import build_detail_backlog
from chipledger.plans.quarantine import set_aside
from chipledger.session import run_concurrently
from chipledger.sources.scratch import materialize, scratch_scope
from chipledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Data quality tables for the most recent load.
UNKNOWN_LABELS_TABLE = "unknown_detail_labels"
UNPARSEABLE_VALUES_TABLE = "unreadable_detail_values"


class UnknownLabelsError(ValueError):
    """Raised when a strict load finds labels with no matching field in the details schema."""


def get_pending_backlog(warehouse: Warehouse) -> DataFrame:
    """Return the run to fetch for each processor that has results but no details."""
    return build_detail_backlog(
        warehouse.results.read(), warehouse.details.read(), null_aware=False
    )


@scratch_scope()
def sync_details(
    warehouse: Warehouse, detail_pages: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Append and return a details row for each backlog processor whose page has been fetched.

    Raises:
        UnknownLabelsError: In ``strict`` mode, before any details are written.
    """
    backlog = materialize(get_pending_backlog(warehouse))
    parsed = materialize(
        parse_detail_pages(filter_backlog_pages(detail_pages, backlog))
    )
    details, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(build_details_from_pages(parsed, backlog)),
        lambda: set_aside(warehouse, parsed),
    )
    report_unknown_labels(warehouse, details, strict=strict)
    return warehouse.details.append_if_any(details)


@scratch_scope()
def load_scraped_details(
    warehouse: Warehouse, scraped: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Clean and append all scraped detail records, and return the appended rows.

    Unparseable dates and records are stored as null and reported with their raw text in the
    ``unreadable_detail_values`` table.

    Raises:
        UnknownLabelsError: In ``strict`` mode, before any details are written.
    """
    details = materialize(build_details_from_records(scraped))
    run_concurrently(
        warehouse.spark,
        lambda: _write_findings(
            warehouse, UNPARSEABLE_VALUES_TABLE, find_unparseable_values(details)
        ),
        lambda: report_unknown_labels(warehouse, details, strict=strict),
    )
    return warehouse.details.append_if_any(details)


def report_unknown_labels(
    warehouse: Warehouse, details: DataFrame, *, strict: bool = False
) -> None:
    """Write the labels that the load will drop to the ``unknown_detail_labels`` table."""
    if (
        _write_findings(warehouse, UNKNOWN_LABELS_TABLE, find_unknown_labels(details))
        and strict
    ):
        raise UnknownLabelsError(
            f"found unknown labels; see {warehouse.path(UNKNOWN_LABELS_TABLE)}"
        )


def _write_findings(warehouse: Warehouse, table_name: str, findings: DataFrame) -> int:
    write_result = warehouse.table(table_name).replace(findings)
    if write_result.row_count:
        log.warning(
            "%s: %d findings in %s",
            table_name,
            write_result.row_count,
            warehouse.path(table_name),
        )
    return write_result.row_count
