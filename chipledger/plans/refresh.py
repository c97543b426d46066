"""Orchestrate the five recurring jobs from a single entry point."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from chipledger.functions.dates import TimestampLike, as_datetime
from chipledger.plans.benchmarks import sync_benchmarks
from chipledger.plans.details import sync_details
from chipledger.plans.names import sync_model_names
from chipledger.plans.publishing import publish_score_report
from chipledger.plans.results import sync_results
from chipledger.schemas import WAREHOUSE_SCHEMAS
from chipledger.session import run_concurrently
from chipledger.sources.inputs import read_input
from chipledger.sources.landing import read_landed_pages
from chipledger.sources.progress import pages_digest
from chipledger.sources.scratch import materialize, scratch_scope
from chipledger.sources.storage import PathArgument
from chipledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Load jobs in their default order, mapped to the page kinds each one reads.
_PAGE_KINDS_BY_JOB = {
    "sync_results": ["search"],
    "sync_details": ["detail"],
    "sync_model_names": ["latest", "ranking"],
    "sync_benchmarks": ["ranking"],
}
LOAD_JOBS = tuple(_PAGE_KINDS_BY_JOB)
JOBS = (*LOAD_JOBS, "publish_score_report")
# Only registered names are searched, so an empty warehouse must load names first.
BOOTSTRAP_JOBS = ("sync_model_names", "sync_benchmarks", "sync_results", "sync_details")

REPORT_FOLDER = "exports/score_report"


@scratch_scope()
def refresh(
    warehouse: Warehouse,
    pages_dir: PathArgument,
    as_of: TimestampLike,
    jobs: Sequence[str] = JOBS,
    *,
    report_path: PathArgument | None = None,
    landed: bool = False,
) -> list[str]:
    """Run jobs in order, each seeing earlier jobs' writes, and return the names of those that ran.

    If an interrupted refresh had the same jobs, pages and run time, resume from its checkpoint
    and skip the completed jobs.

    Args:
        pages_dir: The directory containing the page tables; each job reads only those it needs.
        report_path: Where the report is published; by default inside the warehouse.
        landed: Read :mod:`landed HTML files <chipledger.sources.landing>` instead of tables.
    """
    as_of = as_datetime(as_of)
    report_path = report_path or warehouse.path(REPORT_FOLDER)

    @functools.cache
    def read_pages(kind: str) -> DataFrame:
        if landed:
            return materialize(read_landed_pages(warehouse.spark, pages_dir, kind))
        return read_input(warehouse.spark, pages_dir, f"{kind}_pages")

    steps: dict[str, Callable[[], object]] = {
        "sync_results": lambda: sync_results(warehouse, read_pages("search"), as_of),
        "sync_details": lambda: sync_details(warehouse, read_pages("detail")),
        "sync_model_names": lambda: sync_model_names(
            warehouse, read_pages("latest"), read_pages("ranking")
        ),
        "sync_benchmarks": lambda: sync_benchmarks(warehouse, read_pages("ranking")),
        "publish_score_report": lambda: publish_score_report(
            warehouse, report_path, as_of
        ),
    }
    if unknown_jobs := [job for job in jobs if job not in steps]:
        raise ValueError(f"unknown jobs {unknown_jobs}; choose from {list(steps)}")

    checkpoint = warehouse.progress(f"refresh/{'-'.join(jobs)}")
    page_kinds = sorted(
        {kind for job in jobs for kind in _PAGE_KINDS_BY_JOB.get(job, ())}
    )
    digest_tasks = [
        lambda kind=kind: pages_digest(read_pages(kind)) for kind in page_kinds
    ]
    checkpoint.begin(
        " ".join(run_concurrently(warehouse.spark, as_of.isoformat, *digest_tasks))
    )
    completed_count = checkpoint.offset()
    for job_number, job in enumerate(jobs[completed_count:], start=completed_count + 1):
        log.info("running %s", job)
        steps[job]()
        checkpoint.save(offset=job_number)
    checkpoint.clear()
    return list(jobs[completed_count:])


def bootstrap(
    warehouse: Warehouse, pages_dir: PathArgument, as_of: TimestampLike
) -> None:
    """Initialize a warehouse from fetched pages, creating all five tables even if empty."""
    refresh(warehouse, pages_dir, as_of, BOOTSTRAP_JOBS)
    for table_name in WAREHOUSE_SCHEMAS:
        warehouse.table(table_name).create()


def load_landed_pages(
    warehouse: Warehouse, landing_dir: PathArgument, as_of: TimestampLike
) -> None:
    """Run the four load jobs on a directory of landed HTML files."""
    refresh(warehouse, landing_dir, as_of, LOAD_JOBS, landed=True)
