"""Command-line interface with one subcommand per job. Schedulers rely on its exit code."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from chipledger import queries
from chipledger.functions.dates import as_datetime
from chipledger.plans import (
    details,
    migration,
    publishing,
    quarantine,
    refresh,
    repairs,
    results,
)
from chipledger.plans.salvage import salvage_runs
from chipledger.schemas import WAREHOUSE_SCHEMAS
from chipledger.session import build_session
from chipledger.sources.inputs import read_input
from chipledger.sources.scratch import scratch_scope
from chipledger.sources.warehouse import Warehouse
from chipledger.streaming import pages, runs
from chipledger.streaming.inbox import Inbox

# Invalid paths and failed strict checks print a one-line message; other errors print a traceback.
_EXPECTED_ERRORS = (
    OSError,
    AnalysisException,
    quarantine.FaultyPagesError,
    details.UnknownLabelsError,
    pages.UnfinishedRunError,
)
_STREAMS = {
    "results": pages.stream_results,
    "model-names": pages.stream_model_names,
    "details": pages.stream_details,
    "rankings": pages.stream_benchmark_upserts,
    "distinct-runs": runs.stream_distinct_results,
    "score-stats": runs.stream_score_stats,
    "upload-windows": runs.stream_upload_windows,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 1 if any part of it failed or was rejected, otherwise 0."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chipledger").setLevel(logging.INFO)
    try:
        with scratch_scope():
            failed = args.command(Warehouse(build_session(), args.warehouse), args)
    except _EXPECTED_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 1 if failed else 0


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`chipledger.queries`, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in (
            importlib.import_module(module_info.name) for module_info in modules
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Run the five regular jobs in order, or only those named."""
    jobs = args.job or refresh.JOBS
    refresh.refresh(warehouse, args.inputs, args.as_of, jobs, report_path=args.output)


def _bootstrap(warehouse: Warehouse, args: Namespace) -> None:
    """Build a new warehouse from pages alone."""
    refresh.bootstrap(warehouse, args.inputs, args.as_of)


def _load_landed(warehouse: Warehouse, args: Namespace) -> None:
    """Run the four loads on a folder of saved html files."""
    refresh.load_landed_pages(warehouse, args.files, args.as_of)


def _salvage(warehouse: Warehouse, args: Namespace) -> None:
    """Recover the complete runs from search pages that were cut off, and list those to refetch."""
    pages_df = read_input(warehouse.spark, args.inputs, "search_pages")
    _show_or_write(salvage_runs(warehouse, pages_df), args.output)


def _check_pages(warehouse: Warehouse, args: Namespace) -> None:
    """Validate all four page tables and set the faulty pages aside."""
    read_table = partial(read_input, warehouse.spark, args.inputs)
    pages_by_kind = {
        kind: read_table(f"{kind}_pages") for kind in quarantine.PAGE_KINDS
    }
    quarantine.quarantine_broken_pages(warehouse, strict=args.strict, **pages_by_kind)


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load all runs on the search pages, without cutoffs."""
    pages_df = read_input(warehouse.spark, args.inputs, "search_pages")
    print(f"added {results.backfill_results(warehouse, pages_df).row_count} results")


def _load_results(warehouse: Warehouse, args: Namespace) -> None:
    """Append the runs of the table scraped_results that are not stored yet."""
    scraped_df = read_input(warehouse.spark, args.inputs, "scraped_results")
    print(f"added {results.load_scraped_results(warehouse, scraped_df)} results")


def _load_details(warehouse: Warehouse, args: Namespace) -> None:
    """Clean and append the records of the table scraped_details."""
    scraped_df = read_input(warehouse.spark, args.inputs, "scraped_details")
    appended_df = details.load_scraped_details(
        warehouse, scraped_df, strict=args.strict
    )
    print(f"added {appended_df.count()} details")


def _dedup(warehouse: Warehouse, _args: Namespace) -> None:
    """Remove repeated rows from the results."""
    print(f"removed {results.dedup_results(warehouse)} results")


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the small files that many loads leave behind."""
    for name in args.table or WAREHOUSE_SCHEMAS:
        print(f"{name}: merged {warehouse.table(name).compact()} writes")


def _delete(warehouse: Warehouse, args: Namespace) -> bool:
    """Delete one processor's results from a date onward."""
    deletion = repairs.delete_results_since(warehouse, args.model, args.since)
    print("refused" if deletion.refused else f"deleted {deletion.rows_deleted} results")
    return deletion.refused


def _reload(warehouse: Warehouse, args: Namespace) -> None:
    """Delete one processor's results from a date onward, then load the search pages again."""
    pages_df = read_input(warehouse.spark, args.inputs, "search_pages")
    daily_df = repairs.reload_model_since(
        warehouse, pages_df, args.model, args.since, args.as_of
    )
    _show_or_write(daily_df.orderBy("upload_day", ascending=False), args.output)


def _merge_ids(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the ids of processor names that were registered twice."""
    _show_or_write(repairs.merge_repeated_model_ids(warehouse).read(), args.output)


def _migrate(warehouse: Warehouse, args: Namespace) -> bool:
    """Copy files or relational tables into the warehouse."""
    configs = json.loads(Path(args.tables).read_text(encoding="utf-8"))
    migrations = [
        migration.Migration.from_settings(warehouse, config) for config in configs
    ]
    outcomes = migration.migrate_tables(migrations)
    for outcome in outcomes:
        print(
            f"{outcome.migration.target.path}: {outcome.status}, {outcome.rows_copied} rows"
        )
    return any(outcome.error for outcome in outcomes)


def _export_months(warehouse: Warehouse, args: Namespace) -> None:
    """Export the results by upload month, with their names spelled out."""
    path = args.output or warehouse.path("exports/results_by_month")
    print(publishing.export_results_by_month(warehouse, path))


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Load the files that have arrived in a folder since the last run."""
    options = {"as_of": args.as_of} if args.stream == "results" else {}
    source = Inbox(args.inbox, poll_interval=args.poll)
    _STREAMS[args.stream](warehouse, source, **options).awaitTermination()


def _end_run(warehouse: Warehouse, _args: Namespace) -> None:
    """Give the results and details streams new cutoffs and a new backlog at their next start."""
    pages.end_run(warehouse)


def _query(warehouse: Warehouse, args: Namespace) -> None:
    """Run an analysis, or a job as a dry run; the warehouse is not changed."""
    _show_or_write(
        available_queries()[args.query](warehouse.spark, warehouse.root), args.output
    )


def _show_or_write(df: DataFrame, path: str | None) -> None:
    if path is None:
        df.show()
    else:
        df.write.parquet(path)


def _parser() -> argparse.ArgumentParser:
    options = {
        "inputs": dict(help="folder with the input tables, each as <name>.parquet"),
        "files": dict(
            help="folder with a subfolder of saved html files for each kind of page"
        ),
        "model": dict(help="exact processor name"),
        "since": dict(type=as_datetime, help="ISO date or time, in UTC"),
        "tables": dict(help="JSON file that lists the tables to copy"),
        "stream": dict(choices=_STREAMS),
        "inbox": dict(help="folder where Parquet files arrive"),
        "query": dict(
            choices=sorted(available_queries()), metavar="query", help="%(choices)s"
        ),
        "--job": dict(action="append", choices=refresh.JOBS, help="may be repeated"),
        "--table": dict(
            action="append", help="may be repeated; default the five main tables"
        ),
        "--as-of": dict(
            type=as_datetime, default=datetime.now(UTC), help="run time; default now"
        ),
        "--output": dict(help="folder to write the outcome to"),
        "--strict": dict(
            action="store_true", help="fail on what is otherwise only reported"
        ),
        "--poll": dict(
            help="keep running and look for files this often, such as '5 minutes'"
        ),
    }
    commands = {
        "refresh": (_refresh, "inputs", "--job", "--as-of", "--output"),
        "bootstrap": (_bootstrap, "inputs", "--as-of"),
        "load-landed": (_load_landed, "files", "--as-of"),
        "salvage": (_salvage, "inputs", "--output"),
        "check-pages": (_check_pages, "inputs", "--strict"),
        "backfill": (_backfill, "inputs"),
        "load-results": (_load_results, "inputs"),
        "load-details": (_load_details, "inputs", "--strict"),
        "dedup": (_dedup,),
        "compact": (_compact, "--table"),
        "delete": (_delete, "model", "since"),
        "reload": (_reload, "inputs", "model", "since", "--as-of", "--output"),
        "merge-ids": (_merge_ids, "--output"),
        "migrate": (_migrate, "tables"),
        "export-months": (_export_months, "--output"),
        "stream": (_stream, "stream", "inbox", "--as-of", "--poll"),
        "end-run": (_end_run,),
        "query": (_query, "query", "--output"),
    }
    parser = argparse.ArgumentParser(
        "chipledger", description="A warehouse of CPU benchmark runs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, *option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("warehouse", help="root folder of the warehouse")
        for option in option_names:
            subparser.add_argument(option, **options[option])
    return parser
