"""Streaming tests for late data, duplicates and failure recovery. All test data is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chipledger import schemas
from chipledger.sources.tables import MonthPartitionedTable
from chipledger.streaming import pages, runs
from chipledger.streaming.inbox import Inbox
from chipledger.streaming.upserts import KeyedTable
from tests.support.frames import create_arrow_table, create_df, collect_sorted_tuples
from tests.support.site import (
    detail,
    entry,
    fetch,
    render_listing_page,
    ranked,
    ranking,
)
from tests.support.stops import stopped_at


@pytest.fixture
def feeding(warehouse, tmp_path):
    """Return a factory for functions that write any input rows and run a stream until caught up."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def make_runner(start_stream, schema, **options):
        def run_stream(*rows):
            if rows:
                filename = f"{len(list(input_dir.iterdir()))}.parquet"
                pq.write_table(create_arrow_table(schema, rows), input_dir / filename)
            start_stream(warehouse, Inbox(input_dir), **options).awaitTermination()

        return run_stream

    return make_runner


def test_late_search_page_is_ingested_after_restart(spark, warehouse, feeding):
    warehouse.model_names.append(
        create_df(spark, schemas.MODEL_NAMES_SCHEMA, [(1, "Acme Z8")])
    )
    run_stream = feeding(
        pages.stream_results, schemas.SEARCH_PAGES_SCHEMA, as_of="2026-01-01"
    )
    newer_page = fetch(
        2,
        render_listing_page(entry(2, "Dec 25, 2025")),
        search_term="Acme Z8",
        crawl_id=2,
    )
    older_page = fetch(
        1,
        render_listing_page(entry(1, "Dec 10, 2025", system="Slate")),
        search_term="Acme Z8",
    )
    with stopped_at(warehouse.results, "append", after=True):
        run_stream(newer_page)
    run_stream(older_page, newer_page)
    assert collect_sorted_tuples(
        warehouse.results.read(), "cpu_result_id", "system_id"
    ) == [(1, 2), (2, 1)]
    assert collect_sorted_tuples(warehouse.system_names.read()) == [
        (1, "Tower"),
        (2, "Slate"),
    ]


def test_model_ids_are_stable_across_restarts(warehouse, feeding):
    run_stream = feeding(pages.stream_model_names, schemas.LATEST_PAGES_SCHEMA)
    with stopped_at(warehouse.model_names, "append", after=True):
        run_stream(fetch(1, render_listing_page(entry(model="Z"))))
    run_stream(
        fetch(2, render_listing_page(entry(model="Z"), entry(model=None))),
        fetch(3, None),
    )
    assert collect_sorted_tuples(warehouse.model_names.read()) == [(1, "Z"), (2, None)]


def test_upsert_keeps_latest_detail_page_regardless_of_arrival_order(
    spark, warehouse, feeding
):
    existing_rows = [
        {"cpu_model_id": model_id, "cpu_result_id": 7, "title": "given"}
        for model_id in (1, 2)
    ]
    warehouse.results.append(create_df(spark, schemas.RESULTS_SCHEMA, existing_rows))
    initial_write = warehouse.details.append(
        create_df(spark, schemas.DETAILS_SCHEMA, existing_rows[:1] * 2)
    )
    run_stream = feeding(pages.stream_details, schemas.DETAIL_PAGES_SCHEMA)
    detail_pages = {
        page_id: fetch(page_id, detail(f"fetch {page_id}"), cpu_result_id=7)
        for page_id in (1, 2, 3)
    }
    run_stream(detail_pages[1])
    with stopped_at(pages, "upsert", after=True):
        run_stream(detail_pages[3])
    run_stream(detail_pages[2], fetch(4, "", cpu_result_id=7))
    actual = collect_sorted_tuples(warehouse.details.read(), "cpu_model_id", "title")
    assert actual == [(1, "given"), (1, "given"), (2, "fetch 3")]
    assert initial_write.paths[0] in warehouse.details.paths()
    assert collect_sorted_tuples(warehouse.quarantine.read(), "page_id", "reason") == [
        (4, "few_tables")
    ]


def test_older_ranking_does_not_overwrite_newer_ranking(warehouse, feeding):
    run_stream = feeding(pages.stream_benchmark_upserts, schemas.RANKING_PAGES_SCHEMA)
    with stopped_at(pages, "set_aside"):
        run_stream(fetch(1, ranking([ranked("A", None)]), crawl_id=2))
    run_stream(fetch(2, ranking([ranked("A", "1"), ranked("B", "2")]), crawl_id=1))
    actual = collect_sorted_tuples(
        pages.latest_rankings(warehouse).read(), "cpu_model", "score"
    )
    assert actual == [("A", None), ("B", 2)]


def test_batch_replay_is_idempotent_and_later_duplicates_are_dropped(
    warehouse, feeding
):
    run_stream = feeding(runs.stream_distinct_results, schemas.SCRAPED_RESULTS_SCHEMA)
    with stopped_at(MonthPartitionedTable, "append", after=True):
        run_stream({"cpu_result_id": 1, "batch_id": 1}, {})
    run_stream(
        {"cpu_result_id": 1, "batch_id": 2}, {"cpu_result_id": 1, "cores": 2}, {}
    )
    actual = collect_sorted_tuples(
        warehouse.table(runs.DISTINCT_RUNS_TABLE).read(), "cpu_result_id", "cores"
    )
    assert actual == [(None, None), (1, None), (1, 2)]


def test_live_score_stats_deduplicate_runs_across_batches(spark, warehouse, feeding):
    def collect_stats():
        stats_df = runs.live_score_stats(warehouse)
        return collect_sorted_tuples(
            stats_df, "cpu_model", "data_count", "mean_single_core_score"
        )

    original_conf = spark.conf.getAll
    run_stream = feeding(runs.stream_score_stats, schemas.SCRAPED_RESULTS_SCHEMA)
    with stopped_at(MonthPartitionedTable, "append", after=True):
        run_stream({"single_core_score": 10}, {"cpu_model": "A"})
    with stopped_at(KeyedTable, "upsert", after=True):
        run_stream()
    assert collect_stats() == [(None, 1, 10), ("A", 1, None)]
    run_stream({"single_core_score": 10, "batch_id": 2}, {"single_core_score": 20})
    assert collect_stats() == [(None, 2, 15), ("A", 1, None)]
    assert not list(
        Path(warehouse.path("checkpoints/live_score_stats")).glob("state/*/*")
    )
    assert spark.conf.getAll == original_conf


def test_very_late_result_updates_window_aggregates(warehouse, feeding):
    run_stream = feeding(runs.stream_upload_windows, schemas.RESULTS_SCHEMA)
    run_stream(
        {"uploaded": datetime(2023, 3, 10)}, {"uploaded": datetime(2025, 3, 10)}, {}
    )
    with stopped_at(KeyedTable, "upsert"):
        run_stream({"uploaded": datetime(2023, 3, 11, 23, 59)})
    run_stream()
    counts = collect_sorted_tuples(
        runs.UPLOAD_WINDOWS.read(warehouse), "window_start", "data_count"
    )
    assert str(counts[0][0]) == "2023-03-04"
    assert [count for _, count in counts] == [1, 2, 2, 2, 2, 2, 2, 1] + [1] * 7
    assert (
        "RocksDB"
        in Path(warehouse.path("checkpoints/upload_windows/offsets/0")).read_text()
    )


def test_keyed_table_compaction_drops_superseded_rows_without_changing_reads(
    spark, warehouse
):
    table = warehouse.table("newest", schemas.SYSTEM_NAMES_SCHEMA)
    keyed_table = KeyedTable(table, keys=["system"], order=["system_id"], max_writes=3)
    for rows, expected_count in (
        ([(2, None), (1, "a")], 2),
        ([(1, None)], 3),
        ([(2, None)], 2),
    ):
        keyed_table.upsert(create_df(spark, schemas.SYSTEM_NAMES_SCHEMA, rows))
        assert collect_sorted_tuples(keyed_table.read()) == [(1, "a"), (2, None)]
        assert table.read().count() == expected_count


def test_polling_stream_processes_files_as_they_arrive(warehouse, tmp_path):
    source = Inbox(tmp_path / "inbox", max_files=1, poll_interval="100 milliseconds")
    source.path.mkdir()
    query = runs.stream_distinct_results(warehouse, source)
    try:
        for result_id in (1, 2):
            pq.write_table(
                create_arrow_table(schemas.RUNS_SCHEMA, [{"cpu_result_id": result_id}]),
                tmp_path / "next",
            )
            (tmp_path / "next").rename(source.path / f"{result_id}.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    table = warehouse.table(runs.DISTINCT_RUNS_TABLE)
    assert len(table.paths()) == 2 and collect_sorted_tuples(
        table.read(), "cpu_result_id"
    ) == [(1,), (2,)]


def test_cpu_model_registered_between_runs_is_ingested_in_second_run(
    spark, warehouse, feeding
):
    def make_search_page(run_id):
        return fetch(
            run_id,
            render_listing_page(entry(run_id, model="Z9")),
            search_term="Z9",
            crawl_id=run_id,
        )

    run_stream = feeding(
        pages.stream_results, schemas.SEARCH_PAGES_SCHEMA, as_of="2026-01-01"
    )
    with stopped_at(warehouse.results, "append"):
        run_stream(make_search_page(1))
    with pytest.raises(pages.UnfinishedRunError):
        pages.end_run(warehouse)
    warehouse.model_names.append(
        create_df(spark, schemas.MODEL_NAMES_SCHEMA, [(1, "Z9")])
    )
    run_stream()
    pages.end_run(warehouse)
    run_stream(make_search_page(2))
    assert collect_sorted_tuples(warehouse.results.read(), "cpu_result_id") == [(2,)]
    assert collect_sorted_tuples(
        warehouse.table(pages.DROPPED_SEARCHES_TABLE).read()
    ) == [(1, "Z9")]
