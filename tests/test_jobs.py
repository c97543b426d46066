"""Tests for job interruptions, reruns and invalid input. All pages and rows are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chipledger import schemas
from chipledger.plans import (
    benchmarks,
    details,
    names,
    quarantine,
    refresh,
    repairs,
    results,
)
from chipledger.plans.salvage import INCOMPLETE_DOWNLOADS_TABLE, salvage_runs
from chipledger.plans.summaries import merge_increment, read_score_summary
from chipledger.sources import landing
from chipledger.sources.storage import Folder
from chipledger.sources.warehouse import Warehouse
from tests.support.frames import create_df, collect_sorted_tuples, write_tables
from tests.support.site import (
    detail,
    entry,
    fetch,
    render_listing_page,
    ranked,
    ranking,
)
from tests.support.stops import stopped_at

NOW = "2026-01-01"


@pytest.fixture
def holding(spark, tmp_path):
    return lambda **tables: Warehouse(
        spark, write_tables(tmp_path / "stored", **tables)
    )


def read_run_ids(warehouse):
    return [
        run_id
        for (run_id,) in collect_sorted_tuples(
            warehouse.results.read(), "cpu_result_id"
        )
    ]


def test_resumed_load_keeps_cutoffs_and_skips_completed_commits(spark, holding):
    warehouse = holding(cpu_model_names=[(1, "Z8"), (2, "Z8X")])
    # The first search also returns a newer run of the second processor, advancing its watermark.
    page_rows = [
        fetch(
            1, render_listing_page(entry(10, "Dec 25, 2025", "Z8X")), search_term="Z8"
        ),
        fetch(
            2,
            render_listing_page(entry(11, "Dec 10, 2025", "Z8X", "Slate")),
            search_term="Z8X",
        ),
        fetch(3, "<p>Try later</p>", search_term="Z8X", page=2),
    ]
    pages = create_df(spark, schemas.SEARCH_PAGES_SCHEMA, page_rows)
    with stopped_at(warehouse.results, "append", call=2):
        results.sync_results(warehouse, pages, NOW, models_per_commit=1)
    assert read_run_ids(warehouse) == [10]
    remaining = collect_sorted_tuples(
        results.get_remaining_worklist(warehouse, NOW), "cpu_model", "last_uploaded"
    )
    assert remaining == [("Z8X", datetime(2025, 12, 2))]

    warehouse = Warehouse(spark, warehouse.root)
    assert results.sync_results(warehouse, pages, NOW, models_per_commit=1) == 1
    assert read_run_ids(warehouse) == [10, 11]
    assert collect_sorted_tuples(warehouse.system_names.read()) == [
        (1, "Tower"),
        (2, "Slate"),
    ]
    quarantined = collect_sorted_tuples(warehouse.quarantine.read(), "reason", "html")
    assert quarantined == [("no_list", "<p>Try later</p>")]
    assert warehouse.progress("sync_results").load() == {}
    assert len(warehouse.results.paths()) == 2


@pytest.mark.parametrize("after", [False, True])
def test_scraped_results_are_loaded_exactly_once_after_interruption(
    spark, warehouse, after
):
    rows = [{"cpu_result_id": i, "system": f"S{i}", "batch_id": i} for i in (-3, 0, 70)]
    scraped_df = create_df(
        spark, schemas.SCRAPED_RESULTS_SCHEMA, [*rows, {**rows[0], "batch_id": 70}]
    )
    with stopped_at(warehouse.results, "append", call=2, after=after):
        results.load_scraped_results(warehouse, scraped_df, batches_per_commit=2)
    assert warehouse.progress("load_scraped_results").load()["last_batch_id"] == 0

    assert results.load_scraped_results(warehouse, scraped_df) == (0 if after else 1)
    assert read_run_ids(warehouse) == [-3, 0, 70]
    assert collect_sorted_tuples(warehouse.system_names.read()) == [
        (1, "S-3"),
        (2, "S0"),
        (3, "S70"),
    ]
    assert warehouse.progress("load_scraped_results").load() == {}


def test_dedup_rewrites_results_only_when_duplicates_are_possible(spark, holding):
    rows = [{"cpu_result_id": 1}] * 3 + [{"cpu_result_id": 1, "cores": 2}]
    warehouse = holding(cpu_model_results=rows)
    assert results.dedup_results(warehouse) == 2
    paths_before = warehouse.results.paths()
    assert (results.dedup_results(warehouse), warehouse.results.paths()) == (
        0,
        paths_before,
    )
    warehouse.results.append(create_df(spark, schemas.RESULTS_SCHEMA, rows[:1]))
    assert results.dedup_results(warehouse) == 1


def test_delete_removes_only_dated_runs_of_one_unambiguous_model(holding):
    days = [datetime(2025, 6, 15), datetime(2025, 6, 16), datetime(2030, 1, 1), None]
    runs = [(run_id, 1, day) for run_id, day in enumerate(days)] + [
        (9, 2, days[2]),
        (9, None, days[2]),
    ]
    rows = [
        dict(zip(["cpu_result_id", "cpu_model_id", "uploaded"], run)) for run in runs
    ]
    warehouse = holding(
        cpu_model_results=rows, cpu_model_names=[(1, "a"), (2, "b"), (2, "b")]
    )
    with pytest.raises(ValueError, match="not an ISO date"):
        repairs.delete_results_since(warehouse, "a", "2025-06-31")
    outcomes = [
        repairs.delete_results_since(warehouse, name, days[1]) for name in "Abaa"
    ]
    assert [outcome.rows_deleted for outcome in outcomes] == [0, 0, 2, 0]
    assert [outcome.refused for outcome in outcomes] == [False, True, False, False]
    assert read_run_ids(warehouse) == [0, 3, 9, 9]


def test_interrupted_model_id_merge_completes_on_rerun(holding):
    rows = [{"cpu_model_id": model_id} for model_id in (1, 1, 2, 3, None)]
    model_names = [(1, "a"), (2, "a"), (3, "a"), (3, "b")]
    warehouse = holding(
        cpu_model_names=model_names, cpu_model_results=rows, cpu_model_details=rows
    )
    with stopped_at(warehouse.details, "replace"):
        repairs.merge_repeated_model_ids(warehouse)
    assert collect_sorted_tuples(warehouse.model_names.read()) == model_names

    assert [
        repairs.merge_repeated_model_ids(warehouse).row_count for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_tuples(warehouse.model_names.read()) == model_names[1:]
    for table in (warehouse.results, warehouse.details):
        assert collect_sorted_tuples(table.read(), "cpu_model_id") == [
            (None,),
            (2,),
            (2,),
            (2,),
            (3,),
        ]
    assert collect_sorted_tuples(
        warehouse.table(repairs.AMBIGUOUS_IDS_TABLE).read()
    ) == [(3, 2)]


def test_benchmarks_are_unchanged_when_no_crawl_is_valid(spark, holding):
    existing_rows = [("Old", None, None, 1, 2)]
    warehouse = holding(cpu_model_benchmarks=existing_rows)
    page_rows = [fetch(1, ranking([ranked()])), fetch(2, ranking([ranked(score="?")]))]
    pages = create_df(
        spark, schemas.RANKING_PAGES_SCHEMA, [*page_rows, fetch(3, "", crawl_id=2)]
    )
    assert benchmarks.sync_benchmarks(warehouse, pages) is None
    assert collect_sorted_tuples(warehouse.benchmarks.read()) == existing_rows
    validation_rows = collect_sorted_tuples(
        warehouse.table(benchmarks.CRAWL_VALIDATION_TABLE).read()
    )
    assert validation_rows == [(1, 2, 1, 1, False), (2, 1, 0, 0, False)]
    assert collect_sorted_tuples(
        warehouse.quarantine.read(), "crawl_id", "page_id"
    ) == [(1, 2)]


def test_sync_model_names_allows_invalid_scores_but_skips_pages_with_missing_links(
    spark, warehouse
):
    html_pages = [
        ranking([ranked("Kept", "?")]),
        ranking([ranked("Lost", "?"), ranked(None)]),
    ]
    html_pages.append(ranking([ranked("Lost too"), ranked(None)]))
    ranking_pages = create_df(
        spark,
        schemas.RANKING_PAGES_SCHEMA,
        [fetch(*page) for page in enumerate(html_pages)],
    )
    latest_pages = create_df(spark, schemas.LATEST_PAGES_SCHEMA, [fetch(1, None)])
    added_dfs = [
        names.sync_model_names(warehouse, latest_pages, ranking_pages) for _ in range(2)
    ]
    assert [collect_sorted_tuples(df) for df in added_dfs] == [[(1, "Kept")], []]
    quarantined = collect_sorted_tuples(
        warehouse.quarantine.read(), "kind", "page_id", "reason"
    )
    # A page with both errors is quarantined with the first as its reason, as in every other job.
    ranking_errors = [("ranking", 1, "bad_score"), ("ranking", 2, "no_link")]
    assert quarantined == [("latest", 1, "no_html"), *ranking_errors]


def test_strict_validation_fails_on_already_quarantined_pages(spark, warehouse):
    pages = create_df(
        spark, schemas.LATEST_PAGES_SCHEMA, [fetch(1, ""), fetch(2, None)]
    )
    quarantine.quarantine_broken_pages(warehouse, latest=pages)
    with pytest.raises(quarantine.FaultyPagesError):
        quarantine.quarantine_broken_pages(warehouse, strict=True, latest=pages)
    quarantine.quarantine_broken_pages(warehouse, strict=True, latest=pages.dropna())
    assert warehouse.quarantine.read().count() == 1


def test_sync_details_is_idempotent_and_reports_unknown_labels(spark, holding):
    runs = [{"cpu_model_id": model_id, "cpu_result_id": 7} for model_id in (1, None)]
    warehouse = holding(cpu_model_results=runs, cpu_model_details=[{}])
    html = detail(specs=([("Colour", "red")], [("L2 Cache", "1 MB")], []))
    page_rows = [
        fetch(1, html, cpu_result_id=7),
        *(fetch(n, "", cpu_result_id=n) for n in (7, 8)),
    ]
    pages = create_df(spark, schemas.DETAIL_PAGES_SCHEMA, page_rows)

    added_df = details.sync_details(warehouse, pages)
    columns = (
        "cpu_model_id",
        "cpu_info.l2_cache",
        "single_core_benchmarks.hdr.description",
    )
    assert collect_sorted_tuples(added_df, *columns) == [(1, "1 MB", "10.8fps")]
    unknown_labels = collect_sorted_tuples(
        warehouse.table(details.UNKNOWN_LABELS_TABLE).read()
    )
    assert unknown_labels == [("system_info", "Colour", 1, 7)]
    assert collect_sorted_tuples(warehouse.quarantine.read(), "page_id") == [(7,)]

    paths_before = warehouse.details.paths()
    assert details.sync_details(warehouse, pages).isEmpty()
    assert (warehouse.details.read().count(), warehouse.details.paths()) == (
        2,
        paths_before,
    )


def test_strict_load_reports_errors_and_writes_no_details(spark, warehouse):
    record = {"upload_date": "soon", "cpu_info": "{", "memory_info": "{'X': ''}"}
    scraped_df = create_df(
        spark, schemas.SCRAPED_DETAILS_SCHEMA, [{"cpu_result_id": 1, **record}]
    )
    with pytest.raises(details.UnknownLabelsError):
        details.load_scraped_details(warehouse, scraped_df, strict=True)
    unparseable = collect_sorted_tuples(
        warehouse.table(details.UNPARSEABLE_VALUES_TABLE).read()
    )
    assert unparseable == [(1, "cpu_info", "{"), (1, "upload_date", "soon")]
    assert details.load_scraped_details(warehouse, scraped_df.limit(0)).isEmpty()
    assert not warehouse.details.exists()


def test_merge_increment_is_idempotent(spark, warehouse):
    def merge_scores(name, *scores):
        runs = create_df(
            spark,
            schemas.RESULTS_SCHEMA,
            [{"single_core_score": 10**12 + s} for s in scores],
        )
        return merge_increment(warehouse, runs, name)

    assert [
        merge_scores("a", 0, 0),
        merge_scores("b", 2, 2),
        merge_scores("a", 0, 0),
    ] == [True, True, False]
    columns = (
        "data_count",
        "stddev_single_core_score",
        "stddev_multi_core_score",
        "change_kind",
    )
    assert collect_sorted_tuples(read_score_summary(warehouse), *columns) == [
        (4, 1.0, None, "updated")
    ]


def test_interrupted_refresh_resumes_from_failed_job(warehouse, odd_dir):
    jobs = ["sync_benchmarks", "publish_score_report"]
    with pytest.raises(ValueError, match="unknown jobs"):
        refresh.refresh(warehouse, odd_dir, NOW, [*jobs, "mistyped"])
    assert not warehouse.benchmarks.exists()
    with stopped_at(refresh, "publish_score_report"):
        refresh.refresh(warehouse, odd_dir, NOW, jobs)
    assert refresh.refresh(warehouse, odd_dir, NOW, jobs) == jobs[1:]
    assert refresh.refresh(warehouse, odd_dir, NOW, jobs) == jobs


def test_bootstrap_without_pages_creates_five_empty_tables(spark, warehouse, tmp_path):
    refresh.bootstrap(warehouse, write_tables(tmp_path / "pages"), NOW)
    for name, schema in schemas.WAREHOUSE_SCHEMAS.items():
        table_df = spark.read.parquet(*warehouse.table(name).paths())
        assert table_df.schema == schema and table_df.isEmpty()


def test_late_arriving_batch_with_lower_id_is_loaded_after_interruption(
    spark, warehouse
):
    def create_batches(*batch_ids):
        rows = [
            {"cpu_result_id": batch_id, "batch_id": batch_id} for batch_id in batch_ids
        ]
        return create_df(spark, schemas.SCRAPED_RESULTS_SCHEMA, rows)

    with stopped_at(warehouse.results, "append", call=2):
        results.load_scraped_results(
            warehouse, create_batches(70, 71), batches_per_commit=1
        )
    assert results.load_scraped_results(warehouse, create_batches(5, 70, 71)) == 2
    assert read_run_ids(warehouse) == [5, 70, 71]


def test_resumed_load_processes_all_new_pages_with_original_cutoffs(spark, holding):
    warehouse = holding(cpu_model_names=[(1, "Z8"), (2, "Z9")])

    def create_pages(*runs):
        page_rows = [
            fetch(
                i,
                render_listing_page(entry(i, f"Dec {i}, 2025", model)),
                search_term=model,
                crawl_id=i,
            )
            for i, model in runs
        ]
        return create_df(spark, schemas.SEARCH_PAGES_SCHEMA, page_rows)

    with stopped_at(warehouse.results, "append", call=2):
        results.sync_results(
            warehouse, create_pages((25, "Z8"), (26, "Z9")), NOW, models_per_commit=1
        )
    warehouse.model_names.append(
        create_df(spark, schemas.MODEL_NAMES_SCHEMA, [(3, "Z10")])
    )
    results.sync_results(
        warehouse, create_pages((10, "Z8"), (11, "Z10")), NOW, models_per_commit=3
    )
    assert read_run_ids(warehouse) == [10, 11, 25]


def test_interrupted_refresh_reruns_all_jobs_when_pages_or_date_change(
    warehouse, odd_dir, tmp_path
):
    jobs = ["sync_benchmarks", "publish_score_report"]
    new_pages_dir = write_tables(
        tmp_path / "newer", ranking_pages=[fetch(1, ranking([ranked("New")]))]
    )
    for pages_dir, as_of in ((odd_dir, "2026-01-02"), (new_pages_dir, NOW)):
        with stopped_at(refresh, "publish_score_report"):
            refresh.refresh(warehouse, odd_dir, NOW, jobs)
        assert refresh.refresh(warehouse, pages_dir, as_of, jobs) == jobs
    assert collect_sorted_tuples(warehouse.benchmarks.read(), "cpu_model") == [("New",)]


@pytest.fixture
def four_months(spark, warehouse):
    """Write one run per month for model 1 (Feb-Mar) and model 3 (Jan-Apr); return the paths."""
    runs = [(3, month) for month in (1, 2, 3, 4)] + [(1, 2), (1, 3)]
    rows = [
        {"cpu_model_id": model_id, "uploaded": datetime(2025, month, 9)}
        for model_id, month in runs
    ]
    warehouse.model_names.append(
        create_df(spark, schemas.MODEL_NAMES_SCHEMA, [(1, "a"), (3, "b")])
    )
    return set(
        warehouse.results.append(
            create_df(spark, schemas.RESULTS_SCHEMA, rows), distinct=True
        ).paths
    )


def get_rewritten_months(warehouse, paths_before):
    return sorted(
        path.split("part=")[1][:7]
        for path in set(warehouse.results.paths()) - paths_before
    )


def test_interrupted_delete_loses_no_rows_and_rewrites_only_affected_partitions(
    warehouse, four_months
):
    with stopped_at(Folder, "move_in", call=2):
        repairs.delete_results_since(warehouse, "a", "2025-01-01")
    assert (
        collect_sorted_tuples(warehouse.results.read(), "cpu_model_id")
        == [(1,)] + [(3,)] * 4
    )
    assert repairs.delete_results_since(warehouse, "a", "2025-01-01").rows_deleted == 1
    assert collect_sorted_tuples(warehouse.results.read(), "cpu_model_id") == [(3,)] * 4
    assert get_rewritten_months(warehouse, four_months) == ["2025-02", "2025-03"]
    assert warehouse.results.unchecked_months() == []


def test_model_id_merge_rewrites_only_affected_partitions(
    spark, warehouse, four_months
):
    warehouse.model_names.append(
        create_df(spark, schemas.MODEL_NAMES_SCHEMA, [(2, "a")])
    )
    repairs.merge_repeated_model_ids(warehouse)
    assert (
        collect_sorted_tuples(warehouse.results.read(), "cpu_model_id")
        == [(2,)] * 2 + [(3,)] * 4
    )
    affected_months = ["2025-02", "2025-03"]
    assert (
        get_rewritten_months(warehouse, four_months)
        == affected_months
        == warehouse.results.unchecked_months()
    )
    assert not warehouse.details.exists()


def test_landed_pages_of_all_kinds_load_despite_invalid_utf8(spark, holding, tmp_path):
    pages_by_kind = {
        "search": fetch(
            1, render_listing_page(entry(7, system="Café")), search_term="Acme Z8"
        ),
        "latest": fetch(2, render_listing_page(entry(model="Neué")) + "雲"),
        "ranking": fetch(3, ranking([ranked()])),
        "detail": fetch(4, detail(), cpu_result_id=7),
    }
    for kind, page in pages_by_kind.items():
        pages = create_df(
            spark,
            schemas.TABLE_SCHEMAS[f"{kind}_pages"],
            [page, fetch(9, None, crawl_id=2)],
        )
        landing.land_pages(pages, kind, tmp_path / "files")
    # Simulate corruption: one file encoded as Latin-1 and one truncated mid-character.
    (tmp_path / "files/search/1/1.html").write_bytes(
        pages_by_kind["search"]["html"].encode("latin-1")
    )
    (tmp_path / "files/latest/1/2.html").write_bytes(
        pages_by_kind["latest"]["html"].encode()[:-1]
    )

    warehouse = holding(cpu_model_names=[(1, "Acme Z8")])
    refresh.load_landed_pages(warehouse, tmp_path / "files", NOW)
    loaded = collect_sorted_tuples(
        results.named_results(warehouse), "cpu_result_id", "system"
    )
    assert loaded == [(7, "Caf\ufffd")]
    assert collect_sorted_tuples(warehouse.model_names.read()) == [
        (1, "Acme Z8"),
        (2, "Neué"),
    ]
    assert warehouse.details.read().count() == warehouse.benchmarks.read().count() == 1
    assert set(
        collect_sorted_tuples(warehouse.quarantine.read(), "page_id", "reason")
    ) == {(9, "no_html")}


def test_download_truncated_at_any_byte_yields_exactly_its_complete_entries(
    spark, warehouse
):
    entries = [entry(1, system="雲"), entry(2)]
    html = render_listing_page(*entries).encode()
    end_offsets = [
        html.index(entry_html.encode()) + len(entry_html.encode())
        for entry_html in entries
    ]
    pages = create_df(
        spark,
        schemas.SEARCH_PAGES_SCHEMA,
        [fetch(size, "") for size in range(len(html) + 1)],
    )
    truncated_html = F.substring(F.lit(html), 1, F.col("page_id").cast("int")).cast(
        "string"
    )

    recovered_df = salvage_runs(warehouse, pages.withColumn("html", truncated_html))
    assert collect_sorted_tuples(
        recovered_df, "page_id", "pos", "system", "multi_core_score"
    ) == [
        (size, pos, system, 11500)
        for size in range(len(html) + 1)
        for pos, system, end_offset in zip((1, 2), ("雲", "Tower"), end_offsets)
        if end_offset <= size
    ]
    incomplete_pages = collect_sorted_tuples(
        warehouse.table(INCOMPLETE_DOWNLOADS_TABLE).read(), "page_id"
    )
    assert incomplete_pages == [
        (size,) for size in range(end_offsets[-1] + len("</div>"))
    ]
