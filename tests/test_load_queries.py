"""End-to-end tests of batch and streaming loads against a pure-Python reference implementation."""

import ast
import json
from collections import Counter
from datetime import datetime, timedelta

import pytest

from chipledger import schemas
from chipledger.queries import details, loads, scores, streams, upkeep
from chipledger.queries.defaults import REPAIRED_MODEL
from tests.support import plain_pages
from tests.support.frames import assert_same_rows, collect_dicts, run_sql, write_tables
from tests.support.plain_warehouse import (
    SECTIONS,
    ReferenceWarehouse,
    add_section_structs,
    add_overview_columns,
    search,
)


@pytest.fixture
def plain(data_dir):
    return ReferenceWarehouse(data_dir)


def read_record(text):
    for parser in (json.loads, ast.literal_eval):
        try:
            value = parser((text or "").strip())
        except (ValueError, SyntaxError):
            continue
        return value if isinstance(value, dict) else None
    return None


def test_sync_model_names(spark, data_dir, plain):
    existing_count = len(plain["cpu_model_names"])
    plain.sync_model_names()
    expected = [
        {**row, "is_new": i >= existing_count}
        for i, row in enumerate(plain["cpu_model_names"])
    ]
    assert_same_rows(loads.sync_model_names(spark, data_dir), expected)


def test_sync_benchmarks(spark, data_dir, plain):
    plain.sync_benchmarks()
    assert_same_rows(
        loads.sync_benchmarks(spark, data_dir), plain["cpu_model_benchmarks"]
    )


def test_sync_results(spark, data_dir, plain):
    plain.sync_results()
    assert_same_rows(loads.sync_results(spark, data_dir), plain.named_results())


def test_sync_results_without_broadcast_joins(spark, odd_dir, no_broadcast):
    reference = ReferenceWarehouse(odd_dir)
    reference.sync_results()
    assert_same_rows(loads.sync_results(spark, odd_dir), reference.named_results())


def test_backfill_results(spark, odd_dir):
    def to_tuple(row):
        return tuple(row[name] for name in schemas.RESULTS_SCHEMA.fieldNames())

    reference = ReferenceWarehouse(odd_dir)
    existing_rows = set(map(to_tuple, reference["cpu_model_results"]))
    reference.load(reference.entries())
    expected = [
        row for row in reference.named_results() if to_tuple(row) not in existing_rows
    ]
    assert_same_rows(loads.backfill_results(spark, odd_dir), expected)


def test_stream_results(spark, odd_dir):
    reference = ReferenceWarehouse(odd_dir)
    reference.sync_results()
    streamed_df = streams.stream_results(spark, odd_dir)
    assert_same_rows(
        streamed_df.drop("cpu_model_id", "system_id"), reference.named_results()
    )


@pytest.mark.parametrize("query", [loads.sync_details, streams.stream_details])
def test_details_from_pages(spark, data_dir, plain, query):
    assert_same_rows(
        query(spark, data_dir),
        [add_overview_columns(row) for row in plain.sync_details()],
    )


def test_load_scraped_details(spark, data_dir, plain):
    numeric_columns = "views", "single_core_score", "multi_core_score"
    cleaned = [
        {
            **row,
            "upload_date": plain_pages.date((row["upload_date"] or "").strip()),
            **{name: plain_pages.number(row[name]) for name in numeric_columns},
            **{
                name: read_record(row[record.column])
                for name, record in SECTIONS.items()
            },
        }
        for row in plain["scraped_details"]
    ]
    expected = [add_overview_columns(add_section_structs(row)) for row in cleaned]
    assert_same_rows(loads.load_scraped_details(spark, data_dir), expected)


def test_unknown_detail_keys(spark, data_dir, plain):
    result_ids_by_label = {}
    for row in plain["scraped_details"]:
        for record in schemas.NESTED_COLUMNS:
            for label in set(read_record(row[record.column]) or {}) - set(
                record.labels
            ):
                result_ids_by_label.setdefault((record.column, label), []).append(
                    row["cpu_result_id"]
                )
    expected = [
        {
            "record_name": name,
            "label": label,
            "row_count": len(ids),
            "first_result_id": min(ids),
        }
        for (name, label), ids in result_ids_by_label.items()
    ]
    assert_same_rows(details.unknown_detail_keys(spark, data_dir), expected)


def test_details_to_json(spark, data_dir, plain):
    def drop_nulls(value):
        if not isinstance(value, dict):
            return value
        return {
            key: drop_nulls(child) for key, child in value.items() if child is not None
        }

    def count_non_null_values(value):
        if isinstance(value, dict):
            return sum(map(count_non_null_values, value.values()))
        return int(value is not None)

    actual = collect_dicts(details.details_to_json(spark, data_dir))
    expected = [{**row, "value_count": 0} for row in plain["cpu_model_details"]]
    for record in schemas.NESTED_COLUMNS:
        for row in actual:
            assert "\\u" not in (row[record.column] or "")
            row[record.column] = json.dumps(json.loads(row[record.column] or "null"))
        for row in expected:
            struct_value = row[record.column]
            values_by_label = struct_value and dict(
                zip(record.labels, struct_value.values())
            )
            row[record.column] = json.dumps(drop_nulls(values_by_label))
            row["value_count"] += count_non_null_values(struct_value)
    assert_same_rows(actual, expected)


def test_stream_model_names(spark, data_dir, plain):
    existing_count = len(plain["cpu_model_names"])
    plain.register(
        "cpu_model", [name for kind, _, name in plain.sightings() if kind == "latest"]
    )
    added_df = streams.stream_model_names(spark, data_dir)
    for column in added_df.columns:
        assert_same_rows(
            added_df.select(column), plain["cpu_model_names"][existing_count:]
        )


def test_stream_benchmark_upserts(spark, data_dir, plain):
    rows = sorted(plain.ranking_rows(), key=lambda row: row["crawl_id"])
    expected = {(row["cpu_model"], row["section"]): row for row in rows}
    assert_same_rows(
        streams.stream_benchmark_upserts(spark, data_dir), list(expected.values())
    )


def test_reload_model_since(spark, data_dir, plain):
    def count_by_day(rows):
        upload_times = [
            row["uploaded"] for row in rows if row["cpu_model"] == REPAIRED_MODEL
        ]
        return Counter(ts and ts.date() for ts in upload_times)

    def is_deleted(row):
        is_recent = (row["uploaded"] or datetime.min) >= datetime(2025, 11, 15)
        return is_recent and row["cpu_model"] == REPAIRED_MODEL

    existing_rows = plain.named_results()
    plain["cpu_model_results"] = [row for row in existing_rows if not is_deleted(row)]
    plain.sync_results()
    counts = {
        "rows_before": count_by_day(existing_rows),
        "rows_deleted": count_by_day(filter(is_deleted, existing_rows)),
        "rows_after": count_by_day(plain.named_results()),
    }
    expected = [
        {
            "upload_day": day,
            **{name: daily_counts[day] for name, daily_counts in counts.items()},
        }
        for day in counts["rows_before"] | counts["rows_after"]
    ]
    assert_same_rows(upkeep.reload_model_since(spark, data_dir), expected)


def test_refresh_all(spark, odd_dir, tmp_path):
    reference = ReferenceWarehouse(odd_dir)
    reference.sync_results()
    reference.sync_details()
    reference.sync_model_names()
    reference.sync_benchmarks()
    expected = run_sql(
        scores.SCORE_REPORT_EXACT_SQL, write_tables(tmp_path, **reference)
    )
    assert_same_rows(loads.refresh_all(spark, odd_dir), expected.to_pylist())


def test_bootstrap_warehouse(spark, data_dir, plain):
    plain.update({name: [] for name in schemas.WAREHOUSE_SCHEMAS})
    plain.sync_model_names()
    plain.sync_benchmarks()
    plain.sync_results()
    ids_with_details = {row["cpu_model_id"] for row in plain.sync_details()}
    benchmark_scores = {
        r["cpu_model"]: r["single_core_score"] for r in plain["cpu_model_benchmarks"]
    }
    expected = []
    for model in plain["cpu_model_names"]:
        runs = [
            r
            for r in plain["cpu_model_results"]
            if r["cpu_model_id"] == model["cpu_model_id"]
        ]
        expected.append(
            {
                **model,
                "result_rows": len(runs),
                "system_count": len({run["system_id"] for run in runs}),
                "last_uploaded": max(
                    filter(None, (run["uploaded"] for run in runs)), default=None
                ),
                "benchmark_single_core_score": benchmark_scores.get(model["cpu_model"]),
                "has_details": model["cpu_model_id"] in ids_with_details,
            }
        )
    assert_same_rows(loads.bootstrap_warehouse(spark, data_dir), expected)


def test_load_landed_pages(spark, odd_dir):
    reference = ReferenceWarehouse(odd_dir)
    reference.sync_results()
    reference.sync_details()
    reference.sync_model_names()
    reference.sync_benchmarks()
    benchmark_scores = {
        r["cpu_model"]: r["single_core_score"]
        for r in reference["cpu_model_benchmarks"]
    }

    def get_distinct_values(table, column, ids):
        return {
            row[column] for row in reference[table] if row["cpu_model_id"] in ids
        } - {None}

    def get_max_value(table, column, ids):
        return max(get_distinct_values(table, column, ids), default=None)

    expected = [
        {
            "cpu_model": name,
            "result_rows": sum(
                row["cpu_model_id"] in ids for row in reference["cpu_model_results"]
            ),
            "system_count": len(
                get_distinct_values("cpu_model_results", "system_id", ids)
            ),
            "last_uploaded": get_max_value("cpu_model_results", "uploaded", ids),
            "detail_result_id": get_max_value(
                "cpu_model_details", "cpu_result_id", ids
            ),
            "benchmark_single_core_score": benchmark_scores.get(name),
        }
        for name, ids in reference.ids_by_name().items()
    ]
    assert_same_rows(loads.load_landed_pages(spark, odd_dir), expected)


def test_stream_successive_crawls(spark, sample_dir):
    reference = ReferenceWarehouse(sample_dir)
    reference.load([])
    search_pages = reference["search_pages"]
    run_times = [datetime(2025, 12, 22), datetime(2026, 1, 1)]
    first_run_searches = {
        search(page) for page in search_pages if page["fetched_at"] < run_times[0]
    }

    def count_by_model_id(table):
        return Counter(row["cpu_model_id"] for row in reference[table])

    runs = []
    for run_number, run_time in enumerate(run_times, start=1):
        reference["search_pages"] = [
            p
            for p in search_pages
            if (search(p) in first_run_searches) == (run_number == 1)
        ]
        reference.default_cutoff = run_time - timedelta(days=30)
        cutoffs, counts_before = reference.cutoffs(), count_by_model_id(
            "cpu_model_results"
        )
        reference.sync_results()
        details_added = Counter(row["cpu_model_id"] for row in reference.sync_details())
        runs.append(
            (
                run_number,
                cutoffs,
                count_by_model_id("cpu_model_results") - counts_before,
                details_added,
            )
        )
        latest_names = [
            name for kind, _, name in reference.sightings() if kind == "latest"
        ]
        reference.register("cpu_model", latest_names)

    expected = [
        {
            "run_number": run_number,
            "cpu_model": name,
            "cutoff": cutoffs.get(name),
            "results_added": sum(results_added[model_id] for model_id in ids),
            "details_added": sum(details_added[model_id] for model_id in ids),
        }
        for run_number, cutoffs, results_added, details_added in runs
        for name, ids in reference.ids_by_name().items()
    ]
    assert_same_rows(streams.stream_successive_crawls(spark, sample_dir), expected)
