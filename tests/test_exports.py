"""Tests that exports and migrations round-trip losslessly and overwrite previous output."""

import csv
import json
from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chipledger import schemas
from chipledger.functions.records import record_to_json
from chipledger.operators.report import LABELS
from chipledger.plans import publishing
from chipledger.plans.migration import Migration, migrate_tables
from chipledger.queries import exports, scores
from chipledger.sources import dumps, landing, sheets
from chipledger.sources.inputs import read_input
from chipledger.sources.legacy import FileSource, JdbcSource
from tests.support import frames
from tests.support.frames import (
    create_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from tests.support.plain_warehouse import ReferenceWarehouse
from tests.support.site import fetch


def read_csv_rows(folder):
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.reader(file)
    return rows


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text(" ,\"'\\\r\n\t#=0\x00é🐌\ufeff", max_size=6), min_size=100, max_size=200
    )
)
def test_sheet_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("sheet") / "cells")
    sheets.write_sheet(
        create_df(spark, schemas.SYSTEM_NAMES_SCHEMA, enumerate(texts)), path
    )
    expected = sorted((str(i), text) for i, text in enumerate(texts))
    assert (
        collect_sorted_tuples(sheets.read_sheet(spark, path), "system_id", "system")
        == expected
    )


def test_multi_file_sheet_preserves_row_order(spark, tmp_path):
    path = str(tmp_path / "sheet")
    with frames.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sheets.write_sheet(
            spark.range(500).orderBy("id", ascending=False).toDF("No."), path
        )
        actual = collect_sorted_tuples(sheets.read_numbered_sheet(spark, path))
    assert len(list(Path(path).glob("*.csv"))) > 1
    assert actual == [(row, str(501 - row)) for row in range(2, 502)]


def test_published_report_matches_score_report_as_strings(spark, odd_dir):
    expected = [
        {
            "sheet_row": row_number,
            **{name: "" if row[name] is None else str(row[name]) for name in LABELS},
            "last_update": "2026-01-01 08:00:00+08:00",
        }
        for row_number, row in enumerate(
            collect_dicts(scores.score_report(spark, odd_dir)), start=2
        )
    ]
    actual = collect_dicts(
        exports.publish_score_report(spark, odd_dir).orderBy("sheet_row")
    )
    assert actual == expected


def test_publish_overwrites_previous_report_and_supports_header(
    spark, warehouse, tmp_path
):
    path = tmp_path / "report"
    first_dir = publishing.publish_score_report(warehouse, path, "2026-01-01")
    assert read_csv_rows(f"{first_dir}/report") == []
    assert read_csv_rows(f"{first_dir}/last_update") == [["2026-01-01 08:00:00+08:00"]]

    warehouse.results.append(create_df(spark, schemas.RESULTS_SCHEMA, [{}]))
    second_dir = publishing.publish_score_report(
        warehouse, path, "2026-01-01 20:00", header=True
    )
    assert second_dir == first_dir
    assert read_csv_rows(f"{second_dir}/report") == [
        list(LABELS.values()),
        [""] * 16 + ["1"],
    ]
    actual = collect_sorted_tuples(
        publishing.read_published_report(spark, path, header=True)
    )
    assert actual == [(2, *[""] * 16, "1", "2026-01-02 04:00:00+08:00")]


def test_monthly_export_drops_stale_partitions(spark, warehouse, tmp_path):
    for upload_times in ([datetime(2025, 1, 1)], [datetime(2025, 3, 31), None]):
        warehouse.results.replace(
            create_df(
                spark, schemas.RESULTS_SCHEMA, [{"uploaded": t} for t in upload_times]
            )
        )
        export_dir = publishing.export_results_by_month(warehouse, tmp_path / "months")
    export_df = publishing.read_monthly_export(spark, tmp_path / "months")
    assert collect_sorted_tuples(export_df, "upload_month") == [
        ("2025-03",),
        ("unknown",),
    ]
    assert spark.read.parquet(f"{export_dir}/upload_month=2025-03").count() == 1
    assert (
        export_dir == f"{tmp_path}/months/current"
        and spark.read.parquet(export_dir).count() == 2
    )
    duckdb_rows = duckdb.sql(
        f"SELECT upload_month FROM '{export_dir}/**/*.parquet' ORDER BY 1"
    ).fetchall()
    assert duckdb_rows == [("2025-03",), ("unknown",)]


def test_failed_export_preserves_previous_output(spark, tmp_path):
    dumps.dump_json(spark.range(1), tmp_path)
    with pytest.raises(Exception, match="is not true"):
        dumps.dump_json(spark.range(3).where("assert_true(id < 2) IS NULL"), tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["current"]
    assert collect_sorted_tuples(spark.read.json(f"{tmp_path}/current")) == [(0,)]


def test_search_partitions_are_unique_on_case_insensitive_filesystems(spark, tmp_path):
    terms = ["Acme Z8", "acme z8", "Acme_Z8", "../up", "", "雲" * 300]
    for batch in (["old"], terms):
        runs_df = create_df(
            spark,
            schemas.SCRAPED_RESULTS_SCHEMA,
            [{"search_term": term} for term in batch],
        )
        dumps.dump_runs_by_search(runs_df, tmp_path)
    partition_dirs = list(tmp_path.glob("current/runs/search=*"))
    assert len({path.name.lower() for path in partition_dirs}) == len(terms)
    assert read_csv_rows(partition_dirs[0]) == [
        schemas.RUNS_SCHEMA.fieldNames(),
        [""] * 9,
    ]
    actual = collect_sorted_tuples(
        dumps.read_runs_by_search(spark, tmp_path), "search_term"
    )
    assert [term for (term,) in actual] == sorted(terms)


def test_json_dump_writes_explicit_nulls_and_rejects_malformed_records(spark, tmp_path):
    row = dict(zip(schemas.BENCHMARKS_SCHEMA.fieldNames(), ["雲🐌", "", 8, None, 1]))
    for rows in ([("old", None, 1, 2, 3)], [row]):
        dumps.dump_json(create_df(spark, schemas.BENCHMARKS_SCHEMA, rows), tmp_path)
    assert spark.read.json(f"{tmp_path}/current", recursiveFileLookup=True).count() == 1
    json_text = "".join(
        path.read_text(encoding="utf-8") for path in tmp_path.glob("current/*.json")
    )
    assert json.loads(json_text) == row and "雲🐌" in json_text
    (tmp_path / "current" / "damaged.json").write_text('{"cores": "made-up damage')
    with pytest.raises(Exception, match="damaged.json"):
        dumps.read_json_dump(spark, tmp_path, schemas.BENCHMARKS_SCHEMA).collect()


def test_landed_files_preserve_html_bytes(spark, tmp_path):
    html = "\ufeff<p>é\r\n\r"
    root = tmp_path / "saved pages"
    pages_df = create_df(
        spark,
        schemas.RANKING_PAGES_SCHEMA,
        [fetch(7, html), fetch(8, ""), fetch(9, None)],
    )
    assert [
        landing.land_pages(pages_df, kind, root) for kind in ("latest", "ranking")
    ] == [2, 2]
    assert (root / "ranking/1/7.html").read_bytes() == html.encode()
    assert collect_sorted_tuples(landing.read_landed_files(spark, root, "ranking")) == [
        ("ranking", 7, 1, html)
    ]


def test_land_pages_round_trips_and_is_idempotent(spark, tmp_path):
    terms = ["", " a/b ", "A%2Fb", '"雲"\n\\', "x" * 5000]
    rows = [
        fetch(i, [None, "", "<p>"][i % 3], search_term=term)
        for i, term in enumerate(terms)
    ]
    rows[0]["fetched_at"] = datetime(2025, 9, 7, 0, 30, 0, 123456)
    pages_df = create_df(spark, schemas.SEARCH_PAGES_SCHEMA, rows)
    for _ in range(2):
        landing.land_pages(pages_df, "search", tmp_path)
    actual_df = landing.read_landed_pages(spark, tmp_path, "search")
    assert actual_df.dtypes == pages_df.dtypes and collect_sorted_tuples(
        actual_df
    ) == collect_sorted_tuples(pages_df)


def test_empty_landing_directory_returns_empty_dataframe(spark, tmp_path):
    assert landing.read_landed_files(spark, tmp_path).isEmpty()


def test_empty_and_failing_sources_leave_targets_unchanged(spark, warehouse, tmp_path):
    legacy_dir = write_tables(
        tmp_path / "old", system_names=[(1, "a"), (1, "a"), (2, None)]
    )
    source = FileSource(f"{legacy_dir}/system_names.parquet")
    cases = [
        (FileSource(tmp_path / "missing"), None),
        (source, "system_id > 5"),
        (source, "assert_true(system_id < 2) IS NULL"),
        (source, "system_id = 1"),
    ]
    targets = [warehouse.table(f"target_{i}") for i in range(len(cases))]
    for target in targets:
        target.append(create_df(spark, schemas.SYSTEM_NAMES_SCHEMA, [(9, "stale")]))
    outcomes = migrate_tables(
        Migration(s, t, predicate) for (s, predicate), t in zip(cases, targets)
    )
    assert [outcome.status for outcome in outcomes] == [
        "failed",
        "empty",
        "failed",
        "copied",
    ]
    assert "missing" in outcomes[0].error
    assert [collect_sorted_tuples(t.read()) for t in targets] == [
        [(9, "stale")]
    ] * 3 + [[(1, "a")] * 2]


def test_migration_fails_on_unexpected_source_column(spark, warehouse, tmp_path):
    spark.sql("SELECT 1L AS system_id, 'a' AS system, 'b' AS note").write.json(
        f"{tmp_path}/old"
    )
    source = FileSource(tmp_path / "old", "json")
    (outcome,) = migrate_tables([Migration(source, warehouse.system_names)])
    assert outcome.status == "failed" and "note" in outcome.error


def test_jdbc_source_partitions_reads_and_preserves_null_keys(
    spark, warehouse, tmp_path
):
    # Derby ships with Spark and runs embedded in its JVM here, so no server or port is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:legacy;create=true"
    rows = [(None, 0), *((i, i % 2) for i in range(20))]
    legacy_df = spark.createDataFrame(rows, "RUN bigint, CORES bigint")
    legacy_df.write.jdbc(url, "runs")
    legacy_df.limit(0).write.jdbc(url, "no_runs")

    sources = [
        JdbcSource(url, name, "RUN", connections=3)
        for name in ("runs", "no_runs", "gone")
    ]
    assert sources[0].read(spark).rdd.getNumPartitions() == 3
    # Only the first of these predicates is valid in the database's SQL dialect.
    for predicate in ("RUN >= 13", "`RUN` >= 13L", F.col("RUN") >= 13):
        partition_counts_df = (
            sources[0].read(spark, predicate).groupBy(F.spark_partition_id()).count()
        )
        assert collect_sorted_tuples(partition_counts_df, "count") == [(2,), (2,), (3,)]
    target = warehouse.table("runs")
    outcomes = migrate_tables(
        Migration(source, target, "CORES = 0") for source in sources
    )
    assert [outcome.status for outcome in outcomes] == ["copied", "empty", "failed"]
    assert collect_sorted_tuples(target.read()) == [row for row in rows if row[1] == 0]


def test_migration_parses_json_detail_columns_into_structs(
    spark, warehouse, data_dir, tmp_path
):
    sparse_row = {
        "cpu_info": {},
        "memory_info": {"size": ""},
        "multi_core_benchmarks": {"hdr": {}},
    }
    details_df = read_input(spark, data_dir, "cpu_model_details")
    nested_df = details_df.union(
        create_df(spark, schemas.DETAILS_SCHEMA, [sparse_row, {}])
    )
    json_df = nested_df.withColumns(
        {nested.column: record_to_json(nested) for nested in schemas.NESTED_COLUMNS}
    )
    json_df.toDF(*map(str.upper, json_df.columns)).write.parquet(f"{tmp_path}/sound")
    json_df.withColumn("cpu_info", F.lit('{"Name": "made-up damage')).write.parquet(
        f"{tmp_path}/cut"
    )

    sources = [FileSource(tmp_path / name) for name in ("sound", "cut")]
    copied, failed = migrate_tables(
        Migration(source, warehouse.details) for source in sources
    )
    assert (copied.status, failed.status) == (
        "copied",
        "failed",
    ) and "cpu_info" in failed.error
    assert sorted(map(str, collect_dicts(warehouse.details.read()))) == sorted(
        map(str, collect_dicts(nested_df))
    )


def test_republish_reports_changes_per_cpu_model(spark, odd_dir, tmp_path):
    def get_report_rows_by_model(input_dir):
        rows = {}
        for row in run_sql(scores.SCORE_REPORT_EXACT_SQL, input_dir).to_pylist():
            cells = [
                "" if row[n] is None else str(row[n])
                for n in LABELS
                if "median" not in n
            ]
            rows.setdefault(row["cpu_model"] or "", []).append(
                (row["data_count"], cells)
            )
        return rows

    reference = ReferenceWarehouse(odd_dir)
    reference.load(reference["scraped_results"])
    before = get_report_rows_by_model(odd_dir)
    after = get_report_rows_by_model(write_tables(tmp_path, **reference))
    expected = []
    for name in sorted(before | after):
        old, new = (sorted(rows.get(name, [])) for rows in (before, after))
        change_type = (
            ("unchanged" if old == new else "changed" if new else "removed")
            if old
            else "added"
        )
        run_counts = [sum(count for count, _ in rows) for rows in (old, new)]
        expected.append(
            (
                name,
                len(old),
                len(new),
                *run_counts,
                change_type,
                "2026-01-01 08:00:00+08:00",
            )
        )
    assert (
        collect_sorted_tuples(exports.republish_score_report(spark, odd_dir))
        == expected
    )
