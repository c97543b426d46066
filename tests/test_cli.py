"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from chipledger.cli import main
from chipledger.plans.publishing import read_published_report
from chipledger.plans.refresh import REPORT_FOLDER
from chipledger.queries.scores import SCORE_STATS_SQL
from chipledger.sources.warehouse import Warehouse
from tests.support.frames import assert_matches_sql, collect_sorted_tuples


def test_migrate_then_query_warehouse(spark, warehouse, odd_dir, tmp_path, capsys):
    config_path = tmp_path / "tables.json"
    names = ["gone", "cpu_model_results"]
    migrations = [
        {"target": name, "files": {"path": f"{odd_dir}/{name}.parquet"}}
        for name in names
    ]
    config_path.write_text(json.dumps(migrations))
    assert main(["migrate", warehouse.root, str(config_path)]) == 1
    assert "cpu_model_results: copied" in capsys.readouterr().out

    output_path = str(tmp_path / "stats")
    assert main(["query", warehouse.root, "score_stats", "--output", output_path]) == 0
    assert_matches_sql(spark.read.parquet(output_path), SCORE_STATS_SQL, odd_dir)


def test_refresh_runs_only_named_job_with_as_of_timestamp(spark, odd_dir):
    warehouse = Warehouse.branch(spark, odd_dir)
    options = ["--job", "publish_score_report", "--as-of", "2026-03-01T09:00+01:00"]
    assert main(["refresh", warehouse.root, odd_dir, *options]) == 0
    report_df = read_published_report(spark, warehouse.path(REPORT_FOLDER))
    assert set(collect_sorted_tuples(report_df, "last_update")) == {
        ("2026-03-01 16:00:00+08:00",)
    }
    assert not Path(warehouse.results.path.removeprefix("file:")).exists()


def test_rejected_delete_returns_nonzero_exit_code(spark, odd_dir):
    root = Warehouse.branch(spark, odd_dir).root
    assert [
        main(["delete", root, name, "2025-01-01"]) for name in ("ARM", "Acme Z8")
    ] == [0, 1]


def test_missing_table_prints_single_line_error(warehouse, capsys):
    assert main(["query", warehouse.root, "extract_results"]) == 1
    assert (
        capsys.readouterr().err == f"error: no table search_pages in {warehouse.root}\n"
    )


@pytest.mark.parametrize(
    "arguments", [[], ["delete", "w", "ARM", "soon"], ["query", "w", "main"]]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
