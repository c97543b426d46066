"""Tests for dumps partitioned by search, using task-side Arrow I/O or Spark's CSV source."""

from datetime import datetime

import pytest

from chipledger import schemas
from chipledger.sources import dumps
from tests.support.frames import create_df, collect_sorted_tuples


@pytest.fixture
def runs(spark):
    system_names = [
        "a\rb",
        "\r",
        "a\r\nb\n",
        ' "x", ',
        "\\",
        "\x00",
        "\uffff雲",
        "x" * 200_000,
        None,
    ]
    rows = [
        {"cpu_result_id": i, "system": name, "search_term": ["a", "", None][i % 3]}
        for i, name in enumerate(system_names)
    ]
    rows[0]["uploaded"] = datetime(2025, 9, 7, 0, 30, 0, 123456)
    return create_df(spark, schemas.SCRAPED_RESULTS_SCHEMA, rows * 2).drop("batch_id")


def test_driver_does_not_list_run_files(spark, runs, tmp_path):
    dumps.dump_runs_by_search(runs, tmp_path)
    input_files = dumps.read_runs_by_search(spark, tmp_path).inputFiles()
    assert all("/terms/" in file for file in input_files)


@pytest.mark.parametrize("writes, reads", [(True, True), (True, False), (False, True)])
def test_dump_round_trips_between_arrow_and_spark_io(
    spark, runs, tmp_path, monkeypatch, writes, reads
):
    monkeypatch.setattr(dumps, "arrow_reaches", lambda _: writes)
    dumps.dump_runs_by_search(runs, tmp_path)
    monkeypatch.setattr(dumps, "arrow_reaches", lambda _: reads)
    actual_df = dumps.read_runs_by_search(spark, tmp_path)
    assert actual_df.dtypes == runs.dtypes and collect_sorted_tuples(
        actual_df
    ) == collect_sorted_tuples(runs)


@pytest.mark.parametrize("row, error", [("1,2", "2 cells"), ("x,,,,,,,,", "malformed")])
def test_malformed_row_raises(spark, runs, tmp_path, row, error):
    dumps.dump_runs_by_search(runs, tmp_path)
    # Simulate corruption: a row with too few fields or a non-numeric id.
    (next(tmp_path.glob("current/runs/search=*")) / "more.csv").write_text(
        f"header\n{row}\n"
    )
    with pytest.raises(Exception, match=error):
        dumps.read_runs_by_search(spark, tmp_path).collect()
