"""Check that every query runs on empty tables and returns its expected schema."""

import tomllib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from chipledger.cli import available_queries
from tests.support.frames import write_tables

EXPECTED_COLUMNS = tomllib.loads(
    (Path(__file__).parent / "support/query_columns.toml").read_text()
)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_and_get_dtypes(query):
        result_df = query(spark.newSession(), data_dir)
        result_df.collect()
        return result_df.dtypes

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_and_get_dtypes, query)
            for name, query in available_queries().items()
        }


@pytest.mark.parametrize("name", sorted(available_queries() | EXPECTED_COLUMNS))
def test_query_returns_expected_schema(outcomes, name):
    assert outcomes[name].result() == [
        tuple(field.split()) for field in EXPECTED_COLUMNS[name].split(",")
    ]
