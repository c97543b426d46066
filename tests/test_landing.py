"""Tests for landed pages, listed and read either in executor tasks or by Spark's text source."""

import pytest
from pyspark.sql import functions as F

from chipledger import schemas
from chipledger.sources import landing
from tests.support.frames import create_df, collect_sorted_tuples
from tests.support.site import fetch


@pytest.fixture
def pages(spark, tmp_path):
    rows = [
        fetch(i, [None, "", f"<p>{i}é\r\n"][i % 3], crawl_id=i % 4) for i in range(90)
    ]
    pages = create_df(spark, schemas.RANKING_PAGES_SCHEMA, rows)
    landing.land_pages(pages, "ranking", tmp_path)
    (tmp_path / "ranking/1/.5.html").write_text("hidden")
    return pages


def test_driver_does_not_list_html_files(spark, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "_BYTES_AT_ONCE", 12)
    landed_df = landing.read_landed_pages(spark, tmp_path, "ranking")
    assert not any(file.endswith(".html") for file in landed_df.inputFiles())
    assert collect_sorted_tuples(landed_df) == collect_sorted_tuples(pages)


def test_spark_fallback_matches_arrow_reader(spark, pages, tmp_path, monkeypatch):
    files = collect_sorted_tuples(landing.read_landed_files(spark, tmp_path))
    assert not landing.arrow_reaches("elsewhere://host/pages")
    monkeypatch.setattr(landing, "arrow_reaches", lambda _: False)
    assert (
        collect_sorted_tuples(landing.read_landed_files(spark, tmp_path)) == files
        and len(files) == 30
    )
    assert collect_sorted_tuples(
        landing.read_landed_pages(spark, tmp_path, "ranking")
    ) == collect_sorted_tuples(pages)


def test_landing_reads_each_page_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(html):
        read_count.add(1)
        return html

    rows = [fetch(i, [None, "<p>"][i % 2]) for i in range(20)]
    input_df = create_df(spark, schemas.RANKING_PAGES_SCHEMA, rows)
    assert (
        landing.land_pages(
            input_df.withColumn("html", count_reads("html")), "ranking", tmp_path
        )
        == 10
    )
    assert read_count.value == 20
    assert collect_sorted_tuples(
        landing.read_landed_pages(spark, tmp_path, "ranking")
    ) == collect_sorted_tuples(input_df)


def test_landing_empty_input_writes_empty_log(spark, pages, tmp_path):
    assert landing.land_pages(pages.limit(0), "ranking", tmp_path / "none") == 0
    assert landing.read_landed_pages(spark, tmp_path / "none", "ranking").isEmpty()
