"""Tests for per-task memory usage during page parsing."""

import weakref

import pyarrow as pa
from pyspark.sql import functions as F

from chipledger.extraction.pages import parse_pages
from chipledger.schemas import LONG, struct


def make_blank_pages(spark, num_pages, page_size):
    return spark.range(num_pages).select(
        F.col("id").alias("page_id"),
        F.rpad(F.col("id").cast("string"), page_size, " ").alias("html"),
    )


def test_live_python_page_objects_are_bounded(spark):
    class WeakReferenceableDict(dict):
        pass

    live_markers = []

    def extract_fields(_page):
        fields = WeakReferenceableDict(held=len(live_markers))
        live_markers.append(None)
        weakref.finalize(fields, live_markers.pop)
        return fields

    parsed_df = parse_pages(
        make_blank_pages(spark, 4000, 10),
        "detail",
        extract_fields,
        struct(held=LONG),
        {},
    )
    assert parsed_df.agg(F.max("held")).first()[0] < 200


def test_html_arrow_batch_size_is_bounded(spark):
    @F.arrow_udf("long")
    def batch_bytes(html: pa.Array) -> pa.Array:
        return pa.array([html.nbytes] * len(html))

    pages_df = make_blank_pages(spark.newSession(), 600, 100_000)
    parsed_df = parse_pages(
        pages_df, "detail", lambda _: {}, struct(n=LONG), {"kept": F.lit(True)}
    )
    assert parsed_df.agg(F.max(batch_bytes("html"))).first()[0] < 5 << 20
