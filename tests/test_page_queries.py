"""Compare queries over fetched pages with a pure-Python reference implementation."""

from collections import Counter
from itertools import groupby
from urllib.parse import quote_plus

import pytest

from chipledger.queries import pages, worklists
from tests.support.frames import assert_same_rows
from tests.support.plain_warehouse import ReferenceWarehouse, search


@pytest.fixture
def plain(data_dir):
    return ReferenceWarehouse(data_dir)


def test_extract_results(spark, data_dir, plain):
    assert_same_rows(pages.extract_results(spark, data_dir), plain.entries())


def test_extract_page_counts(spark, data_dir, plain):
    assert_same_rows(pages.extract_page_counts(spark, data_dir), plain.page_counts())


def test_extract_details(spark, data_dir, plain):
    assert_same_rows(pages.extract_details(spark, data_dir), plain.sound_details())


def test_extract_detail_specs(spark, data_dir, plain):
    expected = [
        {**page, "section": section, "label": label, "value": value}
        for page in plain.sound_details()
        for section in ("system", "cpu", "memory")
        for label, value in page[section].items()
    ]
    assert_same_rows(pages.extract_detail_specs(spark, data_dir), expected)


def test_extract_detail_workloads(spark, data_dir, plain):
    expected = [
        {**page, "section": section, "workload": workload, **values}
        for page in plain.sound_details()
        for section in ("single", "multi")
        for workload, values in page[section].items()
    ]
    assert_same_rows(pages.extract_detail_workloads(spark, data_dir), expected)


def test_extract_rankings(spark, data_dir, plain):
    assert_same_rows(pages.extract_rankings(spark, data_dir), plain.ranking_rows())


def test_discover_model_names(spark, data_dir, plain):
    occurrences = plain.sightings()
    counts = Counter((kind, name) for kind, _, name in occurrences)
    existing_names = {row["cpu_model"] for row in plain["cpu_model_names"]}
    expected = [
        {
            "cpu_model": name,
            "latest_entries": counts["latest", name],
            "ranking_cells": counts["ranking", name],
            "first_seen": min(
                timestamp
                for _, timestamp, seen_name in occurrences
                if seen_name == name
            ),
            "is_new": name not in existing_names,
        }
        for name in {name for _, name in counts}
    ]
    assert_same_rows(pages.discover_model_names(spark, data_dir), expected)


def test_quarantine_broken_pages(spark, data_dir, plain):
    expected = [
        {**page, "kind": kind, "reason": error}
        for kind in ("search", "latest", "ranking", "detail")
        for page, error, *_ in plain.read(kind)
        if error
    ]
    assert_same_rows(pages.quarantine_broken_pages(spark, data_dir), expected)


def test_ranking_crawl_verdicts(spark, data_dir, plain):
    errors_by_crawl = {}
    for page, error, *_ in plain.read("ranking"):
        errors_by_crawl.setdefault(page["crawl_id"], []).append(error)
    row_counts = Counter(row["crawl_id"] for row in plain.ranking_rows())
    expected = [
        {
            "crawl_id": crawl_id,
            "pages": len(page_errors),
            "broken_pages": page_errors.count("no_html")
            + page_errors.count("bad_score"),
            "ranking_rows": row_counts[crawl_id],
            "is_sound": crawl_id in plain.sound_crawls(),
        }
        for crawl_id, page_errors in errors_by_crawl.items()
    ]
    assert_same_rows(pages.ranking_crawl_verdicts(spark, data_dir), expected)


def test_ranking_history(spark, data_dir, plain):
    crawls = plain.sound_crawls()
    next_crawl_ids = dict(zip(crawls, [*crawls, None][1:]))
    expected = []
    for name in {name for rows in crawls.values() for name in rows}:
        scores_by_crawl = {
            crawl_id: (rows[name]["single_core_score"], rows[name]["multi_core_score"])
            for crawl_id, rows in crawls.items()
            if name in rows
        }
        for scores, (*crawl_ids,) in groupby(crawls, scores_by_crawl.get):
            valid_until = next_crawl_ids[crawl_ids[-1]]
            if scores:
                validity = {
                    "from_crawl_id": crawl_ids[0],
                    "until_crawl_id": valid_until,
                }
                expected.append(
                    {
                        **crawls[crawl_ids[0]][name],
                        **validity,
                        "is_current": valid_until is None,
                    }
                )
    assert_same_rows(pages.ranking_history(spark, data_dir), expected)


def test_search_page_frontier(spark, data_dir, plain):
    url_template = "https://scores.example/search?q={}&page={}"
    expected = [
        {
            **row,
            "page": page,
            "url": url_template.format(quote_plus(row["search_term"]), page),
        }
        for row in plain.page_counts()
        for page in range(1, min(row["total_pages"], 30) + 1)
    ]
    assert_same_rows(worklists.search_page_frontier(spark, data_dir), expected)


def test_refetch_missing_pages(spark, data_dir, plain):
    page_counts = {search(row): row["total_pages"] for row in plain.page_counts()}
    last_pages, errors_by_page = {}, {}
    for kind in ("search", "latest"):
        for page, error, _ in plain.read(kind):
            key = kind, page["crawl_id"], page.get("search_term")
            last_page = (
                100
                if kind == "latest"
                else min(page["page"], page_counts.get(search(page), 1))
            )
            last_pages[key] = max(last_page, last_pages.get(key, 0))
            errors_by_page.setdefault((*key, page["page"]), []).append(error)
    required_pages = [
        (*key, page)
        for key, last_page in last_pages.items()
        for page in range(1, last_page + 1)
    ]
    columns = "kind", "crawl_id", "search_term", "page"
    expected = [
        dict(zip(columns, page), attempts=len(errors_by_page.get(page, [])))
        for page in required_pages
        if None not in errors_by_page.get(page, [])
    ]
    assert_same_rows(worklists.refetch_missing_pages(spark, data_dir), expected)


def test_cut_at_watermark(spark, data_dir, plain):
    expected = [entry for entry in plain.judged_entries() if entry["reason"] is None]
    assert_same_rows(worklists.cut_at_watermark(spark, data_dir), expected)


def test_missed_late_results(spark, data_dir, plain):
    entries = sorted(
        plain.judged_entries(), key=lambda entry: (entry["page_id"], entry["pos"])
    )
    accepted = [entry for entry in entries if entry["reason"] is None]
    excluded_ids = {None} | {
        row["cpu_result_id"] for row in accepted + plain["cpu_model_results"]
    }
    first_entry_by_id = {entry["cpu_result_id"]: entry for entry in reversed(entries)}
    expected = [
        entry
        for result_id, entry in first_entry_by_id.items()
        if result_id not in excluded_ids
    ]
    assert_same_rows(worklists.missed_late_results(spark, data_dir), expected)
