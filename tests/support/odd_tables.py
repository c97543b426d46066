"""Small synthetic versions of all input tables, with deliberately malformed and edge-case data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from chipledger.queries.defaults import REPAIRED_MODEL
from tests.support.site import (
    detail,
    entry,
    fetch,
    render_listing_page,
    ranked,
    ranking,
)

MODEL_NAMES = [
    (1, REPAIRED_MODEL),
    (2, "Acme Z8"),
    (2, "Acme Z8"),
    (3, "Acme(R) Z-8"),
    (4, "Acme Z9"),
    (4, "Acme Z9 Pro"),
    (5, "ARM"),
    (6, "arm"),
    (7, None),
    (8, ""),
    (9, "Acme Z8"),
    (10, None),
    (11, "Äcme\u00a0K *~+ 100%"),
    (12, "Acme Z9"),
    (30, "Acme " + "long " * 40 + "Z1"),
]
SYSTEMS = [
    "007",
    "NULL",
    "",
    None,
    ' a, "b" \\',
    "one\r\ntwo\rthree\n",
    "=2+3",
    "雲🐌" * 900,
]
SYSTEM_NAMES = [*enumerate(SYSTEMS, start=1), (1, "007"), (2, "null"), (12, "007")]
SCORES = [None, -5, 0, 1, 100, 100, 100, 101, 102, 110, 250, 5_000, 123_456_789]
# The second value is a nonexistent local time in the test Spark session's time zone.
TIMES = [
    None,
    datetime(2024, 9, 8),
    datetime(1969, 12, 31, 23),
    datetime(2026, 2, 1, 2, 30, 5),
]


def make_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    results = [_make_result(rng) for _ in range(260)]
    results += rng.choices(results, k=40) + [{}] * 3
    results += [{"cpu_model_id": 20, "cpu_result_id": 900, "single_core_score": 5}] * 4
    results += [{"cpu_model_id": 21, "cpu_result_id": 900}, {"cpu_model_id": 22}]
    results += [
        {"cpu_model_id": 22 + offset, "cpu_result_id": 900 + offset}
        for offset in (1, 2)
    ]
    results += [
        {"cpu_model_id": 30, "uploaded": time, "single_core_score": 9} for time in TIMES
    ]
    results.append(
        (500, "3200 MHz", 8, datetime(2025, 12, 5), "Linux", 2100, 11500, 9, 12)
    )
    return {
        "cpu_model_results": results,
        "cpu_model_names": MODEL_NAMES,
        "system_names": SYSTEM_NAMES,
        "cpu_model_benchmarks": [
            ("Acme Z8", "3.2 GHz", 8, 100, 0),
            ("acme z88", None, None, None, 7),
            ("Acme Z9 Pro", "", 4, 101, None),
            ("ACME Z9", '雲🐌 "x"\n', 4, 1, 1),
            ("Acme " + "long " * 40 + "Z", None, None, 5, 5),
            ("", None, None, 3, 4),
        ],
        "cpu_model_details": _make_details(),
        "scraped_results": _make_scraped_results(rng, results),
        "scraped_details": _make_scraped_details(),
        "search_pages": _make_search_pages(),
        "latest_pages": [
            fetch(
                1,
                render_listing_page(
                    entry(model=None), entry(model=" "), side_bar=entry(model="Side 1")
                ),
            ),
            fetch(2, None, page=2),
            fetch(3, None, page=3),
            fetch(
                4,
                render_listing_page(entry(model="New &\u00a01\r\n1 MHz"), entry()),
                page=3,
            ),
            fetch(5, "", crawl_id=2),
            fetch(6, "\ufeff<p>\r\n🐌\r", crawl_id=2, page=101),
        ],
        "ranking_pages": _make_ranking_pages(),
        "detail_pages": _make_detail_pages(),
    }


def _make_result(rng: random.Random) -> dict:
    day = datetime(2025, 11, 30) - timedelta(
        days=rng.choice([0, 3, 15, 40, 167, 168, 400])
    )
    return {
        "cpu_result_id": rng.choice([None, *range(1, 400)]),
        "frequency": rng.choice([None, "", "3200 MHz", "(8 cores)"]),
        "cores": rng.choice([None, 0, 1, 8, 8]),
        "uploaded": rng.choice([day, day, day, None]),
        "platform": rng.choice([None, "", "Linux", "linux", "Windows"]),
        "single_core_score": rng.choice(SCORES),
        "multi_core_score": rng.choice(SCORES),
        "cpu_model_id": rng.choice([None, 1, 1, 1, 1, 2, 3, 4, 5, 7, 8, 9, 19]),
        "system_id": rng.choice([None, *range(1, 10), 12]),
    }


def _make_scraped_results(rng: random.Random, results: list) -> list[dict]:
    models = dict(MODEL_NAMES)
    systems = dict(SYSTEM_NAMES)
    terms = [
        "Acme Z8",
        "acme z8",
        "Acme  Z8",
        "",
        "a/b=c%20",
        "007",
        "雲" * 200,
        "line\nbreak",
    ]
    runs = [
        {
            **result,
            "cpu_model": models.get(
                result["cpu_model_id"], rng.choice(["New 1", "new 1"])
            ),
            "system": systems.get(
                result["system_id"], rng.choice(["\uffff", "🐌", "Zed"])
            ),
        }
        for result in results[:30] + [_make_result(rng) for _ in range(50)]
    ]
    return [
        {
            **run,
            "search_term": rng.choice(terms),
            "batch_id": rng.choice([-4, 0, 1, 2, 3000]),
        }
        for run in runs + runs[::3] + [{}, {}, {"uploaded": TIMES[1]}]
    ]


def _make_details() -> list[dict]:
    def make_row(
        model_id,
        codename,
        frequency=None,
        size=None,
        topology=None,
        single=None,
        multi=None,
    ):
        return {
            "cpu_result_id": model_id * 150,
            "cpu_model_id": model_id,
            "cpu_codename": codename,
            "system_info": {"model": '雲🐌 "x"\\\n'},
            "cpu_info": {
                "base_frequency": frequency,
                "topology": topology,
                "instruction_sets": size,
            },
            "memory_info": {"size": size},
            "single_core_benchmarks": {
                "hdr": {"score": single},
                "clang": {"description": ""},
            },
            "multi_core_benchmarks": {"hdr": {"score": multi, "description": "1 fps"}},
        }

    rows = [
        make_row(
            1,
            "Birch",
            "3.20 GHz",
            "32GB",
            "1 Processor, 8 Cores, 16 Threads",
            "1,200",
            "\u00a05",
        ),
        make_row(
            1, "Émber", "900MHz", "1.5 TB", "x 2 Cores,  4 Core , 6 Cores", "N/A", "7"
        ),
        make_row(2, None, "3.2 ghz", "8 GB 8", "1234567890 Threads", "0", "7"),
        make_row(3, "birch", "3.2  GHz", "", "2 cores", "10", "1234567890"),
        make_row(4, "Birch", ".5 GHz", "512 MB\n", "", "3", "12"),
    ]
    return [*rows, rows[0], {"cpu_model_id": 77}]


def _make_scraped_details() -> list[dict]:
    records = [
        '{"Size": "8 GB", "Size": "16 GB", "Type": null}',
        "\u00a0{'Size': 'it\\'s', 'size': 'x', 'Col\\u006fur': 'y', 'size': 'z'}\n",
        '{"Size": "8 GB", "Lost": "x"} trailing',
        '{"Size": "8 GB"}, {"Lost": "x"}',
        '{"Size": "8 GB", "Lost": "x"',
        '[{"Size": "8 GB"}]',
        "{}",
        "null",
        "",
        None,
    ]
    dates = [
        " March 5 2024 12:30 AM\n",
        "Feb 30, 2024",
        "2024-09-08 00:30:00",
        "",
        None,
    ]
    numbers = [" 1,234 ", "+7", "-5", "12.5", "9223372036854775808", "٣", None]
    rows = [
        {
            "cpu_result_id": 50 - index,
            "cpu_model_id": index or None,
            "title": " as it is ",
            "upload_date": dates[index % len(dates)],
            "views": numbers[index % len(numbers)],
            "memory_info": record,
            "single_core_benchmarks": '{"HDR": {"score": "1,2"}, "Clang": {}, "New": {}}',
        }
        for index, record in enumerate(records)
    ]
    return rows + rows[:2]


def _make_search_pages() -> list[dict]:
    repaired_model_text = f"{REPAIRED_MODEL}\n\n  3800 MHz\n(1 core)"
    searches = {
        (1, "Acme Z8"): [
            (
                1,
                render_listing_page(
                    entry(600), entry(601, None), labels=["1", " 47 ", "Next 99", "٩٩"]
                ),
            ),
            (
                1,
                render_listing_page(
                    entry(600), entry(None, " "), labels=["4", "1234567890"]
                ),
            ),
            (2, None),
            (
                3,
                render_listing_page(
                    entry(500, "Dec 5, 2025", system="007"), entry(603, "Jan 1, 2020")
                ),
            ),
            (
                3,
                render_listing_page(
                    entry(
                        604, "2025-12-06T01:02:03\nsomeone", model="Acme Z8X\n(4 cores)"
                    )
                ),
            ),
            (5, render_listing_page(entry(605), entry(606), entry(1, "Jan 1, 2020"))),
        ],
        (2, "Acme Z8"): [
            (1, render_listing_page(entry(606), entry(607, "soon"))),
            (2, render_listing_page(entry(608))),
        ],
        (1, REPAIRED_MODEL): [
            (
                1,
                render_listing_page(
                    entry(
                        610,
                        "November 27, 2025",
                        repaired_model_text,
                        single="-5",
                        multi="9" * 19,
                    )
                ),
            ),
            (2, render_listing_page(entry("611-draft"), entry(612, model=None))),
            (2, render_listing_page(entry(612, model=None))),
            (
                4,
                render_listing_page(
                    entry(613, model="", system="", platform=None), side_bar=entry(614)
                ),
            ),
        ],
        (1, "ARM"): [(1, render_listing_page(entry(620), labels=["0"]))],
        (1, "Acme Z9"): [
            (
                1,
                render_listing_page(entry(621, model="X\n1\n(1_0 cores)")).replace(
                    '"', "'"
                ),
            )
        ],
        (1, "Side 1"): [
            (
                1,
                render_listing_page(
                    entry(900, model="Side 1"), entry(622, "Dec 1, 2025")
                ),
            )
        ],
        (1, MODEL_NAMES[12][1]): [
            (1, render_listing_page(labels=["45"])),
            (1, None),
            (3, "<p>Too busy</p>"),
        ],
        (1, ""): [(2, "")],
    }
    pages = [
        (search_key, *page)
        for search_key, fetches in searches.items()
        for page in fetches
    ]
    return [
        fetch(page_id, html, crawl_id=crawl_id, search_term=term, page=page)
        for page_id, ((crawl_id, term), page, html) in enumerate(pages, start=1)
    ]


def _make_ranking_pages() -> list[dict]:
    frequency_in_name_row = ranked("Acme C @ 9.9 GHz", "7", "(1 core)")
    crawls = [
        (1, ranking([ranked(), ranked("Acme Z1")], [ranked(score="9")])),
        (
            2,
            ranking(
                [ranked(score="1"), ranked(None), ranked(" "), frequency_in_name_row]
            ),
        ),
        (
            2,
            ranking(
                [ranked()],
                [ranked(score="9"), ranked("Only multi", None, "2.5\u00a0GHz")],
            ),
        ),
        (3, ranking([ranked("Seen once", "n/a")], other=[ranked("Thrifty")])),
        (3, ranking([ranked("Acme Z1")])),
        (4, ranking(other=[ranked("Thrifty", "junk")])),
        (
            7,
            ranking(
                [ranked("Acme Z1"), frequency_in_name_row],
                [ranked("Acme C @ 9.9 GHz", "-1,0")],
            ),
        ),
        (8, ranking([ranked(None, "")])),
        (9, None),
    ]
    return [
        fetch(page_id, html, crawl_id=crawl_id)
        for page_id, (crawl_id, html) in enumerate(crawls, 1)
    ]


def _make_detail_pages() -> list[dict]:
    specs = (
        [
            ("Model", "a"),
            ("model", ""),
            ("Model", "b<!-- note --> c"),
            ("Three", "x", "y"),
        ],
        [("Codename", "Old"), ("Codename", "New &amp; Hot"), ("Heading",)],
        [],
    )
    single_core_rows = [
        ("HDR", "1"),
        ("HDR", "N/A"),
        ("Novel", "<b>3</b>"),
        ("Heading",),
    ]
    workloads = single_core_rows, [("Clang", "4")]
    metadata = [("Views ", "1"), ("Views", "12.5"), ("Upload Date", "2024-09-08")]
    pages = [
        (900, detail()),
        (900, detail(None, metadata, specs, workloads, scores=["-5"])),
        (900, detail(specs=specs[:2])),
        (901, None),
        (902, detail(workloads=())),
        (999, detail()),
        (999, ""),
    ]
    return [
        fetch(page_id, html, cpu_result_id=result_id)
        for page_id, (result_id, html) in enumerate(pages, start=1)
    ]
