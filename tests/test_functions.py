"""Tests for column functions using synthetic, deliberately malformed text."""

from datetime import UTC, date, datetime, timedelta, timezone
from urllib.parse import quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chipledger.functions import dates, hardware, records, text, urls
from chipledger.schemas import (
    NESTED_SPEC_COLUMNS,
    TEXT,
    NESTED_WORKLOAD_COLUMNS,
    struct,
)
from tests.support import plain_pages
from tests.support.frames import create_df, collect_dicts


@pytest.fixture(scope="module")
def check(spark):
    def assert_cases(function, cases):
        input_df = create_df(spark, struct(text=TEXT), [(case,) for case in cases])
        actual = collect_dicts(
            input_df.select("text", function(F.col("text")).alias("value"))
        )
        assert {row["text"]: row["value"] for row in actual} == cases

    return assert_cases


def as_struct(columns):
    return F.struct(*(column.alias(name) for name, column in columns.items()))


def test_whitespace_handling_matches_python(check):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff"]
    check(text.strip, {f"{c}x{c}": f"{c}x{c}".strip() for c in characters})
    check(lambda c: text.matches(c, text.SPACE), {c: c.isspace() for c in characters})
    check(text.nonblank_lines, {f"a{c}b": f"a{c}b".splitlines() for c in characters})


def test_scores_are_unsigned_and_other_numbers_signed(check):
    invalid_cases = dict.fromkeys(
        ["12.5", "N/A", "", " ", None, "1e3", "١٢", "1 2", str(2**63)]
    )
    check(
        text.parse_score,
        {" 1,234\n": 1234, "-5": None, "+5": None, "007": 7, **invalid_cases},
    )
    check(
        text.clean_integer,
        {" 1,234": 1234, "-5": -5, str(-(2**63)): -(2**63), **invalid_cases},
    )
    check(text.parse_count, {"999999999": 999_999_999, "1000000000": None, "5\n": None})


def test_plain_form_ignores_case_symbols_and_trademarks(check):
    cases = {
        "Acme(R) Z-8(tM)": "acmez8",
        "(t(r)m)": "tm",
        "\u212a8 İ": "8",
        "八核": "",
        None: None,
    }
    check(text.plain_form, cases)


def test_parse_timestamp_supports_all_six_formats(check):
    day = datetime(2024, 3, 5)
    minute = datetime(2024, 3, 5, 16, 30)
    check(
        dates.parse_timestamp,
        {
            **dict.fromkeys(["Mar 5, 2024", "March 05, 2024", "2024-03-05"], day),
            **dict.fromkeys(["March 5 2024 04:30 PM", "2024-03-05 16:30:00"], minute),
            "2024-03-05T16:30:00": minute,
            "September 8 2024 12:15 AM": datetime(2024, 9, 8, 0, 15),
            "May 1 2024 12:15 PM": datetime(2024, 5, 1, 12, 15),
        },
    )


def test_parse_timestamp_returns_null_for_invalid_dates(check):
    with_month_name = [
        "Feb 30, 2023",
        "mar 5, 2024",
        "Sept 5, 2024",
        "Mar 5 2024",
        "Mar 5, 24",
    ]
    with_time = ["Mar 5 2024 04:30 PM", "March 5 2024 13:30 PM", "2024-03-05 24:00:00"]
    numeric = ["2024-3-5", "2024", "2023-02-29", "0000-01-01", "2024-03-05\n"]
    other = ["2024-03-05 16:30:60", "now", "", None]
    check(
        dates.parse_timestamp,
        dict.fromkeys([*with_month_name, *with_time, *numeric, *other]),
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=20, max_size=40))
def test_parse_timestamp_matches_strptime(check, timestamps):
    date_strings = [
        ts.strftime(fmt)
        for ts in timestamps
        for fmt in plain_pages.DATE_FORMATS.values()
    ]
    check(
        dates.parse_timestamp,
        {value: plain_pages.date(value) for value in date_strings},
    )


def test_as_datetime_normalizes_to_utc():
    midnight = datetime(2025, 6, 16)
    utc_plus_8 = midnight.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=8)))
    for moment in (
        "2025-06-16",
        date(2025, 6, 16),
        midnight,
        utc_plus_8,
        utc_plus_8.isoformat(),
    ):
        assert dates.as_datetime(moment) == midnight


@pytest.mark.parametrize("moment", ["2025-02-30", "yesterday", "", None])
def test_as_datetime_rejects_invalid_input(moment):
    with pytest.raises(ValueError, match="not an ISO date"):
        dates.as_datetime(moment)


def test_split_cpu_info_parses_lines_by_position(check):
    cases = {
        " Acme  Z8 \r\n\r\n 2294 MHz\n(8 cores)\nmore": ("Acme  Z8", "2294 MHz", 8),
        "Acme\n(4 cores)": ("Acme", "(4 cores)", None),
        "Acme\n1 MHz\n1 core": ("Acme", "1 MHz", 1),
        "Acme\n1 MHz\n(8)": ("Acme", "1 MHz", None),
        "Acme\n1 MHz\n(8 Cores)": ("Acme", "1 MHz", None),
        " \n ": (None, None, None),
    }
    check(
        lambda c: as_struct(hardware.split_cpu_info(text.nonblank_lines(c))),
        {
            key: dict(zip(["cpu_model", "frequency", "cores"], row))
            for key, row in cases.items()
        },
    )


def test_parse_frequency_cores_ignores_frequency_in_model_name(check):
    check(
        lambda c: as_struct(hardware.parse_frequency_cores(c, F.lit("Z8 @ 9.9 GHz"))),
        {
            "Z8 @ 9.9 GHz (8 cores)": {"frequency": None, "cores": 8},
            "Z8 @ 9.9 GHz 3.2GHz (1 core) 4 GHz": {"frequency": "3.2GHz", "cores": 1},
            "3.2 ghz (8 Cores)": {"frequency": None, "cores": None},
        },
    )


def test_url_encoding_and_result_id_extraction(check):
    terms = [chr(code) for code in range(200)] + ["八核 🐌", "%7E%2A", ""]
    check(urls.encode_term, {term: quote_plus(term) for term in terms})
    check(
        urls.result_id_from_url,
        {"/v6/cpu/12": 12, "/v6/cpu/12/": None, "/v6/cpu/1-a": None},
    )


def test_record_labels_requires_single_complete_object(check):
    malformed = [
        '{"a": "b"} x',
        '{"a": "b"}]',
        '{"a": "b"},',
        '{"a": "b"} {}',
        '{"a": None}',
        '"{}"',
    ]
    valid = {
        '{"a": 1, "a": [2], "b": {"c": 3}}': ["a", "b"],
        " {'\\u00e9': ''}\n": ["é"],
    }
    check(
        records.record_labels,
        {**valid, "{}": [], **dict.fromkeys([*malformed, "", "null"])},
    )


def test_malformed_workload_does_not_affect_other_workloads(check):
    def parse(column, record=NESTED_WORKLOAD_COLUMNS["single"]):
        return records.parse_record(column, records.record_labels(column), record)

    malformed = (
        '{"Clang": "N/A", "HDR": {"score": "1", "extra": []}, "hdr": {"score": "2"}}'
    )
    check(
        lambda c: F.array(parse(c).clang.score, parse(c).hdr.score),
        {malformed: [None, "1"]},
    )
    check(
        lambda c: parse(c, NESTED_SPEC_COLUMNS["memory"]).channels,
        {'{"Channels": 2}': "2"},
    )
