"""Tests for benchmark contamination detection. All questions and names are fictional."""

import re
from unittest import mock

import pytest

from chipledger.llm import decontamination, queries
from chipledger.llm.decontamination import find_contamination
from chipledger.llm.workspace import Workspace
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    TEXTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
)
from tests.support.frames import (
    create_df,
    get_executed_plan,
    read_rows,
    collect_dicts,
    collect_sorted_tuples,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and then meets {}, who has walked twice as far. "
    "How much further than the {} {} of {} did the friend walk that morning?"
)
ITEM = QUESTION_TEMPLATE.format("Mira", "12", "km", "Tobin", "12", "km", "Mira")
SHORT_ITEM = "what is the tallest tree in the old northern wood"
MEAN_TEMPLATE = "What is the mean of {}, {}, {}, {}, {}, {} and {}?"
SERIES_TEMPLATE = "{} {} {} {} {} {} {} {} is a series with which rule?"
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, "too short to tell"),
    (4, " ".join(map(str, range(20)))),
    (None, generate_text("unnumbered", 20)),
    (5, None),
    (6, ""),
    (7, MEAN_TEMPLATE.format(*range(12, 31, 3))),
    (None, SERIES_TEMPLATE.format(1, 1, 2, 3, 5, 8, 13, 21)),
]
# Case name -> (text, expected item ids or None if clean, whether the template values differ).
CASES = {
    **{
        f"after {n} words": (f"{generate_text(n, n)} {SHORT_ITEM}", [2], False)
        for n in range(9)
    },
    "verbatim": (f"{generate_text(1, 50)}\n{ITEM} {generate_text(2, 50)}", [1], False),
    "at the end of a very long text": (
        f"{generate_text(1, 50_000)} {ITEM}",
        [1],
        False,
    ),
    "two items, one twice": (f"{ITEM} {SHORT_ITEM} {ITEM}", [1, 2], False),
    "lower case, no punctuation": (re.sub("[,.?]", "", ITEM.lower()), [1], False),
    "upper case": (ITEM.upper(), [1], False),
    "thirteen words": (" ".join(ITEM.split()[5:18]), [1], False),
    "twelve words": (" ".join(ITEM.split()[5:17]), None, False),
    "other values": (
        QUESTION_TEMPLATE.format("Ødo", "3.5", "feet", "Li", "3.5", "feet", "Ødo"),
        [1],
        True,
    ),
    "spelled out": (
        QUESTION_TEMPLATE.format("Al", "six", "km", "Mira", "six", "km", "Al"),
        [1],
        True,
    ),
    "one value becomes two": (
        QUESTION_TEMPLATE.format("Al", "3", "m", "Li", "4", "ft", "Bo"),
        None,
        False,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Al", "3", "m", "Al", "3", "m", "Al"),
        None,
        False,
    ),
    "a short item": ("it is too short to tell for now, we think", None, False),
    "the same numbers": (BENCHMARK_ITEMS[4][1], [4], False),
    "other numbers": (" ".join(map(str, range(50, 90))), None, False),
    "many other numbers": (MEAN_TEMPLATE.format(*range(40, 47)), [7], True),
    "many other numbers, inside": (
        f"{generate_text(4, 7)} {MEAN_TEMPLATE.format(*range(50, 57))} so",
        [7],
        True,
    ),
    "many other numbers first": (
        SERIES_TEMPLATE.format(4, 4, 8, 12, 20, 32, 52, 84),
        [],
        True,
    ),
    "many numbers, one becomes two": (
        SERIES_TEMPLATE.format(3, 4, 7, 11, 18, 29, 47, 76),
        None,
        False,
    ),
    "many numbers, twelve words": (
        SERIES_TEMPLATE.format("", "", 8, 12, 20, 32, 52, 84),
        None,
        False,
    ),
    "many numbers, another word": (
        MEAN_TEMPLATE.format(*range(40, 47)).replace("and", "or"),
        None,
        False,
    ),
    "an item without an id": (BENCHMARK_ITEMS[5][1], [], False),
    "clean": (generate_text(3, 500), None, False),
}


@pytest.fixture(scope="module", params=[10**6, 0], ids=["broadcast", "shuffled"])
def outcome(spark, request):
    """Return the result rows keyed by text, and the executed plan of each step."""
    docs, expected_texts = make_edge_case_documents(
        spark, [text for text, *_ in CASES.values()]
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    with mock.patch.object(
        Workspace, "save", autospec=True, side_effect=Workspace.save
    ) as save_spy:
        result_df = find_contamination(
            docs, benchmark_df, broadcast_probes=request.param
        )
    rows = collect_dicts(result_df)
    assert sorted(row["doc_id"] for row in rows) == sorted(expected_texts)
    plans = [get_executed_plan(call.args[1]) for call in save_spy.call_args_list]
    return {expected_texts[row["doc_id"]]: row for row in rows}, [
        *plans,
        get_executed_plan(result_df),
    ]


@pytest.mark.parametrize("case", CASES)
def test_reports_expected_contamination(outcome, case):
    text, expected_item_ids, is_reparameterised = CASES[case]
    row = outcome[0][text]
    assert (row["item_ids"] if row["contaminated"] else None) == expected_item_ids
    assert row["reparameterised"] == is_reparameterised


def test_empty_texts_are_clean_and_plans_avoid_python_udfs_and_cross_joins(outcome):
    rows_by_text, plans = outcome
    assert list(rows_by_text[""].values())[1:] == [False, [], 0, False]
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_numeric_texts_do_not_cause_join_explosion(spark):
    def make_numeric_text(index):
        return " ".join(map(str, range(100 * index, 100 * index + 20)))

    docs = create_df(
        spark, TEXTS_SCHEMA, [(i, make_numeric_text(i)) for i in range(30)]
    )
    benchmark_df = create_df(
        spark, BENCHMARK_SCHEMA, [(i, make_numeric_text(i)) for i in range(29, 60)]
    )
    match_counts = []
    original_passages = decontamination._passages

    def record_match_count(matches, min_words):
        match_counts.append(matches.count())
        return original_passages(matches, min_words)

    with mock.patch.object(decontamination, "_passages", record_match_count):
        contaminated_df = find_contamination(docs, benchmark_df).where("contaminated")
    assert collect_sorted_tuples(contaminated_df, "doc_id", "item_ids") == [(29, [29])]
    assert match_counts == [13]


def test_handles_empty_corpus_or_benchmark(spark, no_documents):
    assert (
        collect_dicts(
            find_contamination(
                no_documents, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    result_df = find_contamination(
        create_df(spark, TEXTS_SCHEMA, [(1, ITEM)]),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    assert collect_sorted_tuples(result_df) == [(1, False, [], 0, False)]


def test_query_matches_brute_force_ngram_search(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[start:] for start in range(13))))

    ngrams_by_item = {
        r["item_id"]: extract_ngrams(r["text"])
        for r in read_rows(sample_dir, "benchmark")
    }
    expected = []
    for row in read_rows(sample_dir, "documents"):
        doc_ngrams = extract_ngrams(row["text"])
        expected.append(
            (
                row["doc_id"],
                sorted(
                    item_id
                    for item_id, ngrams in ngrams_by_item.items()
                    if ngrams & doc_ngrams
                ),
            )
        )
    actual = collect_sorted_tuples(
        queries.template_decontamination(spark, sample_dir), "doc_id", "item_ids"
    )
    assert actual == sorted(expected) and any(item_ids for _, item_ids in actual)
