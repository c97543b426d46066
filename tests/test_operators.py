"""Operator edge cases, tested on small synthetic datasets."""

import random
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from chipledger.operators import (
    batches,
    distributions,
    families,
    frontier,
    statistics,
    watermarks,
)
from chipledger.operators.dimensions import MODELS
from chipledger.queries import comparisons, learned, scores, upkeep
from chipledger.schemas import (
    DETAILS_SCHEMA,
    MODEL_NAMES_SCHEMA,
    RESULTS_SCHEMA,
    SYSTEM_NAMES_SCHEMA,
)
from tests.support.frames import (
    assert_matches_sql,
    create_df,
    get_executed_plan,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)


def runs(runs_by_model):
    """Build result rows from ``{model id: [(run id, single-core score, multi-core score), ...]}``."""
    columns = "cpu_model_id", "cpu_result_id", "single_core_score", "multi_core_score"
    return [
        dict(zip(columns, (model_id, *run)))
        for model_id, model_runs in runs_by_model.items()
        for run in model_runs
    ]


def test_score_report_matches_worked_example(spark, tmp_path):
    results = {
        1: [
            (1, 100, 1000),
            (2, 200, 5000),
            (3, 300, 3000),
            (4, 400, 4000),
            (5, 500, 2000),
        ],
        2: [(6, 100, 1000), (7, 101, 1001)],
        3: [(8, None, 1000), (9, 100, 2000), (10, 200, 3000), (11, 300, 4000)],
        4: [(12, 100, 3000), (13, 100, 1000), (14, 200, 2000), (15, 300, 4000)],
        None: [(16, 100, 1000), (17, 200, 2000), (18, 300, 3000)],
    }
    report_df = scores.score_report(
        spark, write_tables(tmp_path, cpu_model_results=runs(results))
    )
    metrics = product(["mean", "stddev", "median", "trimmed_mean"], ["single", "multi"])
    assert collect_sorted_tuples(
        report_df,
        "cpu_model_id",
        *(f"{stat}_{mode}_core_score" for stat, mode in metrics),
    ) == [
        (None, 200, 2000, 82, 816, 200, 2000, None, None),
        (1, 300, 3000, 141, 1414, 300, 3000, 350, 3500),
        (2, 101, 1001, 1, 1, 100, 1000, None, None),
        (3, 200, 2500, 82, 1118, 200, 2000, 150, 2500),
        (4, 175, 2500, 83, 1118, 100, 2000, 200, 2000),
    ]


def test_trimmed_means_match_sort_based_sql_with_many_ties(spark, tmp_path):
    rng = random.Random(3)
    values = [None, 1, 2]
    runs_by_model = {
        model_id: [rng.choices(values, k=3) for _ in range(rng.randint(1, 3))]
        * rng.randint(1, 2)
        + [rng.choices(values, k=3) for _ in range(rng.randint(0, 3))]
        for model_id in range(3000)
    }
    data_dir = write_tables(tmp_path, cpu_model_results=runs(runs_by_model))
    assert_matches_sql(
        scores.trimmed_means(spark, data_dir), scores.TRIMMED_MEANS_SQL, data_dir
    )


def test_trimmed_means_handle_extreme_int64_scores(spark):
    max_long = 2**63 - 1
    extreme_runs = [
        (1, -max_long, 1),
        (2, 10, 10),
        (3, 11, 11),
        (4, max_long, max_long),
    ]
    rows = runs({1: extreme_runs, 2: [(5, max_long, max_long)] * 4})
    actual_df = statistics.compute_trimmed_means(create_df(spark, RESULTS_SCHEMA, rows))
    assert collect_sorted_tuples(actual_df) == [
        (1, 4, 2, 10.5, 10.5),
        (2, 4, 2, float(max_long), float(max_long)),
    ]


def test_sigma_clipping_keeps_boundary_score_and_stops_after_ten_iterations(spark):
    scores_by_model = {
        1: [2001] * 9 + [2008],
        2: [2001] * 10 + [2008],
        3: [0] * 30 + [10**power for power in range(1, 14)],
        4: [123_456_789_013] * 7,
    }
    rows = runs(
        {
            model_id: [(1, score, 1) for score in values]
            for model_id, values in scores_by_model.items()
        }
    )
    clipped_df = distributions.compute_sigma_clipped_means(
        create_df(spark, RESULTS_SCHEMA, rows)
    )
    actual = collect_sorted_tuples(clipped_df, "cpu_model_id", "kept_count", "rounds")
    assert actual == [(1, 10, 0), (2, 10, 1), (3, 33, 10), (4, 7, 0)]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (scores.score_medians_exact, scores.SCORE_MEDIANS_EXACT_SQL),
        (scores.score_outliers, scores.SCORE_OUTLIERS_SQL),
        (scores.sigma_clipped_means, scores.SIGMA_CLIPPED_MEANS_SQL),
    ],
    ids=["medians", "outliers", "clipping"],
)
def test_statistics_are_exact_when_scores_exceed_window_limit(
    spark, tmp_path, monkeypatch, query, sql
):
    rng = random.Random(5)
    values = [
        None,
        *(rng.randint(-(2**bits), 2**bits) for bits in range(52) for _ in range(3)),
    ]
    runs_by_model = {
        size: [rng.choices(values, k=3) for _ in range(size)] for size in range(1, 60)
    }
    data_dir = write_tables(
        tmp_path, cpu_model_results=runs({**runs_by_model, 0: [[None] * 3]})
    )
    monkeypatch.setattr("chipledger.operators.group_sums.MAX_WINDOW_ROWS", 10)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (comparisons.platform_score_report, comparisons.PLATFORM_SCORE_REPORT_SQL),
        (learned.platform_adjusted_scores, learned.PLATFORM_ADJUSTED_SCORES_SQL),
    ],
    ids=["report", "adjusted"],
)
def test_statistics_are_exact_when_platforms_exceed_window_limit(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr("chipledger.operators.group_sums.MAX_WINDOW_ROWS", 2)
    actual_df = query(spark, odd_dir)
    assert "Window" not in get_executed_plan(actual_df)
    assert_matches_sql(actual_df, sql, odd_dir)


def test_name_matching_finds_exactly_the_pairs_within_edit_distance_one(
    spark, tmp_path
):
    words = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("ab1", repeat=length)
    ]
    data_dir = write_tables(
        tmp_path,
        cpu_model_names=list(enumerate(f"{word}!" for word in words)),
        cpu_model_benchmarks=[
            {"cpu_model": name} for name in [*words[::5], "A-B", "a b", "AB"]
        ],
    )
    actual_df = upkeep.match_unranked_names(spark, data_dir)
    assert_matches_sql(actual_df, upkeep.MATCH_UNRANKED_NAMES_SQL, data_dir)


def test_new_names_get_ids_after_max_id_in_code_point_order(spark):
    existing_df = create_df(spark, MODEL_NAMES_SCHEMA, [(1, "a"), (5, "b")])
    names = ["b", "🐌", "\uffff", "B", "B", None]
    added_df = MODELS.additions(
        create_df(spark, MODEL_NAMES_SCHEMA, [(0, name) for name in names]), existing_df
    )
    assert collect_sorted_tuples(added_df) == [
        (6, None),
        (7, "B"),
        (8, "\uffff"),
        (9, "🐌"),
    ]


@pytest.mark.parametrize(
    ("described", "null_aware", "ignoring_nulls"),
    [([], [None, 1, 2], [1, 2]), ([1], [2], [2]), ([1, None], [], [2])],
)
def test_detail_backlog_handles_null_ids(spark, described, null_aware, ignoring_nulls):
    results_df = create_df(
        spark, RESULTS_SCHEMA, [{"cpu_model_id": model_id} for model_id in (1, 2, None)]
    )
    details_df = create_df(
        spark, DETAILS_SCHEMA, [{"cpu_model_id": model_id} for model_id in described]
    )
    for is_null_aware, expected in ((True, null_aware), (False, ignoring_nulls)):
        backlog_df = frontier.build_detail_backlog(
            results_df, details_df, null_aware=is_null_aware
        )
        assert [
            model_id for model_id, _ in collect_sorted_tuples(backlog_df)
        ] == expected


def test_worklist_positions_do_not_depend_on_the_offset(spark):
    rows = [(3, "c"), (1, "b"), (1, "a"), (2, "ARM"), (4, None), (5, "")]
    names_df = create_df(spark, MODEL_NAMES_SCHEMA, rows)
    watermarks_df = watermarks.compute_model_watermarks(
        names_df, create_df(spark, RESULTS_SCHEMA, []), "2026-01-01"
    )
    since = datetime(2025, 12, 2)
    actual = collect_sorted_tuples(
        watermarks.build_worklist(watermarks_df, offset=1, models_per_commit=2)
    )
    assert actual == [
        (1, 1, "b", since, 0),
        (2, 3, "c", since, 1),
        (3, 5, "", since, 1),
    ]


@pytest.mark.parametrize(
    ("total", "limits", "expected"),
    [
        (3, {"start_page": 0, "end_page": 9}, range(1, 4)),
        (3, {"start_page": 5, "end_page": 9}, []),
        (3, {"end_page": 0}, []),
        (0, {}, []),
        (9, {"start_page": 2, "max_pages": 4}, range(2, 5)),
        (3, {"max_pages": 0}, range(1, 4)),
        (25_000, {"start_page": 7, "max_pages": -1}, range(7, 25_001)),
    ],
)
def test_page_ranges_are_clamped(spark, total, limits, expected):
    pages_df = frontier.explode_page_range(spark.range(1), F.lit(total), **limits)
    assert [page for _, page in collect_sorted_tuples(pages_df)] == list(expected)


def test_union_batches_casts_only_mixed_type_columns_to_string(spark):
    first_df = spark.sql(
        "SELECT 1 AS id, 8 AS cores, NULL AS note, parse_json('9.6') AS free"
    )
    second_df = spark.sql(
        "SELECT parse_json('\"8\"') AS free, 5 AS note, '8 cores' AS cores, 2 AS id"
    )
    third_df = spark.sql("SELECT 3 AS id, CAST(NULL AS INT) AS cores")
    assert collect_sorted_tuples(
        batches.union_batches(first_df, second_df, third_df)
    ) == [
        (1, "8", None, "9.6"),
        (2, "8 cores", 5, "8"),
        (3, None, None, None),
    ]


def test_infers_makers_and_families_from_synthetic_names(spark):
    product_lines = [
        *product(["Smith & Sons", "Acme"], ["Tower", "Slate"]),
        ("Solo", "Box"),
    ]
    expected = {
        " ".join([*line, f"X{serial}"]): line
        for line in product_lines
        for serial in range(9)
    }
    expected |= {
        " ACME  tower\nY1": ("Acme", "Tower"),
        "Acme Prototype": ("Acme", None),
        "Acme": ("Acme", None),
        **dict.fromkeys(["To be filled in", "007", "", None], (None, None)),
    }
    actual = collect_dicts(
        families.infer_system_families(
            create_df(spark, SYSTEM_NAMES_SCHEMA, enumerate(expected))
        )
    )
    assert {row["system"]: (row["maker"], row["family"]) for row in actual} == expected


def test_family_scores_are_normalized_by_cpu_model(spark):
    members_df = spark.createDataFrame(
        [(1, "Acme", "Tower"), (2, "Acme", "Slate"), (3, "Acme", "Slate")],
        "system_id bigint, maker string, family string",
    )
    measurements = [(1, 1, 120), (2, 1, 80), (2, 2, 900), (None, 3, 5)]
    columns = "system_id", "cpu_model_id", "single_core_score"
    results_df = create_df(
        spark, RESULTS_SCHEMA, [dict(zip(columns, run)) for run in measurements]
    )
    output_columns = (
        "family",
        "system_count",
        "model_count",
        "mean_single_core_score",
        "single_vs_expected",
    )
    assert collect_sorted_tuples(
        families.aggregate_family_scores(members_df, results_df), *output_columns
    ) == [
        (None, 0, 1, 5, 1),
        ("Slate", 2, 2, 490, 0.98),
        ("Tower", 1, 1, 120, 1.2),
    ]
