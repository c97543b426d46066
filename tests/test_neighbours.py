"""Tests of nearest-neighbour search for processors and dated runs against brute-force results."""

import math
import random
import re
from datetime import datetime

import pytest

from chipledger import schemas
from chipledger.operators import neighbours
from chipledger.queries import comparisons, scores, upkeep
from tests.support.frames import (
    assert_matches_sql,
    get_executed_plan,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def assert_nearest_neighbours(spark, data_dir):
    points = {}
    for row in run_sql(scores.SCORE_MEDIANS_EXACT_SQL, data_dir).to_pylist():
        medians = [
            row[f"median_{score}"] or 0 for score in schemas.SCORE_COLUMNS.values()
        ]
        if row["cpu_model_id"] is not None and min(medians) > 0:
            points[row["cpu_model_id"]] = [math.log(median) for median in medians]
    expected = [
        (model_id, rank, pytest.approx(distance, abs=1e-12))
        for model_id, point in sorted(points.items())
        for rank, distance in enumerate(
            sorted(math.dist(point, p) for p in points.values())[:6]
        )
        if rank
    ]
    actual = collect_sorted_tuples(comparisons.similar_processors(spark, data_dir))
    assert [
        (model_id, rank, distance) for model_id, rank, _, distance in actual
    ] == expected
    assert [
        (a, rank, math.dist(points[a], points[b])) for a, rank, b, _ in actual
    ] == expected
    assert len({(a, b) for a, _, b, _ in actual if a != b}) == len(actual)


def test_similar_processors(spark, data_dir):
    assert_nearest_neighbours(spark, data_dir)


@pytest.mark.parametrize("models", [3, 400])
def test_handles_duplicate_points_clusters_and_outliers(
    spark, tmp_path, no_broadcast, models
):
    rng = random.Random(1)
    score_pairs = [(1, 1), (2**62, 5), (2**62 + 1, 5), *[(700, 700)] * 150]
    score_pairs += [(rng.randint(2000, 2030), rng.randint(1, 9000)) for _ in range(250)]
    columns = ["cpu_model_id", *schemas.SCORE_COLUMNS.values()]
    rows = [
        dict(zip(columns, (model_id, *pair)))
        for model_id, pair in enumerate(score_pairs[:models])
    ]
    assert_nearest_neighbours(spark, write_tables(tmp_path, cpu_model_results=rows))


def test_exploded_grids_are_not_broadcast(spark):
    models = spark.range(1, 200).selectExpr(
        "id AS cpu_model_id", "ln(id) AS x", "id % 7 / 2 AS y"
    )
    plan = get_executed_plan(neighbours._find_nearest_neighbours(models, 6))
    assert not re.search(r"BroadcastHashJoin .* (Inner|LeftSemi)", plan)


def test_neighbour_lists_are_not_broadcast(spark):
    results = spark.range(1, 200).selectExpr(
        "id AS cpu_model_id",
        "id AS single_core_score",
        "id % 7 + 1 AS multi_core_score",
    )
    plan = get_executed_plan(neighbours.find_similar_processors(results))
    assert not re.search(r"BroadcastHashJoin .* Inner", plan)


def test_small_input_is_exploded_across_multiple_partitions(spark, monkeypatch):
    original_lookup = neighbours.lookup
    partition_counts = []

    def lookup_spy(df, *args, **kwargs):
        partition_counts.append(
            df.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(neighbours, "lookup", lookup_spy)
    models = spark.range(1, 200).selectExpr(
        "id AS cpu_model_id", "ln(id) AS x", "id % 7 / 2 AS y"
    )
    neighbours._find_nearest_neighbours(models, 6)
    assert min(partition_counts) > 1


def test_finds_dated_neighbours_across_any_id_gap(spark, tmp_path):
    rng = random.Random(2)
    powers = [sign * 2**bits for sign in (-1, 1) for bits in range(0, 63, 8)]
    boundary_ids = [power + offset for power in powers for offset in (-1, 0)]
    days = [None, None, None, datetime(2025, 1, 1), datetime(2025, 1, 2)]
    rows = [
        {"cpu_result_id": run_id, "uploaded": rng.choice(days)}
        for run_id in boundary_ids
    ]
    rows += [
        {"cpu_result_id": run_id}
        for run_id in (-(2**63), 2**63 - 1, None, *boundary_ids)
    ]
    data_dir = write_tables(tmp_path, cpu_model_results=rows)
    actual = upkeep.date_undated_results(spark, data_dir)
    assert_matches_sql(actual, upkeep.DATE_UNDATED_RESULTS_SQL, data_dir)
