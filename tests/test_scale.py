"""Scalability tests for large, skewed tables: partition balance and query plan efficiency."""

import random
import re
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from chipledger import schemas
from chipledger.operators.components import find_connected_components
from chipledger.operators.joins import lookup
from chipledger.operators.numbering import number_rows
from chipledger.operators.sizes import repartition_for_explode
from chipledger.operators.statistics import rank_scores
from chipledger.plans.results import append_new_results
from chipledger.queries import (
    comparisons,
    details,
    estimates,
    pages,
    scores,
    upkeep,
    worklists,
)
from chipledger.schemas import LONG, TEXT, struct
from chipledger.sources.inputs import read_input
from tests.support.frames import (
    create_df,
    get_executed_plan,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture
def twelve_partitions(spark):
    conf = {"spark.sql.shuffle.partitions": "12", "spark.sql.adaptive.enabled": "false"}
    with settings(spark, conf):
        yield


def make_skewed_df(spark, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(0, 24_000, numPartitions=24).select(key.alias("key"))


def largest_partition_fraction(df, partition_expr):
    sizes = [
        size
        for _, size in df.select(partition_expr.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, no_broadcast, how, match_nulls):
    keys = [1] * 30 + [None] * 30 + [9] * 30 + [2, 3]
    df = create_df(
        spark, struct(key=LONG, at=LONG), [(key, i) for i, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark, struct(key=LONG, name=TEXT), [(1, "a"), (1, "b"), (None, "c"), (2, "d")]
    )
    condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    actual_df = lookup(
        df.repartition(4, "at"), lookup_df, "key", how, match_nulls=match_nulls
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(
        df.join(lookup_df, condition, how).drop(lookup_df.key)
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_distributes_hot_key_across_partitions(
    spark, no_broadcast, twelve_partitions, hot_key
):
    lookup_df = spark.range(24_000).select(F.col("id").alias("key"), "id")
    joined_df = lookup(make_skewed_df(spark, hot_key), lookup_df, "key")
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert largest_partition_fraction(joined_df, F.spark_partition_id()) < 0.2


def test_lookup_distributes_hot_key_from_single_input_partition(
    spark, no_broadcast, twelve_partitions
):
    df = spark.range(0, 24_000, numPartitions=1).withColumn("key", F.col("id") % 2)
    joined_df = lookup(df, spark.range(2).toDF("key"), "key")
    assert largest_partition_fraction(joined_df, F.spark_partition_id()) < 0.2


def test_number_rows_distributes_duplicates_across_partitions(spark, twelve_partitions):
    numbered_df = number_rows(make_skewed_df(spark, None), ["key"], "place", start=5)
    expected = list(enumerate([None] * 12_000 + list(range(1, 24_000, 2)), start=5))
    assert collect_sorted_tuples(numbered_df, "place", "key") == expected
    assert largest_partition_fraction(numbered_df, F.input_file_name()) < 0.2


def test_number_rows_handles_empty_partitions(spark, twelve_partitions):
    assert collect_sorted_tuples(
        number_rows(spark.range(2), [F.desc("id")], "place")
    ) == [(0, 2), (1, 1)]
    assert collect_sorted_tuples(number_rows(spark.range(0), ["id"], "place")) == []


def test_repartition_for_explode_preserves_parallelism_after_small_aggregation(spark):
    small_df = spark.range(1000).select((F.col("id") % 100).alias("key")).distinct()
    assert (
        largest_partition_fraction(
            repartition_for_explode(small_df), F.spark_partition_id()
        )
        < 0.5
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(1).sample(range(100), 100)
    pairs = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600))]
    edges_df = create_df(
        spark, struct(high=LONG, low=LONG), [(max(p), min(p)) for p in pairs * 2]
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 600), 999]
    ]
    assert collect_sorted_tuples(find_connected_components(edges_df)) == expected


def test_score_report_scans_five_result_columns_once_without_window(spark, sample_dir):
    plan = get_executed_plan(scores.score_report(spark, sample_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)]", plan)
    assert [len(columns.split(",")) for columns in scans if "uploaded" in columns] == [
        5
    ]
    assert "Window" not in plan
    assert "cpu_info" not in plan


def test_top_systems_are_limited_before_the_shuffle(spark, sample_dir):
    plan = get_executed_plan(comparisons.top_systems_per_model(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def count_scanned_rows(plan, column):
    """Return the total output row count of the executed Parquet scans that read ``column``."""
    if (
        plan.nodeName().startswith("Scan parquet")
        and column in plan.schema().fieldNames()
    ):
        return plan.metrics().apply("numOutputRows").value()
    children = plan.children()
    return sum(
        count_scanned_rows(children.apply(i), column) for i in range(children.size())
    )


def test_append_new_results_prunes_unaffected_month_partitions(
    spark, warehouse, twelve_partitions
):
    timestamps = [
        None,
        *(datetime(year, month, 5) for year in (2024, 2025) for month in range(1, 13)),
    ]
    existing_rows = [
        {"cpu_result_id": result_id, "uploaded": ts}
        for result_id in range(10)
        for ts in timestamps
    ]
    warehouse.results.append(create_df(spark, schemas.RESULTS_SCHEMA, existing_rows))
    incoming_timestamps = [
        datetime(2025, 12, 30),
        datetime(2025, 12, 31),
        datetime(2024, 2, 1),
        None,
    ]
    runs_df = create_df(
        spark, schemas.RUNS_SCHEMA, [{"uploaded": ts} for ts in incoming_timestamps]
    )

    with mock.patch.object(warehouse.results, "append") as mock_append:
        append_new_results(warehouse, runs_df)
    (appended_df,) = mock_append.call_args.args
    assert len(appended_df.collect()) == 4
    assert (
        count_scanned_rows(appended_df._jdf.queryExecution().executedPlan(), "uploaded")
        == 3 * 10
    )


def test_rank_scores_hot_key_path_matches_window_path(spark, odd_dir):
    results_df = read_input(spark, odd_dir, "cpu_model_results")
    windowed_df = rank_scores(results_df)
    assert (
        get_executed_plan(windowed_df).count("Exchange") == 1
        and len(windowed_df.inputFiles()) == 1
    )
    assert collect_sorted_tuples(
        rank_scores(results_df, max_window_rows=4)
    ) == collect_sorted_tuples(windowed_df)


@pytest.mark.parametrize(
    "query",
    [
        pages.extract_results,
        pages.extract_rankings,
        pages.extract_details,
        pages.extract_detail_specs,
    ],
)
def test_html_is_parsed_once(spark, sample_dir, query):
    assert (
        get_executed_plan(query(spark, sample_dir).where("page_id > 0")).count(
            "EvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        scores.score_report_exact,
        scores.sigma_clipped_means,
        comparisons.generation_report,
        details.unknown_detail_keys,
        estimates.score_percentiles_approx,
        upkeep.match_unranked_names,
        upkeep.warehouse_integrity_audit,
        worklists.detail_backlog,
        worklists.model_watermarks,
    ],
)
def test_analytical_queries_avoid_python_udfs_and_force_only_bounded_hot_key_broadcasts(
    spark, sample_dir, no_broadcast, query
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian|Python|MapIn", plan)
    assert plan.count("BroadcastExchange") == len(
        re.findall(r"FileScan parquet \[.*_pieces", plan)
    )
