"""Fuzzy matching and entity resolution for processor names and ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.functions.text import plain_form
from chipledger.operators.components import find_connected_components
from chipledger.operators.joins import distinct_except, lookup
from chipledger.operators.sizes import repartition_for_explode
from chipledger.operators.statistics import MODEL_KEY

# Longer keys are hashed before the shuffle, keeping a name's total key size linear in its length.
_MAX_UNHASHED_KEY_LENGTH = 64


def match_unranked_names(model_names: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Match each unranked name to the closest ranked name within one edit after normalization.

    This avoids pairwise comparison. Two normalized names are one edit apart if and only if they
    are equal with the same position masked in both, or one is the other with a character deleted.
    Each side is exploded into those variants as join keys, the ranked side is counted per key,
    and a single equi-join yields the total number of ``candidates``.
    """
    ranked = (
        _with_normalized_name(benchmarks.select("cpu_model"))
        .groupBy("form")
        .agg(F.count("*").alias("names"), F.min("cpu_model").alias("benchmark_model"))
    )
    ranked_keys = (
        _explode_edit_keys(ranked, as_whole="ranked", as_shortened="unranked")
        .groupBy("key")
        .agg(
            F.sum("names").alias("names"),
            F.min("benchmark_model").alias("benchmark_model"),
        )
    )

    unranked = _with_normalized_name(
        distinct_except(model_names.select("cpu_model"), benchmarks)
    )
    unranked_keys = _explode_edit_keys(
        unranked.select("form").distinct(), "unranked", as_shortened="ranked"
    )
    distance = F.col("distance")
    # An exact match also joins on every masked key, so offset those to count it only once.
    weight = F.when(distance == 0, 1 - F.length("form")).otherwise(1)
    matched = (
        # Force a sort-merge join: Spark estimates from the pre-explode size and would broadcast.
        unranked_keys.join(ranked_keys.hint("merge"), "key")
        .groupBy("form")
        .agg(
            F.min(F.struct(distance, "benchmark_model")).benchmark_model.alias(
                "benchmark_model"
            ),
            F.min(distance).alias("distance"),
            F.sum(F.col("names") * weight).alias("candidates"),
        )
    )
    return lookup(unranked, matched, "form", "inner").drop("form")


def group_model_aliases(model_names: DataFrame, results: DataFrame) -> DataFrame:
    """Return each model id with the ``group_id`` and ``group_size`` of its alias group.

    Groups are the connected components of a graph that links ids sharing a normalized name or a
    run id. The ``group_id`` is the lowest model id in the component.
    """
    runs = results.select(MODEL_KEY, "cpu_result_id").dropna()
    edges = _build_edges(_with_normalized_name(model_names), "form").union(
        _build_edges(runs, "cpu_result_id")
    )
    components = find_connected_components(edges).toDF(MODEL_KEY, "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = lookup(components, group_sizes, "group_id").unionByName(
        group_sizes.withColumn(MODEL_KEY, F.col("group_id"))
    )
    all_ids = model_names.select(MODEL_KEY).union(results.select(MODEL_KEY)).dropna()
    return (
        grouped.union(all_ids.select(MODEL_KEY, MODEL_KEY, F.lit(1)))
        .groupBy(MODEL_KEY)
        .agg(
            F.min("group_id").alias("group_id"), F.max("group_size").alias("group_size")
        )
    )


def _with_normalized_name(df: DataFrame) -> DataFrame:
    return df.withColumn("form", plain_form(F.col("cpu_model"))).where(
        F.col("form") != ""
    )


def _explode_edit_keys(df: DataFrame, as_whole: str, as_shortened: str) -> DataFrame:
    """Explode each normalized name into one row per join ``key``, with its edit ``distance``.

    The key for an insertion or deletion is the shorter name, prefixed with the side it belongs to.
    """
    name, pos = F.col("form"), F.col("at")

    def replace_char(replacement: str) -> Column:
        return F.overlay(name, F.lit(replacement), pos, F.lit(1))

    # Deleting any of several consecutive equal characters gives the same key, so use the first.
    is_new_char = (pos == 1) | (
        F.substring(name, pos, 1) != F.substring(name, pos - 1, 1)
    )
    variants = [
        (F.when(pos == 1, name), 0),
        (replace_char("?"), 1),
        (F.when(pos == 1, F.concat(F.lit(f"{as_whole}:"), name)), 1),
        (F.when(is_new_char, F.concat(F.lit(f"{as_shortened}:"), replace_char(""))), 1),
    ]
    keys = [
        F.struct(key.alias("key"), F.lit(edits).alias("distance"))
        for key, edits in variants
    ]
    key = F.col("key")
    digest = F.concat(F.lit("#"), F.sha2(key, 256))
    return (
        repartition_for_explode(df)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length(name))))
        .select(*df.columns, F.inline(F.array(keys)))
        .where(key.isNotNull())
        .withColumn(
            "key",
            F.when(F.length(key) > _MAX_UNHASHED_KEY_LENGTH, digest).otherwise(key),
        )
    )


def _build_edges(df: DataFrame, join_key: str) -> DataFrame:
    """Build edges from each model id to the lowest id with the same ``join_key`` value."""
    min_ids = (
        df.groupBy(join_key)
        .agg(F.min(MODEL_KEY).alias("low"), F.max(MODEL_KEY).alias("highest"))
        .where(F.col("low") < F.col("highest"))
        .drop("highest")
    )
    edges = lookup(df, min_ids, join_key, "inner").select(
        F.col(MODEL_KEY).alias("high"), "low"
    )
    return edges.where(F.col("high") > F.col("low"))
