"""Audit the warehouse's uniqueness and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.operators.joins import lookup


def find_result_id_conflicts(results: DataFrame) -> DataFrame:
    """Return result ids with conflicting versions, listing the affected columns in ``differing``.

    Counting by id first eliminates nearly all ids, so few full rows need to be compared.
    """

    def has_conflict(name: str) -> Column:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    value_cols = [name for name in results.columns if name != "cpu_result_id"]
    duplicate_ids = (
        _count_by(results, "cpu_result_id").where(F.col("copies") > 1).drop("copies")
    )
    return (
        _count_by(
            lookup(results, duplicate_ids, "cpu_result_id", "left_semi"),
            *results.columns,
        )
        .groupBy("cpu_result_id")
        .agg(
            F.count("*").alias("versions"),
            F.sum("copies").alias("row_count"),
            F.concat_ws(
                ",", *(F.when(has_conflict(name), name) for name in value_cols)
            ).alias("differing"),
        )
        .where(F.col("versions") > 1)
    )


def audit_integrity(
    results: DataFrame,
    model_names: DataFrame,
    system_names: DataFrame,
    benchmarks: DataFrame,
    details: DataFrame,
) -> DataFrame:
    """Return one row per table and check, with counts of checked rows and violations.

    Every check aggregates by key first, so each key is matched only once, regardless of how many
    rows share it.
    """
    row_count = F.col("copies")
    duplicate_count = row_count - 1
    orphan_count = F.when(F.col("is_unknown"), row_count)

    def count_nulls(name: str) -> Column:
        return F.when(F.col(name).isNull(), row_count)

    checks = {
        "cpu_model_results": [
            _count_violations(
                _count_by(results, *results.columns),
                repeated_row=duplicate_count,
                null_result_id=count_nulls("cpu_result_id"),
                null_model_id=count_nulls("cpu_model_id"),
            ),
            _count_violations(
                _count_foreign_keys(results, "cpu_model_id", model_names),
                unknown_model_id=orphan_count,
            ),
            _count_violations(
                _count_foreign_keys(results, "system_id", system_names),
                unknown_system_id=orphan_count,
            ),
        ],
        "cpu_model_names": [
            _count_violations(
                _count_by(model_names, "cpu_model_id"), repeated_id=duplicate_count
            ),
            _count_violations(
                _count_by(model_names, "cpu_model"), repeated_name=duplicate_count
            ),
        ],
        "system_names": [
            _count_violations(
                _count_by(system_names, "system_id"), repeated_id=duplicate_count
            ),
            _count_violations(
                _count_by(system_names, "system"), repeated_name=duplicate_count
            ),
        ],
        "cpu_model_details": [
            _count_violations(
                _count_by(details, "cpu_model_id"),
                repeated_model_id=duplicate_count,
                null_model_id=count_nulls("cpu_model_id"),
            ),
            _count_violations(
                _count_foreign_keys(details, "cpu_result_id", results),
                unknown_result_id=orphan_count,
            ),
        ],
        "cpu_model_benchmarks": [
            _count_violations(
                _count_foreign_keys(benchmarks, "cpu_model", model_names),
                unknown_name=orphan_count,
            ),
        ],
    }
    reports = [
        counts.select(
            F.lit(table).alias("table_name"), "check_name", "checked_rows", "violations"
        )
        for table, table_checks in checks.items()
        for counts in table_checks
    ]
    return reduce(DataFrame.union, reports)


def compute_model_coverage(
    model_names: DataFrame,
    results: DataFrame,
    benchmarks: DataFrame,
    details: DataFrame,
) -> DataFrame:
    """Summarize result, benchmark and detail coverage for each registered processor."""
    id_col = "cpu_model_id"
    result_stats = results.groupBy(id_col).agg(
        F.count("*").alias("result_rows"),
        F.count_distinct("system_id").alias("system_count"),
        F.max("uploaded").alias("last_uploaded"),
    )
    detail_flags = details.select(id_col, F.lit(True).alias("has_details")).distinct()
    benchmark_scores = benchmarks.select(
        "cpu_model", F.col("single_core_score").alias("benchmark_single_core_score")
    )
    return (
        model_names.distinct()
        .join(result_stats, id_col, "left")
        .join(detail_flags, id_col, "left")
        .join(benchmark_scores, "cpu_model", "left")
        .select(
            "cpu_model",
            *result_stats.columns,
            "benchmark_single_core_score",
            "has_details",
        )
        .fillna({"result_rows": 0, "system_count": 0, "has_details": False})
    )


def compute_name_coverage(
    model_names: DataFrame,
    results: DataFrame,
    benchmarks: DataFrame,
    details: DataFrame,
) -> DataFrame:
    """Summarize result, benchmark and detail coverage per registered name, across all its ids."""
    id_col = "cpu_model_id"
    names = model_names.distinct()
    result_stats = results.groupBy(id_col, "system_id").agg(
        F.count("*").alias("runs"), F.max("uploaded").alias("uploaded")
    )
    detail_ids = details.groupBy(id_col).agg(
        F.max("cpu_result_id").alias("cpu_result_id")
    )
    facts = result_stats.unionByName(detail_ids, allowMissingColumns=True)
    benchmark_scores = benchmarks.select(
        "cpu_model", F.col("single_core_score").alias("benchmark_single_core_score")
    )
    return (
        lookup(facts, names, id_col, "inner", skewed_like=results)
        .unionByName(names, allowMissingColumns=True)
        .groupBy("cpu_model")
        .agg(
            F.zeroifnull(F.sum("runs")).alias("result_rows"),
            F.count_distinct("system_id").alias("system_count"),
            F.max("uploaded").alias("last_uploaded"),
            F.max("cpu_result_id").alias("detail_result_id"),
        )
        .join(benchmark_scores, "cpu_model", "left")
    )


def count_added_rows_by_name(
    model_names: DataFrame, cutoffs: DataFrame, added: DataFrame
) -> DataFrame:
    """Return a load's ``cutoff`` and added row counts for each registered name.

    Args:
        added: Rows of ``cpu_model_id``, ``results_added`` and ``details_added``, to be summed.
    """
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("results_added", "details_added")
    ]
    counts_by_id = added.groupBy("cpu_model_id").agg(*sums)
    return (
        model_names.distinct()
        .join(counts_by_id, "cpu_model_id", "left")
        .groupBy("cpu_model")
        .agg(*sums)
        .join(
            cutoffs.withColumnRenamed("search_term", "cpu_model"), "cpu_model", "left"
        )
        .select("cpu_model", "cutoff", "results_added", "details_added")
    )


def _count_by(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def _count_foreign_keys(child: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Count rows per foreign key, setting ``is_unknown`` for non-null keys not in ``parent``."""
    child_keys = child.select(key, F.lit(True).alias("own"))
    return (
        child_keys.union(parent.select(key, F.lit(False)))
        .groupBy(key)
        .agg(
            F.count_if("own").alias("copies"),
            (F.col(key).isNotNull() & F.bool_and("own")).alias("is_unknown"),
        )
    )


def _count_violations(key_counts: DataFrame, **checks: Column) -> DataFrame:
    """Sum per-key violation counts into one row per check."""
    sums = [F.zeroifnull(F.sum(expr)).alias(name) for name, expr in checks.items()]
    totals = key_counts.agg(F.zeroifnull(F.sum("copies")).alias("checked_rows"), *sums)
    return totals.unpivot("checked_rows", list(checks), "check_name", "violations")
