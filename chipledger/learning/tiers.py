"""Cluster processors into performance tiers using k-means on their mean log scores.

Spark's ``KMeans`` uses random initialization, so tiers could vary between runs and fit worse than
simple equal-frequency bands. This module initializes Lloyd's algorithm from those bands, so each
iteration can only improve on them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.operators.numbering import number_rows
from chipledger.operators.statistics import MODEL_KEY, MULTI, SINGLE
from chipledger.sources.scratch import materialize, scratch_scope
from chipledger.sources.tables import Table

# Squared distances below this are floating-point error, so the points are treated as identical.
_SQUARED_DISTANCE_EPSILON = 1e-24


class Centroid(NamedTuple):
    """The centroid of a tier in log-score space."""

    log_single: float
    log_multi: float


def performance_tiers(
    results: DataFrame, centroids_table: Table, num_tiers: int = 5
) -> DataFrame:
    """Return each processor's mean log scores and tier, and overwrite ``centroids_table``."""
    assignments, centroids = assign_tiers(
        materialize(compute_mean_log_scores(results)), num_tiers
    )
    rows = [(tier, *centroid) for tier, centroid in enumerate(centroids, start=1)]
    schema = "tier int, log_single double, log_multi double"
    centroids_table.replace(results.sparkSession.createDataFrame(rows, schema))
    return assignments


def compute_mean_log_scores(results: DataFrame) -> DataFrame:
    """Compute each processor's mean log scores over runs where both scores are positive."""
    return (
        results.where(
            F.col(MODEL_KEY).isNotNull() & (F.col(SINGLE) > 0) & (F.col(MULTI) > 0)
        )
        .groupBy(MODEL_KEY)
        .agg(
            F.avg(F.log(SINGLE)).alias("log_single"),
            F.avg(F.log(MULTI)).alias("log_multi"),
        )
    )


def assign_tiers(
    points: DataFrame, num_tiers: int = 5, tolerance: float = 0.01
) -> tuple[DataFrame, list[Centroid]]:
    """Add ``tier`` (1 is slowest) to :func:`compute_mean_log_scores` rows; also return centroids.

    Each iteration runs one aggregation that returns a row per tier, so ``points`` should be
    materialized. Fewer tiers are returned only if there are too few distinct points.

    Args:
        tolerance: Stop once at most this fraction of points is closer to another tier's centroid.
    """
    count = points.count()
    if count == 0:
        return points.withColumn("tier", F.lit(1)), []

    prev_centroids = _init_centroids(points, count, num_tiers)
    means, _ = _run_kmeans_step(points, prev_centroids, prev_centroids)
    # Every reassignment lowers the total squared distance, so the loop terminates.
    while True:
        centroids = _reseed_empty_clusters(points, list(means.values()), num_tiers)
        next_means, num_reassigned = _run_kmeans_step(points, centroids, prev_centroids)
        if len(means) == len(centroids) and num_reassigned <= tolerance * count:
            break
        prev_centroids, means = centroids, next_means

    order = sorted(
        means, key=lambda index: (means[index].log_multi, means[index].log_single)
    )
    tier = F.array_position(F.lit(order), _nearest_centroid(prev_centroids)).cast("int")
    return points.withColumn("tier", tier), [means[index] for index in order]


@scratch_scope()
def _init_centroids(points: DataFrame, count: int, bands: int) -> list[Centroid]:
    ranked = number_rows(points, ["log_multi", MODEL_KEY], "place", start=0)
    means, _ = _compute_cluster_means(
        ranked, F.expr(f"place * {bands:d} div {count:d}"), F.lit(False)
    )
    return list(means.values())


def _run_kmeans_step(
    points: DataFrame, centroids: list[Centroid], prev_centroids: list[Centroid]
) -> tuple[dict[int, Centroid], int]:
    """Assign points to their nearest centroid; return cluster means and the reassignment count."""
    cluster_id = _nearest_centroid(centroids)
    return _compute_cluster_means(
        points, cluster_id, cluster_id != _nearest_centroid(prev_centroids)
    )


def _compute_cluster_means(
    points: DataFrame, cluster_id: Column, is_reassigned: Column
) -> tuple[dict[int, Centroid], int]:
    clusters = sorted(
        points.select(
            cluster_id.alias("group"), is_reassigned.alias("moved"), *Centroid._fields
        )
        .groupBy("group")
        .agg(F.count_if("moved"), *map(F.avg, Centroid._fields))
        .collect()  # One row per tier.
    )
    return {index: Centroid(*mean) for index, _, *mean in clusters}, sum(
        row[1] for row in clusters
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], num_tiers: int
) -> list[Centroid]:
    """Reseed each empty cluster at the point farthest from its nearest centroid."""
    while len(centroids) < num_tiers:
        farthest = F.max(
            F.struct(F.array_min(_squared_distances(centroids)), *Centroid._fields)
        )
        squared_distance, *point = points.agg(farthest).first()[0]
        if squared_distance <= _SQUARED_DISTANCE_EPSILON:
            break
        centroids = [*centroids, Centroid(*point)]
    return centroids


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    exprs = (
        f"pow(log_single - {x!r}D, 2) + pow(log_multi - {y!r}D, 2)"
        for x, y in centroids
    )
    return F.expr(f"array({', '.join(exprs)})")


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances))
