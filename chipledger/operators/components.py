"""Connected components of a graph represented as an edge list.

Uses the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in a roughly logarithmic number of
iterations regardless of graph diameter, and never increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.operators.joins import lookup
from chipledger.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its connected component.

    Both ``edges`` and the result have the columns ``high`` and ``low``, with ``high > low``. A
    component's minimum node has no row of its own.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    new_edges = lookup(edges, min_neighbours, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup(edges, _get_min_neighbours(edges), "high")
    return joined.select(source.alias("high"), F.col("lowest").alias("low")).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = (F.count("*") > 1) & F.bool_or(F.col("end") == "high")
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
