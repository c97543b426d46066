"""Exact k-nearest-neighbour search for similar processors in 2D log-score space.

Points are indexed in a multi-resolution grid. Each point uses the finest level at which its cell
still holds enough processors. The distance to that cell's farthest corner therefore bounds the
search radius, and only cells within it, at most two away, are searched. Cells are small in dense
regions and only a few points use any one cell, so the number of candidates is linear in the number
of processors. Processors with equal scores share one point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipledger.operators.distributions import compute_exact_medians
from chipledger.operators.joins import lookup
from chipledger.operators.sizes import repartition_for_explode
from chipledger.operators.statistics import MODEL_KEY, MULTI, SINGLE
from chipledger.sources.scratch import materialize

_POINT_COLUMNS = ["x", "y"]
_CELL_COLUMNS = ["level", "column", "row"]
# A cell of level n is 2**-n wide. Logs of 64-bit scores are below 2**6, so level 56 fits a long.
_COARSEST, _FINEST = -6, 56
_SEARCH_RADIUS_CELLS = 2
# Floating-point tolerance, so that a processor exactly on the search radius is not dropped.
_MARGIN = 1 + 1e-9


def find_similar_processors(results: DataFrame, count: int = 5) -> DataFrame:
    """Return each processor's ``count`` nearest neighbours by the logs of its two median scores.

    Processors without two positive medians are excluded. Ties are broken by the lower id.
    """
    single_median = F.col(f"median_{SINGLE}")
    multi_median = F.col(f"median_{MULTI}")
    models = materialize(
        compute_exact_medians(results.where(F.col(MODEL_KEY).isNotNull()))
        .where((single_median > 0) & (multi_median > 0))
        .select(
            MODEL_KEY, F.log(single_median).alias("x"), F.log(multi_median).alias("y")
        )
    )
    # Fetch one extra neighbour, since a processor may match itself.
    neighbours = materialize(_find_nearest_neighbours(models, count + 1))
    excluding_self = F.filter(
        "nearest", lambda item: item["similar_model_id"] != F.col(MODEL_KEY)
    )
    return (
        # Neighbour arrays take far more memory than their compressed file size suggests.
        lookup(models, neighbours, _POINT_COLUMNS, "inner", broadcast=False)
        .select(MODEL_KEY, F.posexplode(F.slice(excluding_self, 1, count)))
        .select(
            MODEL_KEY,
            (F.col("pos") + 1).alias("place"),
            "col.similar_model_id",
            "col.distance",
        )
    )


def _find_nearest_neighbours(models: DataFrame, count: int) -> DataFrame:
    # Logs of distinct integer scores up to s differ by over 1 / s, so finer grids are unnecessary.
    max_log2 = (
        models.agg(F.max(F.greatest(*_POINT_COLUMNS) / F.log(F.lit(2)))).first()[0] or 0
    )
    levels = F.lit(list(range(_COARSEST, min(int(max_log2) + 2, _FINEST) + 1)))
    grid = (
        repartition_for_explode(
            materialize(_top_n_per_point(models, count, F.col(MODEL_KEY)))
        )
        .withColumn("level", F.explode(levels))
        .withColumn("column", F.floor(F.col("x") * F.pow(2, "level")))
        .withColumn("row", F.floor(F.col("y") * F.pow(2, "level")))
    )
    is_eligible = (F.col("count") >= count) | (F.col("level") == _COARSEST)
    eligible_cells = (
        grid.groupBy(_CELL_COLUMNS).count().where(is_eligible).select(_CELL_COLUMNS)
    )
    search_cells = _cells_within_radius(
        lookup(grid, eligible_cells, _CELL_COLUMNS, "left_semi", broadcast=False)
        .groupBy(_POINT_COLUMNS)
        .agg(*(F.max_by(name, "level").alias(name) for name in _CELL_COLUMNS))
    )
    other_points = grid.withColumnsRenamed(
        {MODEL_KEY: "similar_model_id", "x": "other_x", "y": "other_y"}
    )
    distance = F.hypot(F.col("x") - F.col("other_x"), F.col("y") - F.col("other_y"))
    candidates = (
        lookup(other_points, search_cells, _CELL_COLUMNS, "inner", broadcast=False)
        .where(distance * F.pow(2, "level") <= F.col("radius"))
        .select(
            *_POINT_COLUMNS,
            F.struct(distance.alias("distance"), "similar_model_id").alias("other"),
        )
    )
    nearest = _top_n_per_point(candidates, count, F.col("other"))
    return nearest.groupBy(_POINT_COLUMNS).agg(
        F.sort_array(F.collect_list("other")).alias("nearest")
    )


def _cells_within_radius(points: DataFrame) -> DataFrame:
    """Expand each point's cell into the cells to search, with the ``radius`` in cell widths."""
    x_frac = F.col("x") * F.pow(2, "level") - F.col("column")
    y_frac = F.col("y") * F.pow(2, "level") - F.col("row")
    radius = (
        F.hypot(F.greatest(x_frac, 1 - x_frac), F.greatest(y_frac, 1 - y_frac))
        * _MARGIN
    )
    offsets = F.lit(list(range(-_SEARCH_RADIUS_CELLS, _SEARCH_RADIUS_CELLS + 1)))

    def axis_distance(frac: Column, offset: Column) -> Column:
        return F.greatest(offset - frac, frac - offset - 1, F.lit(0))

    return (
        points.withColumn("radius", radius)
        .withColumn("right", F.explode(offsets))
        .withColumn("above", F.explode(offsets))
        .where(
            F.hypot(
                axis_distance(x_frac, F.col("right")),
                axis_distance(y_frac, F.col("above")),
            )
            <= F.col("radius")
        )
        .withColumn("column", F.col("column") + F.col("right"))
        .withColumn("row", F.col("row") + F.col("above"))
        .drop("right", "above")
    )


def _top_n_per_point(rows: DataFrame, count: int, order: Column) -> DataFrame:
    """Keep the first ``count`` rows per point by ``order``.

    Spark applies the limit before the shuffle too, so no task receives all of a point's rows.
    """
    row_num = F.row_number().over(Window.partitionBy(_POINT_COLUMNS).orderBy(order))
    return (
        rows.withColumn("place", row_num).where(F.col("place") <= count).drop("place")
    )
