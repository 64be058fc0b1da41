"""Proximity graphs: symbols by Hamming distance and offices by Euclidean distance."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sqrt,
    when,
)

from quotemill.graph import kernels
from quotemill.operators.joins import lookup_join, assign_tiles, tiled_join
from quotemill.operators.scratch import snapshot

_POSITION_COLUMNS = ["x", "y"]
_REGION_COLUMNS = ["region_x", "region_y"]
_REGION_CELLS = 64
_POSITIONS_PER_TASK = 20_000


def find_hamming_neighbours(df: DataFrame, column: str) -> DataFrame:
    """Return pairs of equal-length strings that differ at exactly one position.

    Such strings are equal once that position is removed, which turns the search into an
    equi-join with no false positives.
    """
    keyed_symbols = (
        df.select(col(column).alias("symbol"))
        .where("symbol <> ''")
        .distinct()
        .selectExpr("symbol", "explode(sequence(1, length(symbol))) AS differs_at")
        .withColumn("rest", expr("overlay(symbol PLACING '' FROM differs_at FOR 1)"))
    )
    left, right = (
        keyed_symbols.withColumnRenamed("symbol", name)
        for name in ("symbol_a", "symbol_b")
    )
    return (
        tiled_join(left, right, ["differs_at", "rest"])
        .where("symbol_a < symbol_b")
        .select("symbol_a", "symbol_b", "differs_at")
    )


def find_pairs_within_radius(points: DataFrame, radius: float) -> DataFrame:
    """Return pairs of points (``src`` < ``dst``) whose ``distance`` is at most ``radius``.

    Points are bucketed into grid cells one radius wide. Each is compared with its own cell and
    four of the eight adjacent cells; the other four are covered by symmetry.
    """
    grid_points = _assign_grid_cells(points, radius)
    cell_offsets = "stack(5, 0, 0, 0, 1, 1, -1, 1, 0, 1, 1) AS (step_x, step_y)"
    probe_points = grid_points.selectExpr("*", cell_offsets).selectExpr(
        "id AS other",
        "x AS other_x",
        "y AS other_y",
        "cell_x + step_x AS cell_x",
        "cell_y + step_y AS cell_y",
        "step_x <> 0 OR step_y <> 0 AS is_away",
    )
    return (
        tiled_join(probe_points, grid_points, ["cell_x", "cell_y"])
        .withColumn("distance", _distance_to(col("other_x"), col("other_y")))
        .where(expr("is_away OR id < other") & (col("distance") <= radius))
        .selectExpr("least(id, other) AS src", "greatest(id, other) AS dst", "distance")
    )


def hops_from_nearest(
    points: DataFrame,
    centre: tuple[float, float],
    radius: float,
    task_size: int = _POSITIONS_PER_TASK,
) -> DataFrame:
    """Return each point's ``centre_distance`` and ``hops`` from the point nearest to ``centre``.

    A hop spans at most ``radius``; ``hops`` is null for unreachable points. The graph has a large
    diameter and may be locally dense, so its edges are never materialized. Instead, the plane is
    partitioned into square regions. In each iteration a task searches a whole region from the
    frontier points in and around it, until the hop counts converge. Dense regions are split into
    tasks of about ``task_size`` points.
    """
    points = _assign_grid_cells(points, radius).withColumn(
        "centre_distance", _distance_to(*centre)
    )
    nearest = snapshot(points.orderBy("centre_distance", "id").limit(1), id=F.min("id"))
    initial_state = nearest.rows.selectExpr(
        *_POSITION_COLUMNS, "0 AS hops", "true AS active"
    )
    visited = snapshot(initial_state, active=count("*"))
    while visited.measures["active"]:
        updates = _search_regions(points, visited.rows, radius, task_size)
        merged = (
            visited.rows.withColumn("active", lit(False))
            .union(updates.withColumn("active", lit(True)))
            .groupBy(_POSITION_COLUMNS)
            .agg(F.min("hops").alias("hops"), F.max("active").alias("active"))
        )
        previous = visited
        visited = snapshot(merged, active=count_if("active"))
        previous.discard()
    points_with_hops = lookup_join(
        points, visited.rows, _POSITION_COLUMNS, spread="id", how="left"
    )
    # The search counts hops between positions. Other points at the source position are one hop away.
    is_colocated = (col("hops") == 0) & (col("id") != lit(nearest.measures["id"]))
    hops = when(is_colocated, 1).otherwise(col("hops"))
    return points_with_hops.select("id", "centre_distance", hops.alias("hops"))


def _search_regions(
    points: DataFrame, visited: DataFrame, radius: float, task_size: int
) -> DataFrame:
    """Search from the ``active`` rows of ``visited`` and return positions with improved hop counts."""
    frontier = _assign_grid_cells(visited.where("active").drop("active"), radius)
    for axis in _POSITION_COLUMNS:
        points = points.withColumn(f"region_{axis}", _region_index(axis, 0))
        nearby_regions = sequence(_region_index(axis, -1), _region_index(axis, 1))
        frontier = frontier.withColumn(f"region_{axis}", explode(nearby_regions))
    active_regions = frontier.groupBy(_REGION_COLUMNS).agg(
        (F.min("hops") + 1).alias("least_hops")
    )
    targets = (
        lookup_join(points, active_regions, _REGION_COLUMNS, spread="id")
        .drop("id", "centre_distance")
        .distinct()
        .join(visited, _POSITION_COLUMNS, "left")
        .where("hops IS NULL OR hops > least_hops")
        .select(frontier.columns)
    )

    def search_region(
        frontier_pdf: pd.DataFrame, targets_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return kernels.propagate_hops(frontier_pdf, targets_pdf, radius)

    frontier, targets, group_keys = assign_tiles(
        frontier, targets, _REGION_COLUMNS, task_size
    )
    regions = frontier.groupBy(group_keys).cogroup(targets.groupBy(group_keys))
    return regions.applyInPandas(search_region, "x double, y double, hops int")


def _assign_grid_cells(points: DataFrame, radius: float) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``, dropping points with null coordinates.

    Cells are slightly wider than the radius, so rounding cannot put two neighbours two cells
    apart. Out-of-range points are clamped to the outermost cells.
    """
    if radius <= 0:
        raise ValueError(f"the radius must be positive, not {radius}")
    cell_columns = {
        f"cell_{axis}": expr(
            f"floor(greatest(least({axis} / {radius * 1.001!r}D, 1e12), -1e12))"
        )
        for axis in _POSITION_COLUMNS
    }
    return points.where("x IS NOT NULL AND y IS NOT NULL").withColumns(cell_columns)


def _region_index(axis: str, cell_offset: int) -> Column:
    return floor((col(f"cell_{axis}") + cell_offset) / _REGION_CELLS + 0.5)


def _distance_to(x: Column | float, y: Column | float) -> Column:
    dx, dy = col("x") - x, col("y") - y
    return sqrt(dx * dx + dy * dy)
