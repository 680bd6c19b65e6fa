"""Square and hexagonal binning over the data's extent. Coordinates must be finite or missing."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from crashsift.errors import InputError
from crashsift.functions.values import percent
from crashsift.operators.ranking import with_bucket
from crashsift.operators.selection import select_required

GRID_BINS = 30
HEXAGONS_ACROSS = 45

# Key columns that identify a cell of the square grid.
CELL_COLUMNS = ("x_index", "y_index")


@dataclass(frozen=True)
class Extent:
    """The bounding box of a set of points, with its coordinate column names and point count."""

    x: str
    y: str
    x_range: tuple[float, float]
    y_range: tuple[float, float]
    points: int

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows inside the bounding box, dropping those with a missing coordinate."""
        x, y = F.col(self.x), F.col(self.y)
        return df.filter(x.between(*self.x_range) & y.between(*self.y_range))


def compute_extent(df: DataFrame, x: str = "x", y: str = "y") -> Extent:
    """Compute the extent in one pass. Reuse it across grids to keep their cells aligned."""
    points_df = select_required(df, [x, y]).dropna()
    *bounds, count = points_df.agg(
        F.min(x), F.max(x), F.min(y), F.max(y), F.count("*")
    ).first()
    return extent_from_bounds(x, y, bounds, count)


def extent_from_bounds(
    x: str, y: str, bounds: Sequence[float | None], count: int
) -> Extent:
    """Build the extent of ``count`` points from ``(x_min, x_max, y_min, y_max)`` bounds."""
    x_min, x_max, y_min, y_max = (float(bound or 0) for bound in bounds)
    if not math.isfinite(x_max - x_min) or not math.isfinite(y_max - y_min):
        raise InputError("a grid needs finite coordinates")
    return Extent(x, y, (x_min, x_max), (y_min, y_max), count)


def bin_edges(bounds: tuple[float, float], bins: int) -> list[float]:
    """Return ``bins + 1`` evenly spaced edges, padding a zero-width range by 0.5 on each side."""
    if bins < 1:
        raise InputError("a grid needs at least one bin per axis")
    low, high = bounds
    if low == high:
        low, high = low - 0.5, high + 0.5
    return [low + index * ((high - low) / bins) for index in range(bins)] + [high]


def with_cell_indices(
    df: DataFrame, extent: Extent, bins: int = GRID_BINS
) -> DataFrame:
    """Add ``x_index`` and ``y_index``. Bins are ``[low, high)``, except the last, which is closed.

    Values are compared directly with the edges, because dividing by the bin width would misassign
    values that lie exactly on an edge.
    """
    df = extent.restrict(df)
    df = with_bucket(df, extent.x, bin_edges(extent.x_range, bins)[1:-1], "x_index")
    return with_bucket(df, extent.y, bin_edges(extent.y_range, bins)[1:-1], "y_index")


def cell_counts(df: DataFrame, extent: Extent, bins: int = GRID_BINS) -> DataFrame:
    """Return the count and edges of every grid cell, including empty cells."""
    cell_ids_df = df.sparkSession.range(
        0, bins * bins if extent.points else 0, numPartitions=1
    )
    grid_df = cell_ids_df.select(
        (F.col("id") / bins).cast("int").alias("x_index"),
        (F.col("id") % bins).cast("int").alias("y_index"),
    )
    counts_df = grid_df.join(
        _count_occupied_cells(df, extent, bins), list(CELL_COLUMNS), "left"
    )
    return _with_cell_edges(counts_df.fillna(0, ["accidents"]), extent, bins)


def find_densest_cell(
    df: DataFrame, extent: Extent, bins: int = GRID_BINS
) -> DataFrame:
    """Return the densest cell and its centre, breaking ties by lowest x index, then y index."""
    densest_df = (
        _count_occupied_cells(df, extent, bins)
        .orderBy(F.desc("accidents"), *CELL_COLUMNS)
        .limit(1)
    )
    return _with_cell_edges(densest_df, extent, bins).select(
        *CELL_COLUMNS,
        "accidents",
        ((F.col("x_min") + F.col("x_max")) / 2).alias("x_center"),
        ((F.col("y_min") + F.col("y_max")) / 2).alias("y_center"),
        "x_min",
        "x_max",
        "y_min",
        "y_max",
    )


def is_in_cell(cell: Row | None, extent: Extent) -> Column:
    """Return whether a point lies within the edges of ``cell``; false if ``cell`` is None."""
    if cell is None:
        return F.lit(False)

    def is_in_bin(column: str, low: float, high: float, last_edge: float) -> Column:
        value = F.col(column)
        return (value >= low) & (value <= high if high == last_edge else value < high)

    in_x_bin = is_in_bin(extent.x, cell.x_min, cell.x_max, extent.x_range[1])
    return in_x_bin & is_in_bin(extent.y, cell.y_min, cell.y_max, extent.y_range[1])


def find_densest_cell_by_group(
    df: DataFrame, extent: Extent, by: Sequence[str], bins: int = GRID_BINS
) -> DataFrame:
    """Return each group's densest cell on a shared grid.

    Includes the cell's percentage of the group total and the group's number of occupied cells.
    """
    return (
        _count_occupied_cells(df, extent, bins, by)
        .groupBy(*by)
        .agg(
            F.min(F.struct(-F.col("accidents"), *CELL_COLUMNS)).alias("fullest"),
            F.max("accidents").alias("accidents"),
            percent(F.max("accidents"), F.sum("accidents")).alias("percent"),
            F.count("*").alias("occupied_cells"),
        )
        .select(
            *by,
            "fullest.x_index",
            "fullest.y_index",
            "accidents",
            "percent",
            "occupied_cells",
        )
    )


def hexagon_counts(
    df: DataFrame, extent: Extent, grid_size: int = HEXAGONS_ACROSS
) -> DataFrame:
    """Return the centre, count and log10 count of each non-empty hexagon.

    Hexagon centres form two rectangular lattices, the second offset by half a step. Each point is
    assigned to the nearest centre in either lattice, with ties going to lattice 2.
    """
    if grid_size < 2:
        raise InputError("a hexagonal grid needs at least two hexagons across")
    (left, right), (bottom, top) = _expand_degenerate_range(
        extent.x_range
    ), _expand_degenerate_range(extent.y_range)
    # The outer hexagons end exactly at the x bounds, so pad slightly to keep points off the edge.
    padding = 1e-9 * (right - left)
    left, right = left - padding, right + padding
    x_step = (right - left) / grid_size
    y_step = (top - bottom) / int(grid_size / math.sqrt(3))
    u = (F.col(extent.x) - left) / x_step
    v = (F.col(extent.y) - bottom) / y_step
    sq_distance_1 = (u - F.rint(u)) ** 2 + 3 * (v - F.rint(v)) ** 2
    sq_distance_2 = (u - F.floor(u) - 0.5) ** 2 + 3 * (v - F.floor(v) - 0.5) ** 2
    in_first_lattice = sq_distance_1 < sq_distance_2
    offset = (F.col("lattice") - 1) / 2
    return (
        extent.restrict(df)
        .groupBy(
            F.when(in_first_lattice, 1).otherwise(2).alias("lattice"),
            F.when(in_first_lattice, F.rint(u))
            .otherwise(F.floor(u))
            .cast("int")
            .alias("i"),
            F.when(in_first_lattice, F.rint(v))
            .otherwise(F.floor(v))
            .cast("int")
            .alias("j"),
        )
        .agg(F.count("*").alias("accidents"))
        .select(
            "lattice",
            "i",
            "j",
            (left + (F.col("i") + offset) * x_step).alias("x_center"),
            (bottom + (F.col("j") + offset) * y_step).alias("y_center"),
            "accidents",
            F.log10("accidents").alias("log_accidents"),
        )
    )


def _count_occupied_cells(
    df: DataFrame, extent: Extent, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    return (
        with_cell_indices(df, extent, bins)
        .groupBy(*by, *CELL_COLUMNS)
        .agg(F.count("*").alias("accidents"))
    )


def _with_cell_edges(cells: DataFrame, extent: Extent, bins: int) -> DataFrame:
    edge_columns = {}
    for axis, bounds in (("x", extent.x_range), ("y", extent.y_range)):
        edges = F.lit(np.array(bin_edges(bounds, bins)))
        index = F.col(f"{axis}_index")
        edge_columns |= {
            f"{axis}_min": F.get(edges, index),
            f"{axis}_max": F.get(edges, index + 1),
        }
    return cells.withColumns(edge_columns)


def _expand_degenerate_range(bounds: tuple[float, float]) -> tuple[float, float]:
    """Pad a zero-width range on each side by 10% of its absolute value, or by 0.1 at zero."""
    low, high = bounds
    padding = 0.0 if low < high else 0.1 * (abs(low) or 1.0)
    return low - padding, high + padding
