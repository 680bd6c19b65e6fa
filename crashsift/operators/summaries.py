"""Summary statistics for numeric columns and hours of the day.

Standard deviations use the sample formula. Exact quantile q interpolates linearly at position
q * (n - 1) of the sorted values. Missing values and rows with a null group key are excluded. For
pre-aggregated rows, ``weight`` names the count column.
"""

import math
from collections.abc import Hashable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from crashsift.errors import InputError
from crashsift.functions.tallies import circular_mean, count_where, count_by_level
from crashsift.functions.values import correlation, array_argmax
from crashsift.operators.grids import Extent, extent_from_bounds
from crashsift.operators.profiling import MAX_SKETCH_TASKS, aggregate_each_column
from crashsift.operators.ranking import OrderStatistics
from crashsift.operators.selection import select_required
from crashsift.rules import HOURS
from crashsift.session import cached, create_small_dataframe

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_AXIS_SCHEMA = (
    "axis string, accidents bigint, mean double, median double, std double, "
    "minimum double, maximum double, value_range double, iqr double"
)


class PointSummary(NamedTuple):
    """The points' extent, the `column_summary` of both axes, and their `corridor_shape`."""

    extent: Extent
    axes: list[Row]
    shape: DataFrame


def column_summary(
    rows: DataFrame, columns: Sequence[str], heading: str = "feature"
) -> DataFrame:
    """Return one row per column: mean, standard deviation, min, max, null and non-null counts."""
    return aggregate_each_column(
        select_required(rows, columns), partial(_column_aggregates, heading)
    )


def summarize_points(rows: DataFrame, x: str = "x", y: str = "y") -> PointSummary:
    """Summarize the rows that have both coordinates in a single pass."""

    def build_axis_struct(name: str) -> Column:
        aggregates = _column_aggregates("axis", name, F.col(name))
        return F.struct(*(expr.alias(alias) for alias, expr in aggregates.items()))

    points_df = select_required(rows, [x, y]).dropna()
    summary_df = points_df.agg(
        F.array(build_axis_struct(x), build_axis_struct(y)).alias("axes"),
        *_corridor_aggregates(x, y),
    )
    axes, *shape = summary_df.first()
    bounds = [bound for axis in axes for bound in (axis.minimum, axis.maximum)]
    return PointSummary(
        extent_from_bounds(x, y, bounds, axes[0].filled_rows),
        axes,
        create_small_dataframe(
            rows.sparkSession, [shape], summary_df.drop("axes").schema.toDDL()
        ),
    )


def axis_statistics(
    rows: DataFrame,
    columns: Sequence[str] = ("x", "y"),
    *,
    summaries: Sequence[Row] = ()
) -> DataFrame:
    """Return one row of statistics per column, including the exact median and interquartile range.

    Spark's exact percentile collects every distinct value in one task, so this uses
    `OrderStatistics`. Passing the columns' ``summaries`` from `summarize_points` saves one pass.
    """
    with cached(select_required(rows, columns)) as values_df:
        summaries = summaries or column_summary(values_df, columns, "axis").collect()
        bounds = {
            row.axis: (row.minimum, row.maximum) for row in summaries if row.filled_rows
        }
        if not all(math.isfinite(high - low) for low, high in bounds.values()):
            raise InputError("quantiles need finite values")
        unpivoted_df = values_df.unpivot([], list(columns), "axis", "value")
        unpivoted_df = unpivoted_df.withColumn("value", F.col("value").cast("double"))
        quartiles = _exact_quartiles(
            OrderStatistics(unpivoted_df, "value", "axis", bounds)
        )

    def build_stats_row(summary: Row) -> dict:
        stats = summary.asDict() | {"accidents": summary.filled_rows}
        if not summary.filled_rows:
            return stats
        q1, median, q3 = quartiles[summary.axis]
        value_range = summary.maximum - summary.minimum
        return stats | {"median": median, "value_range": value_range, "iqr": q3 - q1}

    return create_small_dataframe(
        rows.sparkSession, map(build_stats_row, summaries), _AXIS_SCHEMA
    )


def approximate_quartiles(
    rows: DataFrame,
    columns: Sequence[str] = ("x", "y"),
    by: str = "collision_type",
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each column's quartiles per group and for ``all`` rows, using mergeable sketches.

    An estimate's rank is off by at most ``rank_error`` times the group size.
    """
    accuracy = math.ceil(4 / rank_error)
    sketches = (
        F.struct(
            F.lit(column).alias("axis"),
            F.count(column).alias("accidents"),
            F.percentile_approx(column, list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
        )
        for column in columns
    )
    estimates = (F.get("quartiles", i).alias(name) for i, name in enumerate(QUARTILES))
    return (
        select_required(rows, [by, *columns])
        .dropna(subset=[by])
        .coalesce(MAX_SKETCH_TASKS)
        .rollup(by)
        .agg(F.array(*sketches).alias("sketches"))
        .select(
            F.coalesce(F.col(by).cast("string"), F.lit("all")).alias(by),
            F.inline("sketches"),
        )
        .select(by, "axis", "accidents", *estimates)
    )


def count_statistics(frequency_df: DataFrame, column: str = "accidents") -> DataFrame:
    """Summarize a frequency table's counts in one row; ties for the mode go to the smallest."""
    return frequency_df.agg(
        F.count(column).alias("types"),
        F.avg(column).alias("mean"),
        F.median(column).alias("median"),
        F.mode(column, deterministic=True).alias("mode"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("minimum"),
        F.max(column).alias("maximum"),
        (F.max(column) - F.min(column)).alias("count_range"),
        (F.percentile(column, 0.75) - F.percentile(column, 0.25)).alias("iqr"),
    )


def describe_hours(
    rows: DataFrame,
    by: str = "collision_type",
    hour: str = "hour",
    *,
    weight: str | None = None
) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of each group's hours.

    Each group is first pre-aggregated to one count per hour of the day.
    """
    counts_df = (
        rows.groupBy(by, hour)
        .agg(count_where(F.isnotnull(by) & F.isnotnull(hour), weight).alias("count"))
        .filter(F.col("count") > 0)
    )
    value, count = F.col(hour), F.col("count")
    size, total = F.sum(count), F.sum(count * value)
    sum_squares = F.sum(count * value * value) - total * (total / size)
    return counts_df.groupBy(by).agg(
        size.alias("accidents"),
        (total / size).alias("mean"),
        F.sqrt(F.try_divide(sum_squares, size - 1)).alias("std"),
        F.min(value).alias("minimum"),
        *(
            F.percentile(value, quantile, count).alias(name)
            for name, quantile in QUARTILES.items()
        ),
        F.max(value).alias("maximum"),
    )


def hour_mode_and_mean(counts_column: str) -> dict[str, Column]:
    """Return the modal hour (earliest on ties) and circular mean from an array of hourly counts."""
    return {
        "modal_hour": array_argmax(counts_column),
        "circular_mean_hour": circular_mean(counts_column),
    }


def hour_peaks(
    rows: DataFrame,
    by: str = "collision_type",
    hour: str = "hour",
    *,
    weight: str | None = None
) -> DataFrame:
    """Return each group's modal hour, the count for that hour, and the circular mean hour."""
    return (
        rows.dropna(subset=[by])
        .groupBy(by)
        .agg(count_by_level(hour, HOURS, weight).alias("hours"))
        .withColumns(
            {**hour_mode_and_mean("hours"), "modal_accidents": F.array_max("hours")}
        )
        .filter(F.col("modal_accidents") > 0)
        .select(by, "modal_hour", "modal_accidents", "circular_mean_hour")
    )


def corridor_shape(rows: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Return one row with the longitude-latitude correlation and the aspect factor for a map."""
    return select_required(rows, [x, y]).dropna().agg(*_corridor_aggregates(x, y))


def _column_aggregates(heading: str, name: str, values: Column) -> dict[str, Column]:
    numeric_values = values.cast("double")
    return {
        heading: F.lit(name),
        "mean": F.avg(numeric_values),
        "std": F.stddev_samp(numeric_values),
        "minimum": F.min(numeric_values),
        "maximum": F.max(numeric_values),
        "missing_rows": count_where(F.isnull(numeric_values)),
        "filled_rows": F.count(numeric_values),
    }


def _corridor_aggregates(x: str, y: str) -> list[Column]:
    return [
        F.count("*").alias("accidents"),
        correlation(x, y).alias("correlation"),
        (1 / F.cos(F.radians(F.avg(y)))).alias("aspect_factor"),
    ]


def _exact_quartiles(order_stats: OrderStatistics) -> dict[Hashable, list[float]]:
    positions = {
        group: [quantile * (size - 1) for quantile in QUARTILES.values()]
        for group, size in order_stats.sizes.items()
    }
    values = order_stats.at(
        (group, to_rank(position))
        for group in positions
        for position in positions[group]
        for to_rank in (math.floor, math.ceil)
    )

    def interpolate(group: Hashable, position: float) -> float:
        lower = values[group, math.floor(position)]
        upper = values[group, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        group: [interpolate(group, position) for position in positions[group]]
        for group in positions
    }
