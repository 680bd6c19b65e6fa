"""Frequency tables and crosstabs for categorical columns.

The counted column has a fixed list of levels, so each table needs one aggregation into count arrays
with map-side combine, and unobserved levels keep a zero count. Rows with a null group or value are
excluded. Unlisted values get no cell, but still count towards their group's total.

For pre-aggregated input, ``weight`` names the count column. This allows many tables to be derived
from a single pass over the reports.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.functions.tallies import count_where, count_by_level
from crashsift.functions.values import correlation, level_at, percent
from crashsift.rules import COLLISION_TYPES
from crashsift.session import one_row


def frequency_table(
    rows: DataFrame,
    column: str = "collision_type",
    levels: Sequence = COLLISION_TYPES,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Return each observed level's count, percentage and rank, breaking ties by level order."""

    def build_entry(count: Column, position: Column) -> Column:
        return F.struct(-count, position.alias("position"), count.alias("accidents"))

    ranked = F.sort_array(F.transform("counts", build_entry))
    return (
        rows.agg(*_total_and_counts(column, levels, weight))
        .select("total", F.posexplode(ranked).alias("place", "entry"))
        .select(
            level_at(F.col("entry.position"), levels).alias(column),
            "entry.accidents",
            percent("entry.accidents", "total").alias("percent"),
            (F.col("place") + 1).alias("frequency_rank"),
        )
        .filter(F.col("accidents") > 0)
    )


def crosstab(
    rows: DataFrame,
    by: str,
    column: str,
    levels: Sequence,
    *,
    by_levels: Sequence | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and level, with its count and percentage of the group total.

    If ``by_levels`` is given, exactly those groups appear. Empty groups have null percentages.
    """
    cells = F.arrays_zip(F.lit(list(levels)), "counts")
    return (
        _level_counts_by_group(rows, by, column, levels, by_levels, weight)
        .select(by, "total", F.inline(cells).alias(column, "accidents"))
        .select(by, column, "accidents", percent("accidents", "total").alias("percent"))
    )


def pivot_percentages(
    rows: DataFrame,
    by: str,
    column: str,
    level_aliases: Mapping[object, str],
    *,
    weight: str | None = None,
) -> DataFrame:
    """Return `crosstab` in wide format: one row per group and one percentage column per level."""
    percent_columns = (
        percent(F.get("counts", position), "total").alias(alias)
        for position, alias in enumerate(level_aliases.values())
    )
    return _level_counts_by_group(
        rows, by, column, list(level_aliases), None, weight
    ).select(by, *percent_columns)


def stacked_crosstabs(
    rows: DataFrame, by: Sequence[str], dimensions: Mapping[str, Sequence]
) -> DataFrame:
    """Compute several crosstabs over the same groups in one pass, stacked by ``dimension``."""
    dimension_counts = (
        F.struct(
            F.lit(column).alias("dimension"),
            F.lit([str(level) for level in levels]).alias("categories"),
            *_total_and_counts(column, levels),
        )
        for column, levels in dimensions.items()
    )
    cells = F.inline(F.arrays_zip("categories", "counts")).alias(
        "category", "accidents"
    )
    return (
        rows.dropna(subset=list(by))
        .groupBy(*by)
        .agg(F.array(*dimension_counts).alias("tallies"))
        .select(*by, F.inline("tallies"))
        .select(*by, "dimension", cells, "total")
        .withColumn("percent", percent("accidents", "total"))
        .drop("total")
    )


def count_correlations(
    rows: DataFrame,
    column: str,
    levels: Sequence,
    over: str,
    *,
    over_levels: Sequence | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return the long-format correlation matrix of level counts across the values of ``over``.

    Unobserved values in ``over_levels`` are zero-filled. The result has one row per cell
    (``<column>_a``, ``<column>_b``); the correlation is null when either count series is constant.
    """
    counts_df = _level_counts_by_group(
        rows, over, column, levels, over_levels, weight
    ).select("counts")
    # An array of nulls is ignored by the aggregates but keeps the matrix complete for empty input.
    placeholder_df = one_row(rows.sparkSession).select(
        F.array_repeat(F.lit(None), len(levels))
    )
    return (
        counts_df.union(placeholder_df)
        .select("counts", F.posexplode("counts").alias("a", "count_a"))
        .select("a", "count_a", F.posexplode("counts").alias("b", "count_b"))
        .groupBy("a", "b")
        .agg(correlation("count_a", "count_b").alias("correlation"))
        .select(
            level_at("a", levels).alias(f"{column}_a"),
            level_at("b", levels).alias(f"{column}_b"),
            "correlation",
        )
    )


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str], name: str
) -> DataFrame:
    """Unpivot ``columns`` into a ``name`` column and a string ``value`` column, dropping nulls."""
    pairs = ((F.lit(column), F.col(column).cast("string")) for column in columns)
    stacked = F.stack(F.lit(len(columns)), *chain.from_iterable(pairs)).alias(
        name, "value"
    )
    return rows.select(*keep, stacked).filter(F.isnotnull("value"))


def _total_and_counts(
    column: str, levels: Sequence, weight: str | None = None
) -> list[Column]:
    total = count_where(F.isnotnull(column), weight)
    return [
        total.alias("total"),
        count_by_level(column, levels, weight).alias("counts"),
    ]


def _level_counts_by_group(
    rows: DataFrame,
    by: str,
    column: str,
    levels: Sequence,
    by_levels: Sequence | None,
    weight: str | None,
) -> DataFrame:
    """Count levels for each group in ``by_levels``, defaulting to groups with a non-null value."""
    if by_levels is None:
        group_filter = F.isnotnull(by) & (F.col("total") > 0)
    else:
        # Null-valued placeholder rows make every group appear without affecting the counts.
        groups_df = one_row(rows.sparkSession).select(
            F.explode(F.lit(list(by_levels))).alias(by)
        )
        rows = rows.unionByName(groups_df, allowMissingColumns=True)
        group_filter = F.array_contains(F.lit(list(by_levels)), F.col(by))
    return (
        rows.groupBy(by)
        .agg(*_total_and_counts(column, levels, weight))
        .filter(group_filter)
    )
