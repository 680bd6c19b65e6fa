"""Spatial analysis of accidents: coordinates, density grids, hotspots and addresses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashsift.functions.addresses import is_non_blank, standardize_address
from crashsift.functions.tallies import sum_count_arrays, count_by_level
from crashsift.functions.values import (
    argmax_level,
    encode_ordinal,
    percent,
    array_argmax,
)
from crashsift.operators import grids, summaries
from crashsift.operators.grids import CELL_COLUMNS, GRID_BINS, HEXAGONS_ACROSS
from crashsift.plans.inputs import read_clean_reports
from crashsift.rules import (
    COLLISION_TYPES,
    DEFAULT_RULES,
    HOURS,
    SEVERITIES,
    StudyRules,
)


def coordinate_statistics(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize longitude and latitude, with their exact median and interquartile range."""
    return summaries.axis_statistics(read_clean_reports(spark, data_dir, rules))


def approx_coordinate_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    rank_error: float = 0.001,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate coordinate quartiles, overall and by collision type, in a single pass."""
    clean_df = read_clean_reports(spark, data_dir, rules)
    return summaries.approximate_quartiles(clean_df, rank_error=rank_error)


def coordinate_correlation(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the road corridor's longitude-latitude correlation and map aspect factor."""
    return summaries.corridor_shape(read_clean_reports(spark, data_dir, rules))


def density_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    bins: int = GRID_BINS,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Count accidents on an equal-width grid over the data's bounding box."""
    clean_df = read_clean_reports(spark, data_dir, rules)
    return grids.cell_counts(clean_df, grids.compute_extent(clean_df), bins)


def densest_cell(
    spark: SparkSession,
    data_dir: str,
    *,
    bins: int = GRID_BINS,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the density grid cell with the most accidents."""
    clean_df = read_clean_reports(spark, data_dir, rules)
    return grids.find_densest_cell(clean_df, grids.compute_extent(clean_df), bins).drop(
        *CELL_COLUMNS
    )


def densest_cell_by_type_and_year(
    spark: SparkSession,
    data_dir: str,
    *,
    bins: int = GRID_BINS,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the densest cell for each collision type and year on a shared grid."""
    clean_df = read_clean_reports(spark, data_dir, rules)
    extent = grids.compute_extent(clean_df)
    return grids.find_densest_cell_by_group(
        clean_df, extent, ["collision_type", "year"], bins
    )


def hexagon_density(
    spark: SparkSession,
    data_dir: str,
    *,
    across: int = HEXAGONS_ACROSS,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Count accidents in hexagonal bins for a log-scale density map."""
    clean_df = read_clean_reports(spark, data_dir, rules)
    return grids.hexagon_counts(clean_df, grids.compute_extent(clean_df), across)


def hotspot_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    bins: int = GRID_BINS,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Profile the densest grid cells by peak hour, severity and most frequent collision type."""
    clean_df = read_clean_reports(spark, data_dir, rules)
    extent = grids.compute_extent(clean_df)
    sort_keys = [F.desc("accidents"), *CELL_COLUMNS]
    top_cells = (
        grids.with_cell_indices(clean_df, extent, bins)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("*").alias("accidents"),
            F.count_if(F.col("severity").isin("Injury", "Fatal")).alias("casualties"),
            count_by_level("hour", HOURS).alias("hours"),
            count_by_level("collision_type", COLLISION_TYPES).alias("types"),
        )
        .orderBy(*sort_keys)
        .limit(top)
    )
    return top_cells.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("hotspot_rank"),
        *CELL_COLUMNS,
        "accidents",
        percent("accidents", F.lit(extent.points)).alias("percent"),
        percent("casualties", "accidents").alias("casualty_percent"),
        array_argmax("hours").alias("modal_hour"),
        argmax_level("types", COLLISION_TYPES).alias("leading_type"),
    )


def address_profiles(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Profile each standardized address by count, severity, peak hour and top collision type.

    Rows are pre-aggregated by raw address, so each distinct value is standardized only once.
    """
    raw_address_stats = (
        read_clean_reports(spark, data_dir, rules)
        .filter(is_non_blank("address"))
        .groupBy("address")
        .agg(
            F.count("*").alias("accidents"),
            F.sum(encode_ordinal("severity", SEVERITIES)).alias("gravity"),
            count_by_level("hour", HOURS).alias("hours"),
            count_by_level("collision_type", COLLISION_TYPES).alias("types"),
        )
    )
    return (
        raw_address_stats.groupBy(standardize_address("address").alias("address"))
        .agg(
            F.sum("accidents").alias("accidents"),
            F.count("*").alias("spellings"),
            (F.sum("gravity") / F.sum("accidents")).alias("mean_severity"),
            sum_count_arrays("hours", len(HOURS)).alias("hours"),
            sum_count_arrays("types", len(COLLISION_TYPES)).alias("types"),
        )
        .select(
            "address",
            "accidents",
            "spellings",
            "mean_severity",
            array_argmax("hours").alias("modal_hour"),
            argmax_level("types", COLLISION_TYPES).alias("leading_type"),
        )
    )
