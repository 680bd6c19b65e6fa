"""Descriptive statistics for accidents by collision type, time and severity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashsift.functions.tallies import count_where, count_by_level
from crashsift.functions.times import time_bin
from crashsift.functions.values import percent, array_argmax
from crashsift.operators import crosstabs, grids, summaries
from crashsift.operators.independence import chi_square_tests, contingency_cells
from crashsift.operators.profiling import audit
from crashsift.operators.validation import clean_rows
from crashsift.plans.inputs import read_clean_reports
from crashsift.rules import (
    COLLISION_TYPES,
    DEFAULT_RULES,
    HOURS,
    SEVERITIES,
    TIME_BINS,
    StudyRules,
)
from crashsift.session import cached, checkpoint_dataframe, run_concurrently
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import read_reports

# Candidate features to test for association with the collision type.
FACTORS = (
    "severity",
    "time_bin",
    "year",
    "weekday",
    "weather",
    "road",
    "location_text",
)


def describe_accidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full exploratory analysis and return an overview by collision type.

    The reports are audited and cleaned once. Spatial tables are computed from the clean rows, and
    all others from ``accident_counts`` (aggregated by type, severity and hour). Each table is
    written under the name of the corresponding standalone job.
    """
    rules.require_study_labels()
    output = OutputFolder(spark, output_dir, "describe_accidents")
    reports_df = read_reports(spark, data_dir)
    projected_df = clean_rows(reports_df, rules).select(
        "collision_type", "severity", "hour", "x", "y"
    )
    with cached(projected_df) as clean_df:
        extent, axis_summaries, correlation_df = summaries.summarize_points(clean_df)
        write_tasks = [
            lambda: _describe_categories(output, clean_df, extent),
            lambda: output.write("audit_accidents", audit(reports_df, rules)),
            lambda: output.write(
                "coordinate_statistics",
                summaries.axis_statistics(clean_df, summaries=axis_summaries),
            ),
            lambda: output.write("coordinate_correlation", correlation_df),
            lambda: output.write(
                "hexagon_density", grids.hexagon_counts(clean_df, extent)
            ),
        ]
        overview_df, *_ = run_concurrently(spark, write_tasks)
    return overview_df


def collision_frequency(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Rank collision types by frequency, with each type's percentage of the total."""
    return crosstabs.frequency_table(read_clean_reports(spark, data_dir, rules))


def collision_count_statistics(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Measure class imbalance with summary statistics of the accident counts per collision type."""
    return _count_statistics(read_clean_reports(spark, data_dir, rules))


def hour_statistics(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize accident hour per collision type: count, mean, stddev, min, max and quartiles."""
    return summaries.describe_hours(read_clean_reports(spark, data_dir, rules))


def peak_hours(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the modal hour and circular mean hour for each collision type."""
    return summaries.hour_peaks(read_clean_reports(spark, data_dir, rules))


def time_bin_distribution(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return each collision type's night, morning, afternoon and evening percentages."""
    return _time_bin_shares(read_clean_reports(spark, data_dir, rules))


def hourly_collision_profile(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Count accidents for every hour and collision type pair, with percentages within each type."""
    return _hourly_profile(read_clean_reports(spark, data_dir, rules))


def hourly_pattern_correlations(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Correlate hourly accident counts for each pair of collision types."""
    return _hourly_correlations(read_clean_reports(spark, data_dir, rules))


def yearly_collision_shares(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the collision type distribution per year, to check for drift across pooled years."""
    clean_df = read_clean_reports(spark, data_dir, rules)
    return crosstabs.crosstab(clean_df, "year", "collision_type", COLLISION_TYPES)


def severity_distribution(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return severity percentages per collision type, ranked ascending within each severity."""
    return _severity_shares(read_clean_reports(spark, data_dir, rules))


def severity_count_correlations(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Correlate accident counts across collision types for each pair of severities."""
    return _severity_correlations(read_clean_reports(spark, data_dir, rules))


def association_tests(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Run a chi-square test of independence between each candidate feature and collision type."""
    clean_df = read_clean_reports(spark, data_dir, rules).withColumn(
        "weekday", F.weekday("occurred_at")
    )
    unpivoted_df = crosstabs.unpivot_columns(
        clean_df, FACTORS, keep=["collision_type"], name="factor"
    )
    tests_df = chi_square_tests(
        contingency_cells(unpivoted_df, "value", by=["factor"]), by=["factor"]
    )
    return tests_df.select(
        "factor", "accidents", "chi_square", "dof", "p_value", "cells_below_five"
    )


def _describe_categories(
    output: OutputFolder, clean_df: DataFrame, extent: grids.Extent
) -> DataFrame:
    """Write the hotspot, frequency, time and severity tables, and return the overview."""
    hotspot_df = checkpoint_dataframe(
        grids.find_densest_cell(clean_df, extent).drop(*grids.CELL_COLUMNS)
    )
    in_hotspot = grids.is_in_cell(hotspot_df.first(), extent)
    by_category_df = clean_df.groupBy("collision_type", "severity", "hour").agg(
        F.count("*").alias("reports"), count_where(in_hotspot).alias("in_densest_cell")
    )
    counts_df = output.write(
        "accident_counts", by_category_df.withColumn("time_bin", time_bin())
    )
    summarizers = {
        "collision_frequency": crosstabs.frequency_table,
        "collision_count_statistics": _count_statistics,
        "hour_statistics": summaries.describe_hours,
        "peak_hours": summaries.hour_peaks,
        "time_bin_distribution": _time_bin_shares,
        "hourly_collision_profile": _hourly_profile,
        "hourly_pattern_correlations": _hourly_correlations,
        "severity_distribution": _severity_shares,
        "severity_count_correlations": _severity_correlations,
    }
    tables = {
        name: summarize(counts_df, weight="reports")
        for name, summarize in summarizers.items()
    }
    tables |= {
        "densest_cell": hotspot_df,
        "overview": _overview(counts_df, extent.points),
    }
    return output.write_all(tables)["overview"]


def _overview(counts_df: DataFrame, total_count: int) -> DataFrame:
    accident_count = F.sum("reports")
    night_bin, *_ = TIME_BINS

    def percent_where(condition: Column) -> Column:
        return percent(count_where(condition, "reports"), accident_count)

    return counts_df.groupBy("collision_type").agg(
        accident_count.alias("accidents"),
        percent(accident_count, F.lit(total_count)).alias("percent"),
        (F.sum(F.col("hour") * F.col("reports")) / accident_count).alias("mean_hour"),
        array_argmax(count_by_level("hour", HOURS, "reports")).alias("modal_hour"),
        percent_where(F.col("time_bin") == night_bin).alias("night_percent"),
        percent_where(F.col("severity") == "Injury").alias("injury_percent"),
        percent_where(F.col("severity") == "Fatal").alias("fatal_percent"),
        F.sum("in_densest_cell").alias("densest_cell_accidents"),
    )


def _count_statistics(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return summaries.count_statistics(crosstabs.frequency_table(rows, weight=weight))


def _time_bin_shares(rows: DataFrame, weight: str | None = None) -> DataFrame:
    column_names = {label: f"{label.split()[0].lower()}_percent" for label in TIME_BINS}
    return crosstabs.pivot_percentages(
        rows, "collision_type", "time_bin", column_names, weight=weight
    )


def _hourly_profile(rows: DataFrame, weight: str | None = None) -> DataFrame:
    crosstab_df = crosstabs.crosstab(
        rows, "collision_type", "hour", HOURS, by_levels=COLLISION_TYPES, weight=weight
    )
    percent_of_type = F.col("percent").alias("percent_of_type")
    return crosstab_df.select("hour", "collision_type", "accidents", percent_of_type)


def _hourly_correlations(rows: DataFrame, weight: str | None = None) -> DataFrame:
    correlations_df = crosstabs.count_correlations(
        rows,
        "collision_type",
        COLLISION_TYPES,
        "hour",
        over_levels=HOURS,
        weight=weight,
    )
    return correlations_df.toDF("type_a", "type_b", "correlation")


def _severity_shares(rows: DataFrame, weight: str | None = None) -> DataFrame:
    rank_window = Window.partitionBy("severity").orderBy("percent", "collision_type")
    shares_df = crosstabs.crosstab(
        rows, "collision_type", "severity", SEVERITIES, weight=weight
    )
    return shares_df.withColumn("share_rank", F.row_number().over(rank_window))


def _severity_correlations(rows: DataFrame, weight: str | None = None) -> DataFrame:
    return crosstabs.count_correlations(
        rows, "severity", SEVERITIES, "collision_type", weight=weight
    )
