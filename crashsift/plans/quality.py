"""Data quality audits of the archive: profiling, validation and the impact of cleaning."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.functions.values import percent
from crashsift.operators import consistency, profiling, validation
from crashsift.operators.crosstabs import unpivot_columns
from crashsift.operators.duplicates import count_duplicates, find_duplicate_rows
from crashsift.operators.selection import filter_out_of_range, select_required
from crashsift.operators.versions import REPORT_ID
from crashsift.plans.inputs import read_clean_reports
from crashsift.rules import (
    DEFAULT_RULES,
    HOURS,
    STUDY_COLUMNS,
    UTC_OFFSET_HOURS,
    StudyRules,
)
from crashsift.sources.tables import read_reports


def audit_accidents(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Audit the raw study columns: missing values, duplicates, labels and invalid coordinates."""
    return profiling.audit(read_reports(spark, data_dir), rules)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's data type and its counts of populated and missing values."""
    return profiling.profile_columns(read_reports(spark, data_dir))


def approx_distinct_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish identifiers, categories and free text."""
    return profiling.estimate_distinct_counts(
        read_reports(spark, data_dir).drop("row_id")
    )


def validation_verdict(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Run strict validation on the archive and report which check would fail the job."""
    return validation.verdict(read_reports(spark, data_dir), rules)


def invalid_coordinate_rows(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Find the reports whose coordinates are missing or outside the road's bounding box."""
    reports = select_required(
        read_reports(spark, data_dir), ["row_id", REPORT_ID, "x", "y"]
    )
    problem = F.when(F.isnull("x") | F.isnull("y"), "missing").otherwise("outside")
    return reports.filter(validation.has_invalid_coordinates(rules)).withColumn(
        "problem", problem
    )


def out_of_range_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reports whose ``time_utc`` string starts with an hour outside 0 to 23."""
    reports = select_required(read_reports(spark, data_dir), ["row_id", "time_utc"])
    hour = F.regexp_extract("time_utc", r"^(-?\d{1,9}):", 1).try_cast("int")
    return filter_out_of_range(
        reports.withColumn("written_hour", hour), "written_hour", (0, HOURS[-1])
    )


def utc_time_mismatches(
    spark: SparkSession, data_dir: str, *, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> DataFrame:
    """Find the reports whose UTC time is missing, invalid or inconsistent with their local time."""
    mismatches = consistency.find_timestamp_conflicts(
        read_reports(spark, data_dir), utc_offset_hours
    )
    return mismatches.select(
        "row_id", "date_utc", "time_utc", "expected_utc", "seconds_off"
    )


def casualty_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reports whose casualty counts are inconsistent with their totals or severity."""
    mismatches = consistency.find_casualty_conflicts(read_reports(spark, data_dir))
    return mismatches.select(
        "row_id",
        "severity",
        "implied_severity",
        "killed_total",
        "injured_total",
        "conflicts",
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates by study columns, full row and ID to separate true from apparent ones."""
    reports = read_reports(spark, data_dir).drop("row_id")
    counts_by_scope = {
        "study_columns": count_duplicates(reports, STUDY_COLUMNS),
        "source_row": count_duplicates(reports, reports.columns, by_digest=True),
        "identifier": count_duplicates(reports, [REPORT_ID]),
    }
    scope_dfs = (
        df.select(F.lit(scope).alias("scope"), "*")
        for scope, df in counts_by_scope.items()
    )
    return reduce(DataFrame.union, scope_dfs)


def apparent_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report that shares time, severity, location and collision type with another."""
    reports = select_required(
        read_reports(spark, data_dir), ["row_id", REPORT_ID, *STUDY_COLUMNS]
    )
    return find_duplicate_rows(reports, STUDY_COLUMNS)


def unstated_share_by_group(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Show how dropping unstated collision types biases the study, by year, severity and agency."""
    reports = validation.filter_valid_rows(read_reports(spark, data_dir), rules)
    dimensions = ["year", "severity", "reporting_agency"]
    unstated_count = F.count_if(F.col("collision_type") == rules.unstated)
    return (
        unpivot_columns(reports, dimensions, keep=["collision_type"], name="dimension")
        .groupBy("dimension", "value")
        .agg(F.count("*").alias("reports"), unstated_count.alias("unstated"))
        .withColumn("unstated_percent", percent("unstated", "reports"))
    )


def clean_value_ranges(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the cleaned table's row count and its timestamp, hour and coordinate ranges."""
    min_max_exprs = (
        agg_func(column).alias(f"{column}_{suffix}")
        for column in ("hour", "x", "y")
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    )
    return read_clean_reports(spark, data_dir, rules).agg(
        F.count("*").alias("accidents"),
        F.min("occurred_at").alias("first_time"),
        F.max("occurred_at").alias("last_time"),
        *min_max_exprs,
    )
