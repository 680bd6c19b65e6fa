"""The five validation checks for accident reports, and the cleaning based on them.

Error tagging and cleaning are row-level, so they work on both batch and streaming DataFrames.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.errors import ValidationError
from crashsift.functions.free_form_times import parse_free_form_timestamp
from crashsift.functions.times import (
    extract_validated_hour,
    parse_validated_timestamp,
    is_standard_timestamp,
    time_bin,
)
from crashsift.functions.values import first_match
from crashsift.operators.selection import require_columns
from crashsift.rules import DEFAULT_RULES, STUDY_COLUMNS, StudyRules

# The checks in evaluation order. A row's error code is the first check it fails.
ERROR_CODES = (
    "bad_severity",
    "bad_collision_type",
    "missing_value",
    "out_of_bounds",
    "bad_time",
)

# The checks that report invalid labels, mapped to the column they validate.
LABEL_ERROR_COLUMNS = {
    "bad_severity": "severity",
    "bad_collision_type": "collision_type",
}

# Maximum number of invalid labels included in an exception; `verdict` lists them all.
_MAX_REPORTED_LABELS = 20


def has_invalid_coordinates(rules: StudyRules = DEFAULT_RULES) -> Column:
    """Check whether a row's coordinates are missing or outside the road's bounding box."""
    return ~_is_within_bounds(rules).eqNullSafe(True)


def failure_conditions(rules: StudyRules = DEFAULT_RULES) -> dict[str, Column]:
    """Map each check, in evaluation order, to a condition that is true for the rows failing it."""
    missing_conditions = [*map(F.isnull, STUDY_COLUMNS), F.isnan("x"), F.isnan("y")]
    return {
        "bad_severity": ~F.col("severity").isin(*rules.severities),
        "bad_collision_type": ~F.col("collision_type").isin(*rules.allowed_types),
        "missing_value": reduce(or_, missing_conditions),
        "out_of_bounds": has_invalid_coordinates(rules),
        "bad_time": F.isnotnull("datetime_pst") & ~_has_parseable_time(rules),
    }


def with_validation_error(
    reports: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``fault``: the error code of the first check that a row fails, or null if it is valid."""
    require_columns(reports, STUDY_COLUMNS)
    error_code = first_match(
        (condition, name) for name, condition in failure_conditions(rules).items()
    )
    return reports.withColumn("fault", error_code)


def faulty_rows(reports: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Return the invalid rows, each with its error code in ``fault``."""
    return with_validation_error(reports, rules).filter(F.isnotnull("fault"))


def filter_valid_rows(
    reports: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid rows, including unstated collision types, with time fields added."""
    return _filter_by_rules(reports, rules, rules.allowed_types)


def clean_rows(reports: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Return the valid rows that have a stated collision type, with time fields added."""
    return _filter_by_rules(reports, rules, rules.stated_types)


def with_time_fields(
    df: DataFrame, timestamp: Column, hour: Column | None = None
) -> DataFrame:
    """Add ``timestamp`` as ``occurred_at``, with its ``year``, ``hour`` and ``time_bin``.

    Pass ``hour`` to use a cheaper expression for the timestamp's hour.
    """
    hour = F.hour("occurred_at") if hour is None else hour
    return (
        df.withColumn("occurred_at", timestamp)
        .withColumns({"year": F.year("occurred_at"), "hour": hour})
        .withColumn("time_bin", time_bin())
    )


def cleaning_counts(rules: StudyRules = DEFAULT_RULES) -> list[Column]:
    """Build total, rejected, unstated and kept counts over the output of `with_validation_error`."""
    is_valid = F.isnull("fault")
    is_unstated = F.col("collision_type") == rules.unstated
    return [
        F.count("*").alias("rows_read"),
        F.count("fault").alias("rejected"),
        F.count_if(is_valid & is_unstated).alias("unstated"),
        F.count_if(is_valid & ~is_unstated).alias("kept"),
    ]


def collect_invalid_labels(error_code: str, is_invalid: Column) -> Column:
    """Aggregate the distinct labels that fail the check ``error_code``, in code-point order."""
    if error_code not in LABEL_ERROR_COLUMNS:
        return F.array().cast("array<string>")
    return F.sort_array(
        F.collect_set(F.when(is_invalid, F.col(LABEL_ERROR_COLUMNS[error_code])))
    )


def verdict(reports: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per check: failing row count, invalid labels, and whether it fails first.

    Checks are counted independently of each other, in a single pass.
    """
    require_columns(reports, STUDY_COLUMNS)
    results = (
        F.struct(
            F.lit(check_no).alias("check_no"),
            F.lit(name).alias("check_name"),
            F.count_if(condition).alias("failing_rows"),
            collect_invalid_labels(name, condition).alias("offenders"),
        )
        for check_no, (name, condition) in enumerate(
            failure_conditions(rules).items(), 1
        )
    )
    first_failure = F.get(
        F.filter("results", lambda result: result.failing_rows > 0), 0
    )
    return (
        reports.agg(F.array(*results).alias("results"))
        .select(F.inline("results"), first_failure.check_no.alias("first_failure"))
        .withColumn("stops_job", F.equal_null("check_no", "first_failure"))
        .drop("first_failure")
    )


def require_valid(reports: DataFrame, rules: StudyRules = DEFAULT_RULES) -> None:
    """Raise `ValidationError` for the first failing check, with a capped list of invalid labels."""
    failures_df = verdict(reports, rules).filter("stops_job")
    failure = failures_df.withColumn(
        "offenders", F.slice("offenders", 1, _MAX_REPORTED_LABELS)
    ).first()
    if failure:
        raise ValidationError(
            failure.check_name, failure.failing_rows, failure.offenders
        )


def _is_within_bounds(rules: StudyRules) -> Column:
    return F.col("x").between(*rules.x_range) & F.col("y").between(*rules.y_range)


def _has_parseable_time(rules: StudyRules) -> Column:
    if rules.free_form_times:
        return parse_free_form_timestamp("datetime_pst").isNotNull()
    return is_standard_timestamp("datetime_pst")


def _filter_by_rules(
    reports: DataFrame, rules: StudyRules, collision_types: tuple[str, ...]
) -> DataFrame:
    """Filter with simple predicates on source columns, so they can be pushed down to the scan."""
    require_columns(reports, STUDY_COLUMNS)
    valid_df = reports.filter(
        F.col("collision_type").isin(*collision_types)
        & F.col("severity").isin(*rules.severities)
        & _is_within_bounds(rules)
        & _has_parseable_time(rules)
    )
    if rules.free_form_times:
        return with_time_fields(valid_df, parse_free_form_timestamp("datetime_pst"))
    return with_time_fields(
        valid_df,
        parse_validated_timestamp("datetime_pst"),
        extract_validated_hour("datetime_pst"),
    )
