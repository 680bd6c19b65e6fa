"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from crashsift.operators.encoding import with_model_features
from crashsift.operators.validation import clean_rows
from crashsift.rules import DEFAULT_RULES, StudyRules
from crashsift.sources.tables import read_reports

# Study table columns that follow the row ID.
CLEAN_COLUMNS = (
    "occurred_at",
    "severity",
    "x",
    "y",
    "collision_type",
    "hour",
    "time_bin",
)


def read_clean_reports(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Read valid archive reports with a stated collision type, without deduplicating."""
    rules.require_study_labels()
    return clean_rows(read_reports(spark, data_dir), rules)


def read_model_inputs(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Read clean reports and add the cyclic hour and one-hot severity features."""
    return with_model_features(read_clean_reports(spark, data_dir, rules))
