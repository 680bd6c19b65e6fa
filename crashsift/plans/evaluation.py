"""Jobs that evaluate class probabilities submitted by external classifiers.

Scores are validated and deduplicated. A row is valid if its actual type is one of the seven
collision types and it has seven probabilities in [0, 1]. The predicted type is the one with the
highest probability, taking the first on ties.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.operators import curves, metrics
from crashsift.plans.inputs import read_clean_reports
from crashsift.rules import COLLISION_TYPES, DEFAULT_RULES, StudyRules
from crashsift.sources.tables import read_table

_DECISION = ("actual_type", "predicted_type")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare classifiers by accuracy, balanced accuracy and macro-averaged metrics."""
    return curves.compare_models(_read_valid_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix over collision types."""
    return metrics.confusion_counts(
        _read_deduplicated_scores(spark, data_dir, *_DECISION)
    )


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per classifier and type, with their averages."""
    return metrics.classification_report(
        _read_deduplicated_scores(spark, data_dir, *_DECISION)
    )


def baseline_targets(
    spark: SparkSession, data_dir: str, *, baseline: str = "baseline"
) -> DataFrame:
    """Check that each classifier beats the majority class and baseline, with no zero-recall type."""
    return metrics.check_acceptance_targets(
        _read_deduplicated_scores(spark, data_dir, *_DECISION), baseline=baseline
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise classifier agreement and how often each is correct when they disagree."""
    return metrics.pairwise_agreement(_read_valid_scores(spark, data_dir))


def average_precision_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact one-vs-rest average precision per classifier and collision type."""
    return curves.average_precision(_read_valid_scores(spark, data_dir))


def approx_average_precision(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.01
) -> DataFrame:
    """Estimate each classifier's macro average precision without a full sort of its scores."""
    return curves.estimate_macro_average_precision(
        _read_valid_scores(spark, data_dir), tolerance=tolerance
    )


def best_class_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold that maximizes F1 for each classifier and collision type."""
    return curves.best_thresholds(_read_valid_scores(spark, data_dir))


def error_slices(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each classifier's accuracy and loss by accident severity and time bin."""
    accidents_df = read_clean_reports(spark, data_dir, rules).select(
        "row_id", "severity", "time_bin"
    )
    return (
        _read_deduplicated_scores(spark, data_dir, "is_right", "loss")
        .join(accidents_df, "row_id")
        .groupBy("model_name", "severity", "time_bin")
        .agg(*metrics.accuracy_and_loss())
    )


def prior_corrected_decisions(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Correct predictions for class imbalance by dividing each probability by its class count.

    Counts come from the cleaned archive. A type that is absent from it is never predicted.
    """
    prediction_columns = {
        "plain_type": F.col("predicted_type"),
        "corrected_type": metrics.prior_corrected_type(
            _type_counts(spark, data_dir, rules)
        ),
    }
    predictions_df = _read_valid_scores(spark, data_dir).withColumns(prediction_columns)
    return metrics.deduplicate_scores(
        predictions_df, "actual_type", *prediction_columns
    )


def decision_rule_comparison(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Measure how prior correction trades accuracy for balanced accuracy.

    Returns one row per classifier and ``rule`` (``plain`` or ``corrected``).
    """
    predictions_df = (
        prior_corrected_decisions(spark, data_dir, rules=rules)
        .withColumnsRenamed({"plain_type": "plain", "corrected_type": "corrected"})
        .unpivot(
            ["model_name", "actual_type"],
            ["plain", "corrected"],
            "rule",
            "predicted_type",
        )
        .filter(F.isnotnull("predicted_type"))
    )
    return metrics.classification_metrics(predictions_df, by=["rule"])


def _type_counts(
    spark: SparkSession, data_dir: str, rules: StudyRules
) -> dict[str, int]:
    counts = (
        read_clean_reports(spark, data_dir, rules)
        .groupBy("collision_type")
        .count()
        .collect()
    )
    return dict.fromkeys(COLLISION_TYPES, 0) | dict(counts)


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "submitted_scores"))


def _read_deduplicated_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return metrics.deduplicate_scores(_read_valid_scores(spark, data_dir), *columns)
