"""Evaluation metrics for classifiers.

The input has one row per model and record, with ``model_name``, ``actual_type`` and
``predicted_type``. All metrics are derived from per-model counts, so skew towards one model does
not increase its shuffle cost. Ratios with a zero denominator evaluate to 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.functions.probabilities import is_probability_array, cross_entropy
from crashsift.functions.tallies import count_where, count_by_level
from crashsift.functions.values import argmax_level, ratio_or_zero
from crashsift.operators.selection import require_columns
from crashsift.rules import COLLISION_TYPES

_CLASS_METRICS = ("precision", "recall", "f1")

# Macro averages within this tolerance differ only due to floating-point summation order.
_SCORE_TOLERANCE = 1e-14


def filter_valid_scores(
    scores: DataFrame, classes: Sequence[str] = COLLISION_TYPES
) -> DataFrame:
    """Filter to scores with a known actual class and one valid probability per class.

    Adds ``predicted_type`` (the most probable class, the first on ties), ``is_right`` and ``loss``.
    """
    require_columns(scores, ["model_name", "actual_type", "probabilities"])
    return (
        scores.filter(F.col("actual_type").isin(*classes))
        .filter(is_probability_array("probabilities", len(classes)))
        .withColumn("predicted_type", argmax_level("probabilities", classes))
        .withColumn("is_right", F.col("predicted_type") == F.col("actual_type"))
        .withColumn("loss", cross_entropy("probabilities", "actual_type", classes))
    )


def deduplicate_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Select ``model_name``, ``row_id`` and ``columns``, dropping duplicate deliveries.

    Duplicates are exact copies, so only the required columns need to be shuffled.
    """
    return scores.select("model_name", "row_id", *columns).distinct()


def prior_corrected_type(class_counts: Mapping[str, int]) -> Column:
    """Return the class with the highest probability-to-count ratio, choosing the first on ties.

    ``class_counts`` must match the order of the probabilities. Zero-count classes are never chosen.
    """
    ratios = (
        F.try_divide(F.get("probabilities", position), F.lit(count))
        for position, count in enumerate(class_counts.values())
    )
    return argmax_level(F.array(*ratios), list(class_counts))


def accuracy_and_loss() -> list[Column]:
    """Build row count, accuracy and mean loss aggregates for `filter_valid_scores` output."""
    return [
        F.count("*").alias("scored_rows"),
        F.avg(F.col("is_right").cast("double")).alias("accuracy"),
        F.avg("loss").alias("loss"),
    ]


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return each model's confusion matrix in long format, including zero counts.

    Covers only the classes that appear as actual or predicted in that model's rows.
    """
    pairs = F.map_keys("cells")
    labels = F.sort_array(F.array_union(pairs.actual_type, pairs.predicted_type))
    return (
        _confusion_cells(predictions)
        .withColumn("actual_type", F.explode(labels))
        .withColumn("predicted_type", F.explode(labels))
        .withColumn(
            "accidents", _cell_count(F.col("actual_type"), F.col("predicted_type"))
        )
        .drop("cells")
    )


def confusion_matrices(
    predictions: DataFrame, classes: Sequence[str] = COLLISION_TYPES
) -> DataFrame:
    """Return each model's ``confusion`` matrix over all classes, indexed [actual][predicted]."""
    labels = F.lit(list(classes))

    def build_matrix_row(actual: Column) -> Column:
        return F.transform(labels, lambda predicted: _cell_count(actual, predicted))

    matrix = F.transform(labels, build_matrix_row)
    return _confusion_cells(predictions).select("model_name", matrix.alias("confusion"))


def classification_metrics(
    predictions: DataFrame,
    classes: Sequence[str] = COLLISION_TYPES,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute accuracy, balanced accuracy and macro precision/recall/F1 per model and ``by``."""
    by_model = _per_class_metrics(predictions, classes, by).groupBy("model_name", *by)
    return by_model.agg(
        F.sum("support").alias("scored_rows"),
        _accuracy().alias("accuracy"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"),
        *(F.avg(metric).alias(f"macro_{metric}") for metric in _CLASS_METRICS),
    )


def classification_report(
    predictions: DataFrame, classes: Sequence[str] = COLLISION_TYPES
) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus three summary rows."""
    support = F.col("support")
    total_support = F.sum("support")
    average_funcs = {
        "accuracy": lambda _: _accuracy(),
        "macro avg": F.avg,
        "weighted avg": lambda metric: F.sum(F.col(metric) * support) / total_support,
    }
    summary_rows = (
        F.struct(
            F.lit(label).alias("label"),
            *(average_func(metric).alias(metric) for metric in _CLASS_METRICS),
            total_support.alias("support"),
            total_support.alias("predicted_rows"),
        )
        for label, average_func in average_funcs.items()
    )
    class_rows = F.collect_list(
        F.struct("label", *_CLASS_METRICS, "support", "predicted_rows")
    )
    return (
        _per_class_metrics(predictions, classes)
        .groupBy("model_name")
        .agg(F.concat(F.sort_array(class_rows), F.array(*summary_rows)).alias("lines"))
        .select("model_name", F.inline("lines"))
    )


def check_acceptance_targets(
    predictions: DataFrame,
    classes: Sequence[str] = COLLISION_TYPES,
    baseline: str = "baseline",
) -> DataFrame:
    """Check whether each model beats majority-class accuracy and the baseline's macro F1.

    ``missed_types`` lists the actual classes with zero recall. ``beats_baseline`` is null when the
    model named ``baseline`` has no rows.
    """
    support = F.col("support")
    true_positives = F.col("hits")
    label = F.col("label")
    by_model = _per_class_metrics(predictions, classes).groupBy("model_name")
    summary_df = by_model.agg(
        F.min_by(label, F.struct(-support, label)).alias("majority_type"),
        (F.max(support) / F.sum(support)).alias("majority_accuracy"),
        _accuracy().alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(true_positives) > F.max(support)).alias("beats_majority"),
        F.collect_list(F.when((support > 0) & (true_positives == 0), label)).alias(
            "missed"
        ),
    )
    baseline_f1_df = summary_df.agg(
        F.max(F.when(F.col("model_name") == baseline, F.col("macro_f1")))
    )
    return (
        summary_df.withColumn(
            "beats_baseline",
            F.col("macro_f1") > baseline_f1_df.scalar() + _SCORE_TOLERANCE,
        )
        .withColumn("missed_types", F.sort_array("missed"))
        .drop("missed")
    )


def pairwise_agreement(predictions: DataFrame) -> DataFrame:
    """Compute agreement and correctness counts for each model pair on the records both scored.

    Assumes at most one prediction per model and record. Records with identical predictions are
    pre-aggregated, so models are paired once per distinct pattern rather than once per record.
    """
    prediction_set = F.sort_array(
        F.collect_set(F.struct("model_name", "predicted_type", "is_right"))
    )
    patterns_df = (
        predictions.groupBy("row_id")
        .agg(prediction_set.alias("votes"))
        .groupBy("votes")
        .count()
    )
    a_correct = F.col("a.is_right")
    b_correct = F.col("b.is_right")
    agreement_count = count_where(
        F.col("a.predicted_type") == F.col("b.predicted_type"), "count"
    )
    return (
        patterns_df.select("*", F.posexplode("votes").alias("position", "b"))
        .withColumn("a", F.explode(F.slice("votes", 1, "position")))
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            F.sum("count").alias("shared_rows"),
            agreement_count.alias("same_prediction"),
            (agreement_count / F.sum("count")).alias("agreement"),
            count_where(a_correct & b_correct, "count").alias("both_right"),
            count_where(a_correct & ~b_correct, "count").alias("only_a_right"),
            count_where(~a_correct & b_correct, "count").alias("only_b_right"),
            count_where(~a_correct & ~b_correct, "count").alias("neither_right"),
        )
    )


def _confusion_cells(predictions: DataFrame) -> DataFrame:
    """Return one row per model, with a ``cells`` map of observed (actual, predicted) counts."""
    counts_df = predictions.groupBy(
        "model_name", "actual_type", "predicted_type"
    ).count()
    entries = F.collect_list(
        F.struct(F.struct("actual_type", "predicted_type"), "count")
    )
    return counts_df.groupBy("model_name").agg(
        F.map_from_entries(entries).alias("cells")
    )


def _cell_count(actual: Column, predicted: Column) -> Column:
    pair = F.struct(actual.alias("actual_type"), predicted.alias("predicted_type"))
    return F.zeroifnull(F.col("cells")[pair])


def _per_class_metrics(
    predictions: DataFrame, classes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts and metrics per model for each ``label`` seen as actual or predicted."""
    actual = F.col("actual_type")
    predicted = F.col("predicted_type")
    counts_df = predictions.groupBy("model_name", *by).agg(
        count_by_level(actual, classes).alias("support"),
        count_by_level(predicted, classes).alias("predicted_rows"),
        count_by_level(F.when(actual == predicted, actual), classes).alias("hits"),
    )
    class_rows = F.arrays_zip(
        F.lit(list(classes)).alias("label"), "support", "predicted_rows", "hits"
    )
    actual_plus_predicted = F.col("support") + F.col("predicted_rows")
    metrics = {
        "precision": ratio_or_zero("hits", "predicted_rows"),
        "recall": ratio_or_zero("hits", "support"),
        "f1": ratio_or_zero(2 * F.col("hits"), actual_plus_predicted),
    }
    per_class_df = counts_df.select("model_name", *by, F.inline(class_rows))
    return per_class_df.filter(actual_plus_predicted > 0).withColumns(metrics)


def _accuracy() -> Column:
    return F.sum("hits") / F.sum("support")
