"""Scoring and continued training of saved classifiers, each with its own feature scaling.

Models are read from ``linear_models`` and ``network_models`` in ``models_dir``, which defaults to
``data_dir``. Parameter shapes are validated on load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.learning.classifiers import (
    LINEAR,
    NETWORK,
    evaluate,
    replicate_per_model,
    score,
)
from crashsift.learning.full_batch import run_gradient_descent, gradient_step
from crashsift.operators.encoding import with_model_features
from crashsift.operators.selection import select_required
from crashsift.operators.validation import filter_valid_rows, faulty_rows
from crashsift.plans.inputs import read_model_inputs
from crashsift.rules import DEFAULT_RULES, StudyRules
from crashsift.session import cached
from crashsift.sources.models import classifier_tables, read_classifiers
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import read_table


def score_linear_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Score every clean report with each saved multinomial logistic regression model."""
    return _score_saved_models(spark, data_dir, models_dir, LINEAR, rules)


def score_network_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Score every clean report with each saved single-hidden-layer neural network."""
    return _score_saved_models(spark, data_dir, models_dir, NETWORK, rules)


def evaluate_saved_models(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Measure the cross-entropy and accuracy of every saved classifier on the archive."""
    models = read_classifiers(spark, models_dir or data_dir)
    return evaluate(read_model_inputs(spark, data_dir, rules), models)


def predict_collision_types(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate incoming records and predict their collision type with every saved classifier.

    The input collision type is ignored. Writes ``predictions`` and ``refused_records``. Returns one
    row per distinct message and model, whose ``status`` is ``predicted`` or the validation error.
    """
    models = read_classifiers(spark, models_dir or data_dir)
    feed = read_table(spark, data_dir, "report_feed")
    records = select_required(
        feed, ["message_id", "datetime_pst", "severity", "x", "y"]
    )
    common_columns = ("message_id", "family", "model_name", "status")
    with cached(
        records.distinct().withColumn("collision_type", F.lit(rules.unstated))
    ) as records:
        scored_df = score(
            with_model_features(filter_valid_rows(records, rules)), models
        )
        predictions = scored_df.withColumn("status", F.lit("predicted"))
        tables = OutputFolder(spark, output_dir, "predict_collision_types").write_all(
            {
                "predictions": predictions.select(
                    *common_columns, "predicted_type", "confidence"
                ),
                "refused_records": faulty_rows(records, rules).drop("collision_type"),
            }
        )
    rejected_df = replicate_per_model(
        tables["refused_records"], models
    ).withColumnRenamed("fault", "status")
    return tables["predictions"].unionByName(
        rejected_df.select(*common_columns), allowMissingColumns=True
    )


def linear_training_step(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rate: float = 0.05,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Run one full-batch gradient descent step for each saved linear model."""
    models = read_classifiers(spark, models_dir or data_dir, [LINEAR])
    return gradient_step(read_model_inputs(spark, data_dir, rules), models, rate)


def network_training_step(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rate: float = 0.05,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Run one full-batch gradient descent step for each saved network, using backpropagation."""
    models = read_classifiers(spark, models_dir or data_dir, [NETWORK])
    return gradient_step(read_model_inputs(spark, data_dir, rules), models, rate)


def continue_linear_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    rate: float = 0.1,
    steps: int = 200,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Continue full-batch training of each saved linear model, tracking loss and accuracy.

    The trained models are written to ``output_dir``, which must differ from ``models_dir``.
    A restarted job resumes from the latest checkpoint in ``output_dir``.
    """
    return _continue_training(
        spark, data_dir, output_dir, models_dir, LINEAR, rate, steps, rules
    )


def continue_network_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    rate: float = 0.1,
    steps: int = 200,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Continue full-batch training of each saved network, tracking loss and accuracy.

    See `continue_linear_training` for output and restart behavior.
    """
    return _continue_training(
        spark, data_dir, output_dir, models_dir, NETWORK, rate, steps, rules
    )


def _score_saved_models(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    family: str,
    rules: StudyRules,
) -> DataFrame:
    models = read_classifiers(spark, models_dir or data_dir, [family])
    features_df = read_model_inputs(spark, data_dir, rules).withColumnRenamed(
        "collision_type", "actual_type"
    )
    scored_df = score(features_df, models)
    return scored_df.select(
        "row_id", "model_name", "actual_type", "predicted_type", "probabilities"
    )


def _continue_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    models_dir: str | None,
    family: str,
    rate: float,
    steps: int,
    rules: StudyRules,
) -> DataFrame:
    models_dir = models_dir or data_dir
    output = OutputFolder(
        spark, output_dir, f"continue_{family}_training", apart_from=models_dir
    )
    saved_models = read_classifiers(spark, models_dir, [family])
    features_df = read_model_inputs(spark, data_dir, rules)
    trained_models, history = run_gradient_descent(
        features_df, saved_models, rate, steps, progress=output.progress
    )
    output.write_all(
        {
            **classifier_tables(spark, trained_models, [family]),
            f"{family}_steps": history,
        }
    )
    return history
