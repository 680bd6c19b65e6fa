"""Jobs that apply, evaluate and refit saved cluster models, each with its own feature scaling.

Models are read from ``cluster_models`` in ``models_dir``, which defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from crashsift.learning import clusters
from crashsift.learning.blocks import row_blocks
from crashsift.learning.features import distinct_inputs
from crashsift.learning.kmeans import run_lloyd
from crashsift.learning.silhouette import SAMPLE_ROWS, compute_sampled_silhouettes
from crashsift.operators.crosstabs import stacked_crosstabs
from crashsift.operators.independence import chi_square_tests, contingency_cells
from crashsift.plans.inputs import read_model_inputs
from crashsift.rules import DEFAULT_RULES, StudyRules
from crashsift.session import create_small_dataframe
from crashsift.sources.models import cluster_model_table, read_cluster_models
from crashsift.sources.outputs import OutputFolder


def assign_saved_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    k: int = 2,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Assign every clean report to a cluster using the saved model for ``k``, without refitting."""
    assignments = _assign_clusters(spark, data_dir, models_dir, rules, k)
    return assignments.select("row_id", "collision_type", "cluster", "squared_distance")


def saved_cluster_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare the saved models on current data by WCSS, WCSS reduction and cluster sizes."""
    return clusters.compute_cluster_quality(
        _assign_clusters(spark, data_dir, models_dir, rules)
    )


def sampled_silhouette(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    sample_rows: int = SAMPLE_ROWS,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate each saved model's silhouette score from a random sample."""
    models = read_cluster_models(spark, models_dir or data_dir)
    features_df = read_model_inputs(spark, data_dir, rules)
    return compute_sampled_silhouettes(
        features_df, models, sample_rows=sample_rows
    ).drop("model_no")


def cluster_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize each saved model's clusters by size, location and hour, in original units."""
    summary = clusters.describe_clusters(
        _assign_clusters(spark, data_dir, models_dir, rules)
    )
    return summary.drop("severity_percents", "type_percents")


def cluster_centroids(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each saved centroid and its cluster's drift from it, per feature."""
    models = read_cluster_models(spark, models_dir or data_dir)
    return clusters.compute_centroid_drift(
        read_model_inputs(spark, data_dir, rules), models
    )


def cluster_composition(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Cross-tabulate each saved model's clusters by severity, collision type and hour."""
    assignments = _assign_clusters(spark, data_dir, models_dir, rules)
    return stacked_crosstabs(assignments, ["k", "cluster"], clusters.CLUSTER_DIMENSIONS)


def cluster_residuals(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare each cluster's collision type counts with those expected under independence."""
    return contingency_cells(
        _assign_clusters(spark, data_dir, models_dir, rules), "cluster", by=["k"]
    )


def cluster_chi_square(
    spark: SparkSession,
    data_dir: str,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Test whether cluster and collision type are independent under each saved model."""
    cells = cluster_residuals(spark, data_dir, models_dir=models_dir, rules=rules)
    return chi_square_tests(cells, by=["k"]).drop("accidents")


def refine_saved_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Refit each saved model by running k-means from its saved centroids until convergence.

    The refitted models are written as ``cluster_models`` in ``output_dir``, which must therefore
    differ from ``models_dir``.
    """
    models_dir = models_dir or data_dir
    output = OutputFolder(
        spark, output_dir, "refine_saved_clusters", apart_from=models_dir
    )
    models, features_df = read_cluster_models(spark, models_dir), read_model_inputs(
        spark, data_dir, rules
    )
    fits = []
    if models and (row_count := features_df.count()):
        with row_blocks(
            features_df, distinct_inputs(model.space for model in models), row_count
        ) as blocks:
            fits = run_lloyd(blocks, models)
        models = [fit.model for fit in fits]
    output.write("cluster_models", cluster_model_table(spark, models))
    return create_small_dataframe(
        spark,
        [
            (fit.model.k, i + 1, fit.iterations, centroid, fit.sizes[i], fit.wcss[i])
            for fit in fits
            for i, centroid in enumerate(fit.model.centres.tolist())
        ],
        "k bigint, cluster int, rounds int, centre array<double>, accidents bigint, wcss double",
    )


def _assign_clusters(
    spark: SparkSession,
    data_dir: str,
    models_dir: str | None,
    rules: StudyRules,
    k: int | None = None,
) -> DataFrame:
    models = read_cluster_models(spark, models_dir or data_dir, k)
    return clusters.assign_clusters(read_model_inputs(spark, data_dir, rules), models)
