"""Cluster assignment, summary statistics and quality metrics for fitted cluster models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashsift.errors import ModelShapeError
from crashsift.functions.tallies import count_by_level, counts_to_percentages
from crashsift.functions.values import percent
from crashsift.learning.features import (
    FeatureSpace,
    as_matrix,
    input_columns,
    distinct_inputs,
    iter_chunks,
)
from crashsift.operators.summaries import hour_mode_and_mean
from crashsift.rules import COLLISION_TYPES, HOURS, SEVERITIES
from crashsift.session import create_small_dataframe

# Dimensions used for per-cluster breakdowns, mapped to their levels.
CLUSTER_DIMENSIONS = {
    "severity": SEVERITIES,
    "collision_type": COLLISION_TYPES,
    "hour": HOURS,
}

_ASSIGNMENTS_SCHEMA = "array<struct<k: bigint, cluster: int, squared_distance: double>>"


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Centroids in a feature space, one per row of ``centres``. Cluster IDs start at 1."""

    space: FeatureSpace
    centres: np.ndarray

    def __post_init__(self) -> None:
        if self.centres.shape[1:] != (self.space.size,):
            raise ModelShapeError(
                f"every cluster centre must have {self.space.size} coordinates"
            )

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)


def squared_distances(points: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return squared distances with shape (points, records). Equal vectors give exactly 0."""
    distances = np.zeros((len(points), len(features)))
    for axis in range(points.shape[1]):
        diffs = features[:, axis] - points[:, axis, None]
        distances += np.square(diffs, out=diffs)
    return distances


def assign_clusters(df: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Assign clusters without a shuffle, returning one row per input row and model ``k``.

    Adds ``cluster``, the nearest centroid (lowest ID on ties), and the ``squared_distance`` to it.
    Distances are computed on Arrow batches because the equivalent column expressions generate
    methods too large for the JVM to compile.
    """
    return df.select("*", F.inline(_compute_assignments(df, models)))


def build_centroid_table(
    spark: SparkSession, models: Sequence[ClusterModel]
) -> DataFrame:
    """Return one row per model and cluster with its centroid in feature space."""
    rows = [
        (model.k, cluster, centroid)
        for model in models
        for cluster, centroid in enumerate(model.centres.tolist(), 1)
    ]
    return create_small_dataframe(
        spark, rows, "k bigint, cluster int, centre array<double>"
    )


def compute_centroid_drift(df: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Compare ``centre`` with ``member_mean`` for each model, cluster and numeric feature.

    Both are in the model's feature space, and ``drift`` is their difference. The mean and drift
    are null for empty clusters.
    """
    coordinates = (
        (model.k, cluster, name, value, *model.space.scaler.fit_of(name))
        for model in models
        for cluster, centroid in enumerate(model.centres.tolist(), 1)
        for name, value in zip(model.space.numeric, centroid, strict=False)
    )
    schema = "k bigint, cluster int, feature string, centre double, origin double, scale double"
    features = list(
        dict.fromkeys(name for model in models for name in model.space.numeric)
    )
    raw_means = F.map_from_arrays(F.lit(features), F.array(*map(F.avg, features)))
    by_cluster = assign_clusters(df, models).groupBy("k", "cluster")
    means_df = by_cluster.agg(raw_means.cast("map<string, double>").alias("raw_means"))
    member_mean = (F.col("raw_means")[F.col("feature")] - F.col("origin")) / F.col(
        "scale"
    )
    return (
        create_small_dataframe(df.sparkSession, coordinates, schema)
        .join(means_df, ["k", "cluster"], "left")
        .select("k", "cluster", "feature", "centre", member_mean.alias("member_mean"))
        .withColumn("drift", F.col("member_mean") - F.col("centre"))
    )


def describe_clusters(assignments_df: DataFrame) -> DataFrame:
    """Summarize each non-empty cluster by size, location, hour, severity and collision type."""
    size = F.count("*")
    return (
        assignments_df.groupBy("k", "cluster")
        .agg(
            size.alias("accidents"),
            percent(size, F.sum(size).over(Window.partitionBy("k"))).alias("percent"),
            F.avg("x").alias("x_mean"),
            F.avg("y").alias("y_mean"),
            F.stddev_samp("x").alias("x_std"),
            F.stddev_samp("y").alias("y_std"),
            count_by_level("hour", HOURS).alias("hours"),
            count_by_level("severity", SEVERITIES).alias("severities"),
            count_by_level("collision_type", COLLISION_TYPES).alias("types"),
        )
        .withColumns(hour_mode_and_mean("hours"))
        .withColumn("severity_percents", counts_to_percentages("severities"))
        .withColumn("type_percents", counts_to_percentages("types"))
        .drop("hours", "severities", "types")
    )


def compute_cluster_quality(assignments_df: DataFrame) -> DataFrame:
    """Compute each model's WCSS, its reduction from the next smaller ``k``, and cluster sizes."""
    model_stats_df = (
        assignments_df.groupBy("k", "cluster")
        .agg(F.count("*").alias("members"), F.sum("squared_distance").alias("wcss"))
        .groupBy("k")
        .agg(
            F.sum("wcss").alias("wcss"),
            F.count("*").alias("used_clusters"),
            F.min("members").alias("min_cluster_size"),
            F.max("members").alias("max_cluster_size"),
        )
    )
    previous = F.get("models", F.col("position") - 1)
    return (
        model_stats_df.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("models"))
        .select("models", F.posexplode("models").alias("position", "model"))
        .select(
            "model.k",
            "model.wcss",
            wcss_reduction(F.col("model.wcss"), previous.wcss),
            "model.used_clusters",
            "model.min_cluster_size",
            "model.max_cluster_size",
        )
    )


def wcss_reduction(wcss: Column, previous_wcss: Column) -> Column:
    """Return the percentage decrease from the previous WCSS as ``wcss_reduction_percent``."""
    return percent(previous_wcss - wcss, previous_wcss).alias("wcss_reduction_percent")


def _compute_assignments(df: DataFrame, models: Sequence[ClusterModel]) -> Column:
    if not models:
        return F.array().cast(_ASSIGNMENTS_SCHEMA)
    inputs = distinct_inputs(model.space for model in models)
    model_specs = [(model.space.encoder(inputs), model.centres) for model in models]
    k_values = [model.k for model in models]

    @F.arrow_udf(_ASSIGNMENTS_SCHEMA)
    def assign_batch(*columns: pa.Array) -> pa.Array:
        matrix = as_matrix(columns, inputs)
        clusters = []
        min_distances = []
        for chunk in iter_chunks(matrix):
            distances = [
                squared_distances(centroids, encode(chunk))
                for encode, centroids in model_specs
            ]
            clusters.append(
                np.column_stack([dist.argmin(axis=0) + 1 for dist in distances])
            )
            min_distances.append(
                np.column_stack([dist.min(axis=0) for dist in distances])
            )
        fields = {
            "k": np.tile(k_values, len(matrix)),
            "cluster": np.concatenate(clusters, axis=None, dtype=np.int32),
            "squared_distance": np.concatenate(min_distances, axis=None),
        }
        entries = pa.StructArray.from_arrays(fields.values(), list(fields))
        return pa.ListArray.from_arrays(
            np.arange(0, len(entries) + 1, len(k_values)), entries
        )

    return assign_batch(*input_columns(df, inputs))
