"""Estimate cluster separation from the mean silhouette score of a random sample.

This is the standard silhouette with Euclidean distances. Spark ML's evaluator uses squared
distances and gives a different score. The cost is quadratic in the row count, hence the sampling.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.errors import InputError
from crashsift.learning.clusters import ClusterModel, squared_distances
from crashsift.learning.features import (
    as_matrix,
    input_columns,
    distinct_inputs,
    iter_chunks,
)
from crashsift.operators.splitting import sample_exact
from crashsift.rules import SEED

SAMPLE_ROWS = 3_000

# Capped because every task holds the entire sample in memory.
MAX_SAMPLE_ROWS = 200_000

_ROWS_PER_TASK = 375
_ROWS_PER_CHUNK = 8


def compute_sampled_silhouettes(
    df: DataFrame,
    models: Sequence[ClusterModel],
    *,
    sample_rows: int = SAMPLE_ROWS,
    id_column: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Return one row per model: ``model_no`` (its index), ``k``, ``sample_rows``, ``silhouette``.

    The silhouette is null when the sample has fewer than two clusters.
    """
    if not 0 < sample_rows <= MAX_SAMPLE_ROWS:
        raise InputError(f"the sample must have from 1 to {MAX_SAMPLE_ROWS:,} rows")
    inputs = distinct_inputs(model.space for model in models)
    input_df = df.select(id_column, *input_columns(df, inputs))
    sample_df = sample_exact(input_df, sample_rows, id_column=id_column, seed=seed)
    sample = as_matrix(sample_df.toArrow().columns[1:], inputs)
    n_partitions = max(1, math.ceil(len(sample) / _ROWS_PER_TASK))
    model_specs = [(model.space.encoder(inputs), model.centres) for model in models]

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id in (i for batch in batches for i in batch["id"].to_pylist()):
            row_indices = np.arange(partition_id, len(sample), n_partitions)
            for model_idx, (encode, centroids) in enumerate(model_specs):
                total = pa.array(
                    [_sum_silhouette_scores(encode(sample), centroids, row_indices)],
                    pa.float64(),
                )
                yield pa.record_batch(
                    {"model_no": [model_idx], "k": [len(centroids)], "total": total}
                )

    size = F.lit(len(sample)).cast("long")
    return (
        df.sparkSession.range(0, n_partitions, numPartitions=n_partitions)
        .mapInArrow(score_partition, "model_no long, k long, total double")
        .groupBy("model_no", "k")
        .agg(
            size.alias("sample_rows"),
            F.try_divide(F.sum("total"), size).alias("silhouette"),
        )
    )


def _sum_silhouette_scores(
    features: np.ndarray, centroids: np.ndarray, row_indices: np.ndarray
) -> float | None:
    """Sum the silhouette scores of the sample records at ``row_indices``."""
    nearest = squared_distances(centroids, features).argmin(axis=0)
    cluster_ids, labels, sizes = np.unique(
        nearest, return_inverse=True, return_counts=True
    )
    if len(cluster_ids) < 2:
        return None
    membership = np.eye(len(cluster_ids))[labels]
    chunks = iter_chunks(features[row_indices, :-1], _ROWS_PER_CHUNK)
    sums = np.vstack(
        [np.sqrt(squared_distances(chunk, features)) @ membership for chunk in chunks]
    )
    is_own_cluster = membership[row_indices] > 0
    peer_counts = sizes[labels[row_indices]] - 1
    intra_dist = sums[is_own_cluster] / np.maximum(peer_counts, 1)
    inter_dist = np.where(is_own_cluster, np.inf, sums / sizes).min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_valid = (peer_counts > 0) & (max_dist > 0)
    return float(((inter_dist - intra_dist)[is_valid] / max_dist[is_valid]).sum())
