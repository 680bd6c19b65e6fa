"""Full-batch k-means that shares each data pass across all starts, k values and feature spaces."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from crashsift.errors import InputError
from crashsift.learning.blocks import RowBlocks, row_blocks
from crashsift.learning.clusters import ClusterModel
from crashsift.learning.features import (
    Encoder,
    FeatureSpace,
    distinct_inputs,
    iter_chunks,
)
from crashsift.learning.seeding import init_kmeans_plus_plus
from crashsift.rules import SEED

STARTS = 20
MAX_ITERATIONS = 300
TOLERANCE = 1e-4

# Squared distances within this tolerance are tied; ties go to the lowest centroid index.
_TIE = 1e-12

# Distances per matrix product, few enough to stay in the CPU cache.
_SLICE_DISTANCES = 60_000


@dataclass(frozen=True)
class KMeansResult:
    """A fitted model with each cluster's size and within-cluster sum of squares (WCSS)."""

    model: ClusterModel
    iterations: int
    sizes: np.ndarray
    wcss: np.ndarray


class _ClusterStats(NamedTuple):
    """Per-cluster sufficient statistics: feature sums, row counts and sums of squared norms."""

    sums: np.ndarray
    sizes: np.ndarray
    squares: np.ndarray

    def means(self, centres: np.ndarray) -> np.ndarray:
        """Return the cluster means. Empty clusters keep their current centroid."""
        sizes = self.sizes[:, None]
        return np.divide(self.sums, sizes, out=centres.copy(), where=sizes > 0)

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return each cluster's sum of squared distances to its centroid."""
        centroid_terms = (
            centres * (self.sizes[:, None] * centres - 2 * self.sums)
        ).sum(axis=1)
        return np.maximum(self.squares + centroid_terms, 0)

    def mean_variance(self) -> float:
        """Return the population variance over all rows, averaged across features."""
        row_count = self.sizes.sum()
        total = (
            self.squares.sum() / row_count
            - np.square(self.sums.sum(axis=0) / row_count).sum()
        )
        return max(total, 0) / self.sums.shape[1]


def fit_kmeans(
    df: DataFrame,
    row_count: int,
    spaces: Sequence[FeatureSpace],
    k_values: Sequence[int],
    *,
    starts: int = STARTS,
    seed: int = SEED,
) -> list[KMeansResult]:
    """Return the best of ``starts`` fits per feature space and k, with the largest cluster first.

    Skips any k greater than the number of distinct feature vectors. Initialization and every
    iteration of every start scan the full dataset.
    """
    if min(k_values, default=0) < 1:
        raise InputError("a model needs at least one cluster")
    if not row_count:
        return []
    with row_blocks(df, distinct_inputs(spaces), row_count) as blocks:
        fits = run_lloyd(
            blocks, _initialize_models(blocks, spaces, k_values, starts, seed)
        )
    fits_by_config = defaultdict(list)
    for fit in fits:
        fits_by_config[fit.model.space, fit.model.k].append(fit)
    return [
        _sort_clusters_by_size(min(group, key=_fit_sort_key))
        for group in fits_by_config.values()
    ]


def run_lloyd(
    blocks: RowBlocks,
    models: Sequence[ClusterModel],
    *,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[KMeansResult]:
    """Run Lloyd's algorithm from each model's centroids. Empty clusters keep their centroid.

    A model converges once its squared centroid shifts sum to at most ``tolerance`` times the mean
    feature variance. One more pass then computes its final statistics without updating it.
    """
    active = dict(enumerate(models))
    finished = set()
    results = {}
    iterations = 0
    while active:
        for model_idx, stats in _gather_members(blocks, active).items():
            model = active.pop(model_idx)
            if model_idx in finished:
                wcss = stats.squared_distances(model.centres)
                results[model_idx] = KMeansResult(
                    model, iterations, stats.sizes.astype(int), wcss
                )
                continue
            means = stats.means(model.centres)
            shift = np.square(means - model.centres).sum()
            if (
                shift <= tolerance * stats.mean_variance()
                or iterations + 1 >= max_iterations
            ):
                finished.add(model_idx)
            active[model_idx] = ClusterModel(model.space, means)
        iterations += 1
    return [results[model_idx] for model_idx in range(len(models))]


def _initialize_models(
    blocks: RowBlocks,
    spaces: Sequence[FeatureSpace],
    k_values: Sequence[int],
    starts: int,
    seed: int,
) -> list[ClusterModel]:
    """Initialize with k-means++. k = 1 always converges to the mean, so it gets only one start."""
    all_seeds = init_kmeans_plus_plus(blocks, spaces, max(k_values), starts, seed)
    return [
        ClusterModel(space, centroids[:k])
        for space, seeds in zip(spaces, all_seeds, strict=True)
        for k in sorted(k_values)
        for centroids in (seeds[:1] if k == 1 else seeds)
        if k <= len(centroids)
    ]


def _fit_sort_key(fit: KMeansResult) -> tuple[bool, float]:
    return not fit.sizes.all(), fit.wcss.sum()


def _sort_clusters_by_size(fit: KMeansResult) -> KMeansResult:
    centroids = fit.model.centres
    order = sorted(
        range(fit.model.k), key=lambda i: (-fit.sizes[i], centroids[i].tolist())
    )
    model = ClusterModel(fit.model.space, centroids[order])
    return KMeansResult(model, fit.iterations, fit.sizes[order], fit.wcss[order])


def _gather_members(
    blocks: RowBlocks, models: dict[int, ClusterModel]
) -> dict[int, _ClusterStats]:
    """Aggregate cluster statistics for all models in one pass.

    Models with the same feature space and k are stacked into one matrix product.
    """
    stacks = defaultdict(lambda: defaultdict(dict))
    for model_idx, model in models.items():
        stacks[model.space][model.k][model_idx] = model.centres
    work = [
        (
            space.encoder(blocks.inputs),
            [np.array(list(stack.values())) for stack in by_k.values()],
        )
        for space, by_k in stacks.items()
    ]
    model_indices = (
        i for by_k in stacks.values() for stack in by_k.values() for i in stack
    )
    totals = (
        total
        for stack in blocks.aggregate(partial(_compute_cluster_sums, work))
        for total in stack
    )
    return {
        model_idx: _ClusterStats(total[:, :-2], total[:, -2], total[:, -1])
        for model_idx, total in zip(model_indices, totals, strict=True)
    }


def _compute_cluster_sums(
    work: list[tuple[Encoder, list[np.ndarray]]], _block: int, matrix: np.ndarray
) -> list[np.ndarray]:
    totals = []
    for encode, stacks in work:
        features = encode(matrix)
        row_stats = np.column_stack([features, np.square(features[:, :-1]).sum(axis=1)])
        for centroids in stacks:
            # Deduplicate starts with identical centroids so their sums are computed only once.
            unique_centroids, inverse = np.unique(
                centroids, axis=0, return_inverse=True
            )
            totals.append(
                _sum_by_nearest_centroid(unique_centroids, row_stats)[inverse.ravel()]
            )
    return totals


def _sum_by_nearest_centroid(centres: np.ndarray, row_stats: np.ndarray) -> np.ndarray:
    """Sum the rows (x, 1, |x|^2) by model and nearest centroid."""
    n_models, k, _ = centres.shape
    points = centres.swapaxes(0, 1).reshape(k * n_models, -1)
    # |x - c|^2 = -2 c.x + |c|^2 + |x|^2. Omit the last term, which is the same for every centroid.
    weights = np.column_stack([-2 * points, np.square(points).sum(axis=1)])
    total = np.zeros((k * n_models, row_stats.shape[1]))
    for chunk in iter_chunks(row_stats, max(1, _SLICE_DISTANCES // len(points))):
        distances = (weights @ chunk[:, :-1].T).reshape(k, -1)
        is_nearest = distances <= distances.min(axis=0) + _TIE
        if np.count_nonzero(is_nearest) > n_models * len(chunk):
            is_nearest = is_nearest.argmax(axis=0) == np.arange(k)[:, None]
        total += is_nearest.reshape(k * n_models, -1).astype(float) @ chunk
    return total.reshape(k, n_models, -1).swapaxes(0, 1)
