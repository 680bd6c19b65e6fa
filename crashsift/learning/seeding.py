"""K-means++ centroid initialization (Arthur and Vassilvitskii, 2007) over the full dataset."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np

from crashsift.learning.blocks import RowBlocks
from crashsift.learning.clusters import squared_distances
from crashsift.learning.features import Encoder, FeatureSpace, iter_chunks

# For each start: the largest sampling key so far, and the corresponding feature vector.
SeedCandidates = tuple[np.ndarray, np.ndarray]


def init_kmeans_plus_plus(
    blocks: RowBlocks,
    spaces: Sequence[FeatureSpace],
    max_k: int,
    starts: int,
    seed: int,
) -> list[np.ndarray]:
    """Sample ``max_k`` seeds per feature space and start, capped at the number of distinct vectors.

    Each pass samples one more seed per start, with probability proportional to the squared distance
    to the nearest existing seed. The first k seeds are thus a k-means++ initialization for every k.
    """
    encoders = [space.encoder(blocks.inputs) for space in spaces]
    seeds = [np.empty((starts, 0, space.size)) for space in spaces]
    for step in range(max_k):
        candidates = blocks.aggregate(
            partial(_sample_candidates, encoders, seeds, (seed, step)),
            _merge_candidates,
        )
        seeds = [
            (
                np.concatenate([centroids, sampled[:, None]], axis=1)
                if keys.all()
                else centroids
            )
            for centroids, (keys, sampled) in zip(seeds, candidates, strict=True)
        ]
    return seeds


def _sample_candidates(
    encoders: list[Encoder],
    seeds: list[np.ndarray],
    seed: tuple,
    block: int,
    matrix: np.ndarray,
) -> list[SeedCandidates]:
    """Draw a weighted sample by taking the record with the largest weight / Exp(1) sampling key."""
    rng = np.random.default_rng([*seed, block])
    starts = len(seeds[0])

    def sample_chunk(chunk: np.ndarray) -> list[SeedCandidates]:
        variates = rng.standard_exponential((starts, len(chunk)))
        candidates = []
        for encode, centroids in zip(encoders, seeds, strict=True):
            features = encode(chunk)[:, :-1]
            distances = [
                squared_distances(points, features)
                for points in centroids.swapaxes(0, 1)
            ]
            weights = reduce(np.minimum, distances) if distances else 1
            keys = weights / variates
            candidates.append((keys.max(axis=1), features[keys.argmax(axis=1)]))
        return candidates

    return reduce(_merge_candidates, map(sample_chunk, iter_chunks(matrix)))


def _merge_candidates(
    first: list[SeedCandidates], second: list[SeedCandidates]
) -> list[SeedCandidates]:
    return [
        (
            np.maximum(keys, other_keys),
            np.where((keys >= other_keys)[:, None], points, other_points),
        )
        for (keys, points), (other_keys, other_points) in zip(
            first, second, strict=True
        )
    ]
