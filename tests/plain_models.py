"""Single-node reference implementations used to verify the distributed models."""

import numpy as np
import pandas as pd


def build_feature_matrix(
    reports: pd.DataFrame, severities: tuple[str, ...], scaling: dict | None = None
) -> np.ndarray:
    """Build a matrix of scaled coordinates, cyclically encoded hour and one-hot severity.

    Without ``scaling``, coordinates are standardized using their own statistics.
    """
    if scaling:
        coords = [
            (reports[a] - scaling[f"{a}_mean"]) / scaling[f"{a}_scale"] for a in "xy"
        ]
    else:
        coords = [standardize(reports[axis]) for axis in "xy"]
    angle = reports.hour * np.pi / 12
    severity_flags = [reports.severity == name for name in severities]
    return np.column_stack(
        [*coords, np.sin(angle), np.cos(angle), *severity_flags]
    ).astype(float)


def standardize(values: pd.Series) -> pd.Series:
    """Scale values to zero mean and unit population standard deviation."""
    return (values - values.mean()) / values.std(ddof=0)


def gradient_step(
    params: list[np.ndarray],
    features: np.ndarray,
    labels: np.ndarray,
    learning_rate: float,
    sample_weights: np.ndarray | float = 1.0,
) -> tuple[list[np.ndarray], float, float]:
    """Return updated (weights, bias) or (w1, b1, w2, b2), plus the pre-update loss and accuracy."""
    activations = (
        features if len(params) == 2 else (features @ params[0] + params[1]).clip(min=0)
    )
    logits = activations @ params[-2] + params[-1]
    probs = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
    one_hot_labels = np.eye(logits.shape[1])[labels]
    logit_grad = ((probs - one_hot_labels).T * sample_weights / len(labels)).T
    gradients = [activations.T @ logit_grad, logit_grad.sum(axis=0)]
    if len(params) == 4:
        hidden_grad = np.where(activations > 0, logit_grad @ params[2].T, 0)
        gradients = [features.T @ hidden_grad, hidden_grad.sum(axis=0), *gradients]
    loss = -np.log(probs[one_hot_labels > 0].clip(1e-8, 1 - 1e-8)).mean()
    updated = [
        param - learning_rate * grad
        for param, grad in zip(params, gradients, strict=True)
    ]
    return updated, float(loss), float((probs.argmax(axis=1) == labels).mean())


def compute_squared_distances(
    points: np.ndarray, centroids: np.ndarray | list
) -> np.ndarray:
    """Return squared Euclidean distances with shape (n_points, n_centroids)."""
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def fit_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids and iteration count."""
    for iteration in range(1, 301):
        labels = compute_squared_distances(points, centroids).argmin(axis=1)
        updated = centroids.copy()
        for cluster in np.unique(labels):
            updated[cluster] = points[labels == cluster].mean(axis=0)
        shift = ((updated - centroids) ** 2).sum()
        centroids = updated
        if shift <= 1e-4 * points.var(axis=0).mean():
            return centroids, iteration
    return centroids, 300


def compute_best_wcss(points: np.ndarray, k: int) -> float:
    """Return the lowest within-cluster sum of squares over 20 random initializations."""
    rng = np.random.default_rng(5)
    unique_points = np.unique(points, axis=0)
    fits = (
        fit_lloyd_kmeans(points, rng.choice(unique_points, k, replace=False))[0]
        for _ in range(20)
    )
    return min(
        compute_squared_distances(points, centroids).min(axis=1).sum()
        for centroids in fits
    )


def silhouette(points: np.ndarray, centroids: np.ndarray | list) -> float | None:
    """Return the mean silhouette score, or None if fewer than two clusters are non-empty."""
    labels = compute_squared_distances(points, centroids).argmin(axis=1)
    scores = []
    if len(set(labels)) < 2:
        return None
    for point, label in zip(points, labels, strict=True):
        distances, peer_count = (
            np.linalg.norm(points - point, axis=1),
            (labels == label).sum() - 1,
        )
        a = distances[labels == label].sum() / max(peer_count, 1)
        b = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append((b - a) / max(a, b) if peer_count else 0)
    return float(np.mean(scores))
