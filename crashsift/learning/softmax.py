"""Forward and backward passes for a softmax classifier with zero or more hidden ReLU layers.

A layer is an (inputs, units) matrix whose last row is the bias, so its input must end in a column
of ones. Leading axes stack several models of the same shape.

One-hot features can be passed sparsely. For each record and categorical column, ``one_hot_idx``
then holds the active row of the first layer, or -1 for none, and ``features`` holds only the inputs
for the leading rows and the bias. The cost per record is thus independent of category cardinality.
"""

from collections.abc import Sequence

import numpy as np

from crashsift.functions.probabilities import PROBABILITY_EPSILON

Layers = Sequence[np.ndarray]

_LINEAR_INIT_STDDEV = 0.01
_NO_ONE_HOT_INDICES = np.zeros(0, int)


def initialize_layers(
    n_features: int, hidden_size: int | None, n_classes: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Create layers with zero biases and normally distributed weights.

    Linear models use a small fixed variance. Networks use He initialization (variance 2 / fan-in).
    """

    def init_layer(fan_in: int, fan_out: int, stddev: float) -> np.ndarray:
        return np.vstack([rng.normal(0, stddev, (fan_in, fan_out)), np.zeros(fan_out)])

    if hidden_size is None:
        return [init_layer(n_features, n_classes, _LINEAR_INIT_STDDEV)]
    shapes = [(n_features, hidden_size), (hidden_size, n_classes)]
    return [
        init_layer(fan_in, fan_out, (2 / fan_in) ** 0.5) for fan_in, fan_out in shapes
    ]


def forward(
    layers: Layers, features: np.ndarray, one_hot_idx: np.ndarray = _NO_ONE_HOT_INDICES
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each layer's input and the class probabilities from a numerically stable softmax."""
    activations = [features]
    for layer in layers[:-1]:
        shape = (features.shape[-2], layer.shape[-1] + 1)
        hidden = np.empty(layer.shape[:-2] + shape, layer.dtype)
        hidden[..., -1] = 1
        np.matmul(
            activations[-1],
            layer[_dense_row_index(activations[-1], one_hot_idx)],
            out=hidden[..., :-1],
        )
        if one_hot_idx.size:
            hidden[..., :-1] += _sum_one_hot_weights(layer, one_hot_idx)
        activations.append(np.maximum(hidden, np.zeros(shape, layer.dtype), out=hidden))
        one_hot_idx = _NO_ONE_HOT_INDICES
    # A class-major layout vectorizes reductions over classes across the records of all models.
    *model_dims, _, n_classes = layers[-1].shape
    by_class = np.empty(
        (n_classes, *model_dims, features.shape[-2]), activations[-1].dtype
    )
    scores = by_class.transpose(*range(1, len(model_dims) + 1), 0, -1)
    np.matmul(
        layers[-1][_dense_row_index(activations[-1], one_hot_idx)].mT,
        activations[-1].mT,
        out=scores,
    )
    if one_hot_idx.size:
        scores += _sum_one_hot_weights(layers[-1], one_hot_idx).mT
    by_class -= by_class.max(axis=0)
    np.exp(by_class, out=by_class)
    by_class /= by_class.sum(axis=0)
    return activations, scores.mT


def backward(
    layers: Layers,
    activations: Layers,
    errors: np.ndarray,
    one_hot_idx: np.ndarray = _NO_ONE_HOT_INDICES,
) -> list[np.ndarray]:
    """Backpropagate the logit ``errors`` and return each layer's gradient, summed over records."""
    gradients = [np.zeros(layer.shape, layer.dtype) for layer in layers]
    add_gradients(gradients, layers, activations, errors, one_hot_idx)
    return gradients


def add_gradients(
    totals: Layers,
    layers: Layers,
    activations: Layers,
    errors: np.ndarray,
    one_hot_idx: np.ndarray,
) -> None:
    """Add the gradients of `backward` to ``totals``, which may be the layers themselves."""
    for depth in range(len(layers) - 1, 0, -1):
        input_errors = errors @ layers[depth].mT
        input_errors *= activations[depth] > 0
        # The matrix product is faster with the small class dimension as rows than as columns.
        by_unit = totals[depth].mT
        by_unit += errors.mT @ activations[depth]
        errors = input_errors[..., :-1]
    totals[0][_dense_row_index(activations[0], one_hot_idx)] += (
        activations[0].mT @ errors
    )
    if one_hot_idx.size:
        one_hot_gradients = errors[..., None, :] * (one_hot_idx >= 0)[..., None]
        np.add.at(
            totals[0], _one_hot_row_index(totals[0], one_hot_idx), one_hot_gradients
        )


class MiniBatchOptimizer:
    """In-place mini-batch `forward` and `add_gradients` for stacked one- or two-layer models.

    For small batches, creating arrays and views costs as much as the arithmetic, so buffers are
    reused across batches. Per-class values have shape (n_classes, n_models * batch_size).
    """

    def __init__(self, layers: Layers, batch_size: int):
        (n_models, _, n_classes), dtype = layers[-1].shape, layers[-1].dtype
        self._first = layers[0]
        self._first_gradient = np.empty_like(layers[0])
        self._per_record = np.empty(n_models * batch_size, dtype)
        self._by_class = np.empty((n_classes, n_models * batch_size), dtype)
        self._by_model = self._by_class.reshape(
            n_classes, n_models, batch_size
        ).swapaxes(0, 1)
        self._errors = self._first_values = self._first_errors = self._by_model.mT
        self._upper = layers[1].mT if len(layers) > 1 else None
        if self._upper is not None:
            self._upper_gradient = np.empty(self._upper.shape, dtype)
            self._hidden = np.ones((n_models, batch_size, self._upper.shape[-1]), dtype)
            self._below, self._zeros = np.zeros((2, *self._hidden.shape), dtype)
            self._is_active = np.empty(self._hidden.shape, bool)
            self._first_values, self._first_errors = (
                self._hidden[..., :-1],
                self._below[..., :-1],
            )

    def predict(
        self, features: np.ndarray, one_hot_idx: np.ndarray, out: np.ndarray
    ) -> None:
        """Write the class probabilities of a batch to ``out``."""
        weights = (
            self._first[_dense_row_index(features, one_hot_idx)]
            if one_hot_idx.size
            else self._first
        )
        if self._upper is None:
            np.matmul(weights.mT, features.mT, self._by_model)
        else:
            np.matmul(features, weights, self._first_values)
        if one_hot_idx.size:
            self._first_values += _sum_one_hot_weights(self._first, one_hot_idx)
        if self._upper is not None:
            np.maximum(self._hidden, self._zeros, out=self._hidden)
            np.matmul(self._upper, self._hidden.mT, self._by_model)
        scores = self._by_class
        scores -= np.maximum.reduce(scores, 0, None, self._per_record)
        np.exp(scores, scores)
        np.divide(scores, np.add.reduce(scores, 0, None, self._per_record), out)

    def move(
        self,
        features: np.ndarray,
        one_hot_idx: np.ndarray,
        errors: np.ndarray,
        step_weights: np.ndarray,
    ) -> None:
        """Add the last predicted batch's gradients, scaling ``errors`` by ``step_weights``."""
        np.multiply(errors, step_weights, self._by_class)
        if self._upper is not None:
            np.matmul(self._errors, self._upper, self._below)
            self._below *= np.greater(self._hidden, self._zeros, self._is_active)
            self._upper += np.matmul(self._by_model, self._hidden, self._upper_gradient)
        if one_hot_idx.size:
            add_gradients(
                [self._first],
                [self._first],
                [features],
                self._first_errors,
                one_hot_idx,
            )
        else:
            self._first += np.matmul(
                features.mT, self._first_errors, self._first_gradient
            )


def targets(labels: np.ndarray, n_classes: int) -> np.ndarray:
    """One-hot encode the labels, matching the shape and memory order of the probabilities."""
    return (labels[..., None, :] == np.arange(n_classes)[:, None]).mT


def compute_loss_and_accuracy(
    probabilities: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each record's clipped cross-entropy and whether its predicted class is correct.

    Ties for the highest probability go to the first class.
    """
    by_class = np.ascontiguousarray(
        probabilities.transpose(-1, *range(probabilities.ndim - 1))
    )
    max_probs = by_class.max(axis=0)
    flat_idx = np.arange(max_probs.size).reshape(max_probs.shape) + labels * np.intp(
        max_probs.size
    )
    label_probs = by_class.take(flat_idx)
    # argmax is slow and only needed when there are ties or NaNs.
    has_unique_max = (
        np.count_nonzero(by_class < max_probs) == by_class.size - max_probs.size
    )
    is_correct = (
        label_probs == max_probs
        if has_unique_max
        else probabilities.argmax(axis=-1) == labels
    )
    losses = -np.log(
        label_probs.astype(float).clip(PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    )
    return np.array([losses, is_correct])


def _dense_row_index(features: np.ndarray, one_hot_idx: np.ndarray) -> tuple:
    """Return the index that selects a layer's dense-feature and bias rows."""
    return (
        (..., [*range(features.shape[-1] - 1), -1], slice(None))
        if one_hot_idx.size
        else (...,)
    )


def _one_hot_row_index(layer: np.ndarray, one_hot_idx: np.ndarray) -> tuple:
    """Return the index that selects a layer's rows by model, record and categorical column."""
    return (
        *(axis[..., None, None] for axis in np.indices(layer.shape[:-2], sparse=True)),
        one_hot_idx,
    )


def _sum_one_hot_weights(layer: np.ndarray, one_hot_idx: np.ndarray) -> np.ndarray:
    return (
        layer[_one_hot_row_index(layer, one_hot_idx)] * (one_hot_idx >= 0)[..., None]
    ).sum(axis=-2)
