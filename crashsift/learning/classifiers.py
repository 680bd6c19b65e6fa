"""Fitted classifiers, with batch and streaming scoring."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.errors import ModelShapeError
from crashsift.functions.values import array_argmax
from crashsift.learning.blocks import add
from crashsift.learning.features import (
    ROWS_PER_CHUNK,
    FeatureSpace,
    InputSpec,
    SparseEncoder,
    as_matrix,
    input_columns,
    distinct_inputs,
    iter_chunks,
)
from crashsift.learning.softmax import (
    Layers,
    backward,
    forward,
    compute_loss_and_accuracy,
    targets,
)
from crashsift.session import one_row

LINEAR, NETWORK = "linear", "network"

# Weight and bias tensor names for each layer, keyed by model family.
TENSORS = {LINEAR: [("weights", "bias")], NETWORK: [("w1", "b1"), ("w2", "b2")]}

# Activations of the widest layer per matrix multiplication, sized to fit in the CPU cache.
_VALUES_PER_CHUNK = 32_000

_PROBABILITIES_SCHEMA = "array<array<double>>"
_PARTIAL_SUMS_SCHEMA = (
    "family string, model_name string, loss double, hits bigint, records bigint"
)


class Learner(NamedTuple):
    """Executor-side view of a classifier, for matrices that include a label column."""

    encode: SparseEncoder
    label_place: int
    layers: Layers

    def loss_and_hits(self, matrix: np.ndarray) -> np.ndarray:
        """Return the total loss and the number of correct predictions."""
        return sum(
            compute_loss_and_accuracy(
                forward(self.layers, features, flags)[1], labels
            ).sum(axis=1)
            for features, flags, labels in self._encoded(matrix)
        )

    def gradient_sums(self, matrix: np.ndarray) -> list:
        """Return per-layer gradient sums and totals for loss, correct predictions and records."""

        def compute_sums(
            features: np.ndarray, flags: np.ndarray, labels: np.ndarray
        ) -> list:
            activations, probabilities = forward(self.layers, features, flags)
            totals = np.append(
                compute_loss_and_accuracy(probabilities, labels).sum(axis=1),
                len(labels),
            )
            errors = probabilities - targets(labels, probabilities.shape[1])
            return [backward(self.layers, activations, errors, flags), totals]

        return reduce(
            add, (compute_sums(*encoded) for encoded in self._encoded(matrix))
        )

    def _encoded(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        max_units = max(layer.shape[-1] for layer in self.layers)
        for chunk in iter_chunks(
            matrix, max(_VALUES_PER_CHUNK // max_units, ROWS_PER_CHUNK)
        ):
            yield *self.encode(chunk), chunk[:, self.label_place].astype(int)


@dataclass(frozen=True, eq=False)
class Classifier:
    """Multinomial logistic regression (one layer) or a single-hidden-layer network (two layers)."""

    name: str
    space: FeatureSpace
    classes: tuple[str, ...]
    layers: Layers

    def __post_init__(self) -> None:
        output_dims = [self.space.size, *(layer.shape[1] for layer in self.layers)]
        expected_dims = [
            *(layer.shape[0] - 1 for layer in self.layers),
            len(self.classes),
        ]
        if output_dims != expected_dims:
            raise ModelShapeError(
                f"the layers of model {self.name} do not lead from "
                f"{self.space.size} features to {len(self.classes)} classes"
            )

    @property
    def family(self) -> str:
        """The model family: ``linear`` or ``network``."""
        return LINEAR if len(self.layers) == 1 else NETWORK

    def label_input(self, label: str) -> InputSpec:
        """Return the input spec that encodes the ``label`` column as this model's class indices."""
        return InputSpec(label, self.classes, closed=True)

    def learner(self, inputs: Sequence[InputSpec], label: str) -> Learner:
        """Build a `Learner` for matrices whose columns follow `labelled_inputs`."""
        label_index = inputs.index(self.label_input(label))
        return Learner(self.space.sparse_encoder(inputs), label_index, self.layers)


def labelled_inputs(models: Sequence[Classifier], label: str) -> list[InputSpec]:
    """Return the feature and label input specs needed to train or evaluate ``models``."""
    label_inputs = dict.fromkeys(model.label_input(label) for model in models)
    return [*distinct_inputs(model.space for model in models), *label_inputs]


def replicate_per_model(df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Replicate each row once per model, adding ``family`` and ``model_name`` columns."""
    names = F.lit([[model.family, model.name] for model in models]).cast(
        "array<array<string>>"
    )
    return (
        df.withColumn("model", F.explode(names))
        .withColumns({"family": F.get("model", 0), "model_name": F.get("model", 1)})
        .drop("model")
    )


def score(df: DataFrame, models: Sequence[Classifier]) -> DataFrame:
    """Score ``df`` without a shuffle, returning one row per input row and model.

    Adds ``probabilities``, ``family``, ``model_name``, ``predicted_type`` (the most probable class,
    the first on ties) and its probability as ``confidence``.
    """

    def lookup_by_model(values: list, element_type: str) -> Column:
        return F.get(F.lit(values).cast(f"array<{element_type}>"), "model_no")

    classes = lookup_by_model(
        [list(model.classes) for model in models], "array<string>"
    )
    prediction_columns = {
        "family": lookup_by_model([model.family for model in models], "string"),
        "model_name": lookup_by_model([model.name for model in models], "string"),
        "predicted_type": F.get(classes, array_argmax("probabilities")),
        "confidence": F.array_max("probabilities"),
    }
    by_model = F.posexplode(_predict_probabilities(df, models)).alias(
        "model_no", "probabilities"
    )
    return df.select("*", by_model).withColumns(prediction_columns).drop("model_no")


def evaluate(
    df: DataFrame, models: Sequence[Classifier], label: str = "collision_type"
) -> DataFrame:
    """Compute each model's accuracy and mean clipped cross-entropy; both are null for empty input.

    Tasks emit only partial sums, so per-row probabilities are never transferred.
    """
    inputs = labelled_inputs(models, label)
    learners = [model.learner(inputs, label) for model in models]
    model_keys = {
        "family": [m.family for m in models],
        "model_name": [m.name for m in models],
    }

    def sum_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if len(batch) and learners):
            matrix = as_matrix(batch.columns, inputs)
            loss, correct = np.transpose(
                [learner.loss_and_hits(matrix) for learner in learners]
            )
            counts = {
                "hits": correct.astype(int),
                "records": np.full(len(correct), len(matrix)),
            }
            yield pa.record_batch({**model_keys, "loss": loss, **counts})

    sums_df = df.select(*input_columns(df, inputs)).mapInArrow(
        sum_metrics, _PARTIAL_SUMS_SCHEMA
    )
    # Placeholder rows with null sums keep every model in the output without affecting its metrics.
    placeholder_df = replicate_per_model(one_row(df.sparkSession), models).select(
        *model_keys
    )
    return (
        sums_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy(*model_keys)
        .agg(
            F.zeroifnull(F.sum("records")).alias("accidents"),
            F.zeroifnull(F.sum("hits")).alias("correct"),
            (F.sum("hits") / F.sum("records")).alias("accuracy"),
            (F.sum("loss") / F.sum("records")).alias("loss"),
        )
    )


def _predict_probabilities(df: DataFrame, models: Sequence[Classifier]) -> Column:
    if not models:
        return F.array().cast(_PROBABILITIES_SCHEMA)
    inputs = distinct_inputs(model.space for model in models)
    scorers = [(model.space.sparse_encoder(inputs), model.layers) for model in models]
    class_counts = [len(model.classes) for model in models]

    @F.arrow_udf(_PROBABILITIES_SCHEMA)
    def predict_batch(*columns: pa.Array) -> pa.Array:
        matrix = as_matrix(columns, inputs)
        chunk_probabilities = [
            np.hstack(
                [forward(layers, *encode(chunk))[1] for encode, layers in scorers]
            )
            for chunk in iter_chunks(matrix)
        ]
        offsets = np.append(0, np.tile(class_counts, len(matrix)).cumsum())
        by_model = pa.ListArray.from_arrays(
            offsets, np.concatenate(chunk_probabilities, axis=None)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(offsets), len(class_counts)), by_model
        )

    return predict_batch(*input_columns(df, inputs))
