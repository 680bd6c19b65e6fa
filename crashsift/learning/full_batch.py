"""Full-batch gradient descent on the mean cross-entropy loss.

Tasks pre-aggregate their partitions, so each task's shuffle output depends only on model size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.learning.blocks import RowBlocks, add, row_blocks
from crashsift.learning.classifiers import TENSORS, Classifier, Learner, labelled_inputs
from crashsift.learning.features import as_matrix, input_columns
from crashsift.learning.softmax import Layers
from crashsift.operators.profiling import fingerprint
from crashsift.session import cached, released, create_small_dataframe
from crashsift.sources.outputs import ProgressStore

SNAPSHOT_STEPS = 25

_PARTIAL_SUMS = (
    "model_name string, tensor string, i int, j int, value double, "
    "gradient double, loss double, hits double, records double"
)


def gradient_step(
    df: DataFrame,
    models: Sequence[Classifier],
    learning_rate: float,
    label: str = "collision_type",
) -> DataFrame:
    """Return one row per model and parameter with its gradient and its value after one step.

    ``loss`` and ``accuracy`` describe the model before the step. Biases have ``i`` = 0.
    """
    inputs = labelled_inputs(models, label)
    learners = [model.learner(inputs, label) for model in models]
    model_specs = [
        (model.name, TENSORS[model.family], model.layers) for model in models
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (as_matrix(batch.columns, inputs) for batch in batches if len(batch))
        sums = (_compute_gradient_sums(learners, matrix) for matrix in matrices)
        if first := next(sums, None):
            for model_spec, model_sums in zip(
                model_specs, reduce(add, sums, first), strict=True
            ):
                yield from _iter_parameter_batches(*model_spec, *model_sums)

    row_count = F.sum("records")
    gradient = F.sum("gradient") / row_count
    return (
        df.select(*input_columns(df, inputs))
        .mapInArrow(aggregate_partition, _PARTIAL_SUMS)
        .groupBy("model_name", "tensor", "i", "j")
        .agg(
            gradient.alias("gradient"),
            (F.min("value") - learning_rate * gradient).alias("new_value"),
            (F.sum("loss") / row_count).alias("loss"),
            (F.sum("hits") / row_count).alias("accuracy"),
        )
    )


def run_gradient_descent(
    df: DataFrame,
    models: Sequence[Classifier],
    learning_rate: float,
    steps: int,
    *,
    label: str = "collision_type",
    progress: ProgressStore | None = None,
) -> tuple[list[Classifier], DataFrame]:
    """Train all models for ``steps`` steps, with one pass over the data per step.

    Returns the trained models, and their loss and accuracy after 0..``steps`` steps. If
    ``progress`` is given, saves checkpoints from which a restart produces identical results.
    """
    inputs, models, history = labelled_inputs(models, label), list(models), []
    columns = dict.fromkeys(spec.column for spec in inputs)
    with cached(df.select("row_id", *columns)) as cached_df:
        data_fingerprint = fingerprint(cached_df)
        run_key = (
            data_fingerprint,
            learning_rate,
            [
                (model.space, model.classes, _serialize_layers(model))
                for model in models
            ],
        )
        if progress:
            models, history = _restore_checkpoint(progress, run_key, models, steps)
        if data_fingerprint.rows and models:
            with row_blocks(
                cached_df, inputs, data_fingerprint.rows
            ) as blocks, released(cached_df):
                while len(history) < steps:
                    models, metrics = _update_models(
                        blocks, models, learning_rate, label
                    )
                    history.append(metrics)
                    if progress and len(history) % SNAPSHOT_STEPS == 0:
                        progress.record(
                            (run_key, len(history)),
                            [list(map(_serialize_layers, models)), history],
                        )
                _, final_metrics = _update_models(blocks, models, learning_rate, label)
                history.append(final_metrics)
    learning_curve = [
        (model.name, step, *metrics[model_idx])
        for model_idx, model in enumerate(models)
        for step, metrics in enumerate(history)
    ]
    schema = "model_name string, step int, loss double, accuracy double"
    return models, create_small_dataframe(df.sparkSession, learning_curve, schema)


def _update_models(
    blocks: RowBlocks, models: list[Classifier], learning_rate: float, label: str
) -> tuple[list[Classifier], list[list[float]]]:
    """Apply one gradient step and return the models with their pre-update loss and accuracy."""
    learners = [model.learner(blocks.inputs, label) for model in models]
    sums = blocks.aggregate(lambda _, matrix: _compute_gradient_sums(learners, matrix))
    updated_models, metrics = [], []
    for model, (gradients, (loss, correct_count, row_count)) in zip(
        models, sums, strict=True
    ):
        updates = [-learning_rate * gradient / row_count for gradient in gradients]
        updated_models.append(replace(model, layers=add(list(model.layers), updates)))
        metrics.append([loss / row_count, correct_count / row_count])
    return updated_models, metrics


def _restore_checkpoint(
    progress: ProgressStore, run_key: object, models: list[Classifier], steps: int
) -> tuple[list[Classifier], list]:
    """Return the latest checkpoint's models and history, or the initial state if there is none."""
    for step in range(steps - steps % SNAPSHOT_STEPS, 0, -SNAPSHOT_STEPS):
        if checkpoint := progress.recall((run_key, step)):
            saved_layers, history = checkpoint
            restored = [
                replace(model, layers=list(map(np.array, layers)))
                for model, layers in zip(models, saved_layers, strict=True)
            ]
            return restored, history
    return models, []


def _serialize_layers(model: Classifier) -> list:
    return [layer.tolist() for layer in model.layers]


def _compute_gradient_sums(learners: list[Learner], matrix: np.ndarray) -> list:
    return [learner.gradient_sums(matrix) for learner in learners]


def _iter_parameter_batches(
    model_name: str,
    tensor_names: list,
    layers: Layers,
    gradients: Layers,
    totals: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    loss, correct_count, row_count = totals
    for (weight_name, bias_name), layer, gradient in zip(
        tensor_names, layers, gradients, strict=True
    ):
        i, j = np.indices(layer.shape, np.int32).reshape(2, -1)
        is_bias = i == len(layer) - 1
        yield pa.record_batch(
            {
                "model_name": [model_name] * layer.size,
                "tensor": np.where(is_bias, bias_name, weight_name),
                "i": np.where(is_bias, 0, i),
                "j": j,
                "value": layer.ravel(),
                "gradient": gradient.ravel(),
                "loss": np.full(layer.size, loss),
                "hits": np.full(layer.size, correct_count),
                "records": np.full(layer.size, row_count),
            }
        )
