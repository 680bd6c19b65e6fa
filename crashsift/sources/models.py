"""Model persistence: one table per model type, one row per model with its scaling parameters.

Jobs read and write models in the same format, so any output directory can serve as another job's
model directory. Weights have shape (inputs, outputs), for ``features . weights + bias``.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from crashsift.errors import ModelShapeError
from crashsift.learning.classifiers import LINEAR, NETWORK, TENSORS, Classifier
from crashsift.learning.clusters import ClusterModel
from crashsift.learning.features import (
    CLASSIFIER_FEATURES,
    CLUSTER_FEATURES,
    COORDINATES,
    FeatureSpace,
)
from crashsift.operators.scaling import Scaler
from crashsift.rules import COLLISION_TYPES
from crashsift.session import collect_at_most, create_small_dataframe
from crashsift.sources.tables import table_path

# Capped because every task holds all of a table's models in memory.
MAX_MODELS = 1_000

_SCALING_SCHEMA = "x_mean double, x_scale double, y_mean double, y_scale double"
# The last three columns are optional; without them, models use the seven base features.
_CLUSTER_SCHEMA = (
    f"k bigint, {_SCALING_SCHEMA}, centres array<array<double>>, "
    "features array<string>, year_mean double, year_scale double"
)


def read_classifiers(
    spark: SparkSession, folder: str, families: Sequence[str] = (LINEAR, NETWORK)
) -> list[Classifier]:
    """Load saved classifiers ordered by family and name, validating their shapes and values."""
    return [
        _classifier_from_row(row, family)
        for family in families
        for row in _load_model_rows(
            spark, folder, f"{family}_models", _classifier_schema(family)
        )
    ]


def read_cluster_models(
    spark: SparkSession, folder: str, k: int | None = None
) -> list[ClusterModel]:
    """Load saved cluster models ordered by cluster count, or only the one with ``k`` clusters."""
    rows = _load_model_rows(spark, folder, "cluster_models", _CLUSTER_SCHEMA)
    return [_cluster_model_from_row(row) for row in rows if k in (None, row.k)]


def classifier_tables(
    spark: SparkSession,
    models: Sequence[Classifier],
    families: Sequence[str] = (LINEAR, NETWORK),
) -> dict[str, DataFrame]:
    """Serialize ``models`` to one table per family, including scaling, classes and vocabularies."""
    return {
        f"{family}_models": create_small_dataframe(
            spark,
            [_classifier_to_row(model) for model in models if model.family == family],
            _classifier_schema(family),
        )
        for family in families
    }


def cluster_model_table(
    spark: SparkSession, models: Sequence[ClusterModel]
) -> DataFrame:
    """Serialize ``models`` as rows of the ``cluster_models`` table."""
    rows = [
        {
            "k": model.k,
            "centres": model.centres.tolist(),
            "features": model.space.numeric,
        }
        | _scaling_values(model.space)
        for model in models
    ]
    return create_small_dataframe(spark, rows, _CLUSTER_SCHEMA)


def _classifier_schema(family: str) -> str:
    """Return the DDL schema of a family's model table.

    The last two columns are optional; without them, models use the standard classes and features.
    """
    tensors = (
        f"{w} array<array<double>>, {b} array<double>" for w, b in TENSORS[family]
    )
    return (
        f"model_name string, {_SCALING_SCHEMA}, {', '.join(tensors)}, classes array<string>, "
        "vocabularies array<struct<column_name: string, levels: array<string>>>"
    )


def _load_model_rows(
    spark: SparkSession, folder: str, name: str, schema: str
) -> list[Row]:
    df = spark.read.schema(schema).parquet(table_path(folder, name))
    return sorted(
        collect_at_most(df, MAX_MODELS, f"rows in {name}"), key=lambda row: row[0]
    )


def _classifier_from_row(row: Row, family: str) -> Classifier:
    name, layers = row.model_name, []
    for weights_name, bias_name in TENSORS[family]:
        weights = _to_numeric_array(
            row[weights_name], 2, f"{weights_name} of model {name}"
        )
        bias = _to_numeric_array(row[bias_name], 1, f"{bias_name} of model {name}")
        if len(bias) != weights.shape[1]:
            raise ModelShapeError(
                f"{bias_name} of model {name} does not match its {weights_name}"
            )
        layers.append(np.vstack([weights, bias]))
    vocabularies = {column: tuple(levels) for column, levels in row.vocabularies or ()}
    space = FeatureSpace(
        CLASSIFIER_FEATURES, _scaler_from_row(row, CLASSIFIER_FEATURES), vocabularies
    )
    return Classifier(name, space, tuple(row.classes or COLLISION_TYPES), layers)


def _classifier_to_row(model: Classifier) -> tuple:
    if model.space.numeric != CLASSIFIER_FEATURES:
        raise ModelShapeError(
            "only classifiers of the standard numeric features can be saved"
        )
    scaling = _scaling_values(model.space).values()
    tensors = [
        tensor.tolist() for layer in model.layers for tensor in (layer[:-1], layer[-1])
    ]
    return (
        model.name,
        *scaling,
        *tensors,
        model.classes,
        list(model.space.vocabularies.items()),
    )


def _cluster_model_from_row(row: Row) -> ClusterModel:
    centroids = _to_numeric_array(
        row.centres, 2, f"centres of the model with k = {row.k}"
    )
    if len(centroids) != row.k:
        raise ModelShapeError(
            f"the model with k = {row.k} has {len(centroids)} centres"
        )
    features = tuple(row.features or CLUSTER_FEATURES)
    return ClusterModel(
        FeatureSpace(features, _scaler_from_row(row, features)), centroids
    )


def _scaled(features: Sequence[str]) -> tuple[str, ...]:
    return (*COORDINATES, "year") if "year" in features else COORDINATES


def _scaler_from_row(row: Row, features: Sequence[str]) -> Scaler:
    means = {name: row[f"{name}_mean"] for name in _scaled(features)}
    scales = {name: row[f"{name}_scale"] for name in means}
    _to_numeric_array(
        [*means.values(), *scales.values()], 1, f"scaling of model {row[0]}"
    )
    if min(scales.values()) <= 0:
        raise ModelShapeError(f"the scales of model {row[0]} must be positive")
    return Scaler(means, scales)


def _scaling_values(space: FeatureSpace) -> dict[str, float]:
    scaled_features = _scaled(space.numeric)
    if set(space.scaler.means) & set(space.numeric) != set(scaled_features):
        raise ModelShapeError(
            f"a saved model standardizes exactly {', '.join(scaled_features)}"
        )
    return {
        f"{name}_{statistic}": value
        for name in scaled_features
        for statistic, value in zip(
            ("mean", "scale"), space.scaler.fit_of(name), strict=True
        )
    }


def _to_numeric_array(values: list | None, ndim: int, description: str) -> np.ndarray:
    try:
        array = np.array(values, dtype=float)
    except ValueError as error:
        raise ModelShapeError(f"{description}: rows differ in length") from error
    if array.ndim != ndim or not np.isfinite(array).all():
        raise ModelShapeError(
            f"{description}: expected finite numbers in {ndim} dimensions"
        )
    return array
