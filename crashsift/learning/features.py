"""Encode DataFrame columns as model features.

Matrices have one row per record. They are column-major, matching Arrow's layout, so that
arithmetic on a feature runs over contiguous memory.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.functions.values import encode_ordinal
from crashsift.operators.encoding import flag_names
from crashsift.operators.scaling import Scaler
from crashsift.operators.selection import require_columns
from crashsift.rules import SEVERITIES

# Maps an input matrix to a feature matrix with a trailing bias column of ones.
Encoder = Callable[[np.ndarray], np.ndarray]

# Like Encoder for numeric features, but returns one-hot features as indices (see `softmax`).
SparseEncoder = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

COORDINATES = ("x", "y")

# One-hot severity columns go by increasing severity for clustering, alphabetically for classifiers.
_LOCATION_AND_HOUR_FEATURES = (*COORDINATES, "hour_sin", "hour_cos")
CLUSTER_FEATURES = (*_LOCATION_AND_HOUR_FEATURES, *flag_names("severity", SEVERITIES))
CLASSIFIER_FEATURES = (
    *_LOCATION_AND_HOUR_FEATURES,
    *flag_names("severity", sorted(SEVERITIES)),
)

# Records per matrix product, few enough for the intermediate results to stay in the CPU cache.
ROWS_PER_CHUNK = 1_000


class InputSpec(NamedTuple):
    """A numeric model input: a column's value, or its index in ``levels``.

    Indices are zero-based. An unknown value maps to -1, or fails the job if ``closed`` is set.
    """

    column: str
    levels: tuple[str, ...] | None = None
    closed: bool = False

    def expression(self) -> Column:
        """Return the column expression passed to tasks.

        Open vocabularies can be large, so their encoding is deferred to a hash lookup in `numbers`.
        """
        if self.levels is None:
            return F.col(self.column).cast("double")
        if not self.closed:
            return F.col(self.column).cast("string")
        error = F.raise_error(
            f"column {self.column} holds a label that the model does not know"
        )
        return F.coalesce(encode_ordinal(self.column, self.levels) - 1, error).cast(
            "double"
        )

    def numbers(self, values: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert the Arrow values produced by `expression` to a numeric array."""
        if self.levels is not None and not self.closed:
            values = pc.index_in(values, pa.array(self.levels, values.type)).fill_null(
                -1
            )
        return values.to_numpy(zero_copy_only=False)


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """Numeric features, standardized if covered by ``scaler``, followed by one-hot features."""

    numeric: tuple[str, ...]
    scaler: Scaler
    vocabularies: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def size(self) -> int:
        """The number of features."""
        return len(self.numeric) + sum(map(len, self.vocabularies.values()))

    @property
    def inputs(self) -> list[InputSpec]:
        """The inputs required to build the features, with one index per categorical column."""
        categorical = (
            InputSpec(column, values) for column, values in self.vocabularies.items()
        )
        return [*map(InputSpec, self.numeric), *categorical]

    def sparse_encoder(self, input_specs: Sequence[InputSpec]) -> SparseEncoder:
        """Build a sparse encoder for matrices whose columns match ``input_specs``."""
        column_indices = [input_specs.index(spec) for spec in self.inputs]
        n_numeric = len(self.numeric)
        scaler_params = [self.scaler.fit_of(column) for column in self.numeric]
        one_hot_offsets = np.cumsum([n_numeric, *map(len, self.vocabularies.values())])[
            :-1
        ]

        def encode(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            features = np.empty((len(matrix), n_numeric + 1), order="F")
            features[:, n_numeric] = 1
            for i, (mean, scale) in enumerate(scaler_params):
                values = matrix[:, column_indices[i]]
                features[:, i] = (
                    values if (mean, scale) == (0, 1) else (values - mean) / scale
                )
            codes = matrix[:, column_indices[n_numeric:]].astype(int)
            return features, np.where(codes >= 0, one_hot_offsets + codes, -1)

        return encode

    def encoder(self, input_specs: Sequence[InputSpec]) -> Encoder:
        """Build a dense encoder that materializes every one-hot column."""
        encode_sparse = self.sparse_encoder(input_specs)
        n_numeric = len(self.numeric)
        n_features = self.size

        def encode(matrix: np.ndarray) -> np.ndarray:
            numeric, one_hot_idx = encode_sparse(matrix)
            if n_numeric == n_features:
                return numeric
            features = np.zeros((len(matrix), n_features + 1), order="F")
            features[:, [*range(n_numeric), -1]] = numeric
            # Unknown values (-1) index the bias column, which is already all ones.
            np.put_along_axis(features, one_hot_idx, 1, axis=1)
            return features

        return encode


def distinct_inputs(spaces: Iterable[FeatureSpace]) -> list[InputSpec]:
    """Return the deduplicated inputs of the given feature spaces."""
    return list(dict.fromkeys(spec for space in spaces for spec in space.inputs))


def input_columns(df: DataFrame, inputs: Sequence[InputSpec]) -> list[Column]:
    """Validate that ``df`` has the required columns and return the expressions for ``inputs``."""
    require_columns(df, [spec.column for spec in inputs])
    return [spec.expression().alias(f"input_{i}") for i, spec in enumerate(inputs)]


def as_matrix(
    columns: Iterable[pa.Array | pa.ChunkedArray], inputs: Sequence[InputSpec]
) -> np.ndarray:
    """Convert the Arrow arrays of `input_columns` to a matrix with one column per input."""
    pairs = zip(inputs, columns, strict=True)
    return np.array([spec.numbers(values) for spec, values in pairs], dtype=float).T


def iter_chunks(
    matrix: np.ndarray, chunk_size: int = ROWS_PER_CHUNK
) -> Iterator[np.ndarray]:
    """Iterate over a matrix in chunks of at most ``chunk_size`` rows."""
    return (
        matrix[start : start + chunk_size]
        for start in range(0, len(matrix), chunk_size)
    )
