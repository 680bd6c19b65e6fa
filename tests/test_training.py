"""Tests for mini-batch training, cross-validation, tuning and the classification pipeline."""

from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest

from crashsift.learning import blocks
from crashsift.learning.classifiers import score
from crashsift.learning.features import FeatureSpace
from crashsift.learning.softmax import backward, forward, initialize_layers, targets
from crashsift.operators.scaling import Scaler
from crashsift.plans.features import split_accidents
from crashsift.sources.tables import read_table
from tests.made_up import make_edge_case_tables, add_row_ids, make_learnable_reports
from tests.support import create_data_folder

REPORTS = add_row_ids(
    make_learnable_reports(2_600) + make_edge_case_tables()["accident_reports"][:60]
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return create_data_folder(
        tmp_path_factory.mktemp("patterned"), accident_reports=REPORTS
    )


def held_out_accuracy(predictions: list[dict], split: str = "test") -> float:
    held_out = (row for row in predictions if row["split"] == split)
    return fmean(row["predicted_type"] == row["actual_type"] for row in held_out)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = initialize_layers(4, 5, 3, rng)
    labels = rng.integers(0, 3, 20)
    features = np.column_stack([rng.standard_normal((20, 4)), np.ones(20)])
    activations, probabilities = forward(layers, features)
    gradients = backward(layers, activations, probabilities - targets(labels, 3))
    for layer, gradient in zip(layers, gradients, strict=True):
        for index in np.ndindex(layer.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                layer[index] += delta
                losses.append(
                    -np.log(forward(layers, features)[1][range(20), labels]).sum()
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_initial_layers_have_expected_weight_std_and_zero_bias():
    rng = np.random.default_rng(0)
    layers = [
        *initialize_layers(200, None, 50, rng),
        *initialize_layers(200, 50, 200, rng),
    ]
    assert [layer[:-1].std() for layer in layers] == pytest.approx(
        [0.01, 0.1, 0.2], rel=0.05
    )
    assert not any(layer[-1].any() for layer in layers)


@pytest.mark.parametrize("hidden_size", [None, 3])
def test_sparse_one_hot_matches_dense_probabilities_and_gradients(hidden_size):
    rng = np.random.default_rng(0)
    space = FeatureSpace(("a",), Scaler({}, {}), {"c": tuple("xyz")})
    matrix = np.column_stack([rng.normal(size=30), rng.integers(-1, 3, 30)])
    layers = [layer + 0.1 for layer in initialize_layers(4, hidden_size, 2, rng)]
    features, one_hot = space.sparse_encoder(space.inputs)(matrix)
    sparse = forward(layers, features, one_hot)
    dense = forward(layers, space.encoder(space.inputs)(matrix))
    assert sparse[1] == pytest.approx(dense[1])
    for actual, expected in zip(
        backward(layers, *sparse, one_hot), backward(layers, *dense)
    ):
        assert actual == pytest.approx(expected)
