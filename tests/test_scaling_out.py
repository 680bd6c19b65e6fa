"""Tests for the cost and correctness of distributed aggregation over row blocks."""

import re
import tracemalloc
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pytest

from crashsift.learning import blocks, full_batch
from crashsift.learning.classifiers import Classifier
from crashsift.learning.features import FeatureSpace, InputSpec
from crashsift.learning.softmax import initialize_layers, compute_loss_and_accuracy
from crashsift.operators.scaling import Scaler
from crashsift.session import create_small_dataframe
from tests.made_up import make_accident, add_row_ids
from tests.plain_models import gradient_step
from tests.support import create_data_folder

FEATURE_SPACE = FeatureSpace(
    ("a", "b"), Scaler({"a": 0.5}, {"a": 2.0}), {"side": ("n", "s")}
)
INPUTS = [*FEATURE_SPACE.inputs, InputSpec("label"), InputSpec("part")]


@pytest.fixture
def collected(spark, monkeypatch) -> list[int]:
    """Record how many partial results the driver collects on each pass over the blocks."""
    dataframe_cls, counts = type(spark.range(0)), []
    to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = to_arrow(df)
        if "payload" in table.column_names:
            counts.append(len(table))
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return counts


def make_random_blocks(sizes: Sequence[int]) -> list[tuple[int, np.ndarray]]:
    rng = np.random.default_rng(0)
    samples = (
        [rng.normal(size=(n, 2)), rng.integers([-1, 0, 1], [2, 3, 4], (n, 3))]
        for n in sizes
    )
    return list(enumerate(np.asfortranarray(np.hstack(columns)) for columns in samples))


def flattened(sums: list | np.ndarray) -> np.ndarray:
    return (
        np.concatenate(list(map(flattened, sums)))
        if isinstance(sums, list)
        else sums.ravel()
    )


def test_argmax_runs_only_on_ties_and_selects_first_class():
    argmax_calls = []

    class ArgmaxSpy(np.ndarray):
        def argmax(self, axis):
            argmax_calls.append(axis)
            return np.asarray(self).argmax(axis)

    probs = np.array([[0.2, 0.7, 0.1], [0.0, 0.4, 0.6], *[[0.2, 0.4, 0.4]] * 2]).view(
        ArgmaxSpy
    )
    labels = np.array([1, 0, 1, 2])
    assert compute_loss_and_accuracy(probs[:2], labels[:2])[1].tolist() == [1, 0]
    assert not argmax_calls
    losses, is_correct = compute_loss_and_accuracy(probs, labels).tolist()
    assert is_correct == [1, 0, 1, 0]
    assert losses == pytest.approx(-np.log([0.7, 1e-8, 0.4, 0.4]))


def test_packing_is_lossless_and_stores_small_integers_in_one_byte(spark):
    records = [(n, n % 2, n - 128, n - 127, n / 2, float("nan")) for n in range(256)]
    df = create_small_dataframe(
        spark, records, "row_id long, a int, b int, c int, d double, e double"
    )
    with blocks.row_blocks(
        df, list(map(InputSpec, df.columns)), len(records)
    ) as row_blocks:
        assert len(row_blocks.frame.first().payload) == 256 * (4 * 8 + 2) + 6
        matrix = row_blocks.aggregate(lambda _, matrix: matrix)
    np.testing.assert_array_equal(matrix[matrix[:, 0].argsort()], records)


@pytest.mark.parametrize("count", [72, 400])
def test_driver_collects_bounded_number_of_partial_gradients(
    spark, monkeypatch, collected, count
):
    monkeypatch.setattr(blocks, "block_count", lambda _: count)
    df = spark.range(2_000).selectExpr(
        "id AS row_id", "sin(id) AS a", "string(id % 3) AS c"
    )
    (layer,), ids = initialize_layers(1, None, 3, np.random.default_rng(0)), np.arange(
        2_000
    )
    model = Classifier(
        "model", FeatureSpace(("a",), Scaler({}, {})), tuple("012"), [layer]
    )
    (trained_model,), _ = full_batch.run_gradient_descent(
        df, [model], 0.1, 1, label="c"
    )
    expected, _, _ = gradient_step(
        [layer[:-1], layer[-1]], np.sin(ids)[:, None], ids % 3, 0.1
    )
    assert trained_model.layers[0] == pytest.approx(np.vstack(expected), abs=1e-12)
    assert max(collected) <= 32


@pytest.fixture
def night_and_noon(tmp_path, monkeypatch) -> str:
    """Create a data folder with 300 midnight and 100 noon accidents, and force 72 blocks."""
    monkeypatch.setattr(blocks, "block_count", lambda _: 72)
    reports = add_row_ids(
        [make_accident(hour=0)] * 300 + [make_accident(hour=12)] * 100
    )
    return create_data_folder(tmp_path, accident_reports=reports)


@pytest.mark.parametrize("count", [8, 400])
def test_large_partial_sums_merge_before_collect_with_same_result(
    spark, monkeypatch, collected, count
):
    monkeypatch.setattr(blocks, "block_count", lambda _: count)

    def compute_partial(_block_id: int, matrix: np.ndarray) -> np.ndarray:
        return np.sin(np.arange(30_000) + matrix.sum())

    with blocks.row_blocks(
        spark.range(2_000).toDF("row_id"), [InputSpec("row_id")], 2_000
    ) as row_blocks:
        first = row_blocks.aggregate(compute_partial)
        second = row_blocks.aggregate(compute_partial)
    assert collected[1:] == [1]
    np.testing.assert_array_equal(first, second)


@pytest.fixture
def ten_accidents_repeated(tmp_path, monkeypatch) -> str:
    """Create a data folder with enough distinct accidents for every k, and force 8 blocks."""
    monkeypatch.setattr(blocks, "block_count", lambda _: 8)
    reports = add_row_ids([make_accident(hour=hour) for hour in range(10)] * 20)
    return create_data_folder(tmp_path, accident_reports=reports)
