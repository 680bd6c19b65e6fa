"""Tests for loading saved classifiers, running inference and continuing training."""

import numpy as np
import pytest

from crashsift.errors import ModelShapeError
from crashsift.learning import blocks, full_batch
from crashsift.plans.inputs import read_clean_reports
from crashsift.plans.saved_classifiers import (
    continue_linear_training,
    continue_network_training,
    evaluate_saved_models,
    predict_collision_types,
)
from crashsift.rules import COLLISION_TYPES
from crashsift.sources.models import read_classifiers, read_cluster_models
from crashsift.sources.tables import read_table
from tests.made_up import SCALING, make_model_tables
from tests.plain_models import build_feature_matrix, gradient_step
from tests.support import assert_same_rows, create_data_folder, collect_rows


@pytest.mark.parametrize(
    ("table", "flaw"),
    [
        ("linear_models", {"bias": [0.0] * 6}),
        ("linear_models", {"weights": [[0.0] * 7] * 6}),
        ("linear_models", {"weights": [[0.0] * 7] * 6 + [[0.0]]}),
        ("linear_models", {"bias": [None] * 7}),
        ("linear_models", {"x_scale": 0.0}),
        ("network_models", {"w2": [[0.0] * 7] * 4}),
        ("network_models", {"w1": None}),
        ("cluster_models", {"k": 3}),
        ("cluster_models", {"centres": [[0.0] * 6]}),
    ],
)
def test_rejects_malformed_models(spark, tmp_path, table, flaw):
    folder = create_data_folder(
        tmp_path, **{table: [make_model_tables()[table][0] | flaw]}
    )
    with pytest.raises(ModelShapeError):
        (read_cluster_models if table == "cluster_models" else read_classifiers)(
            spark, folder
        )


def test_prediction_is_idempotent(spark, awkward, tmp_path):
    rows = collect_rows(predict_collision_types(spark, awkward, tmp_path))
    assert collect_rows(predict_collision_types(spark, awkward, tmp_path)) == rows
    rejected = (
        read_table(spark, tmp_path, "refused_records")
        .select("message_id", "fault")
        .collect()
    )
    unscored = {
        (row["message_id"], row["status"]) for row in rows if not row["confidence"]
    }
    assert sorted(rejected) == sorted(unscored)


@pytest.mark.parametrize(
    ("job", "table", "tensors"),
    [
        (continue_linear_training, "linear_models", ["weights", "bias"]),
        (continue_network_training, "network_models", ["w1", "b1", "w2", "b2"]),
    ],
)
def test_continued_training_matches_reference_gradient_descent(
    spark, awkward, tmp_path, monkeypatch, job, table, tensors
):
    monkeypatch.setattr(blocks, "LEAST_BLOCK_ROWS", 100)
    reports_pdf = (
        read_clean_reports(spark, awkward).drop("occurred_at").toArrow().to_pandas()
    )
    features = build_feature_matrix(
        reports_pdf, ("Fatal", "Injury", "Property"), SCALING
    )
    labels = np.array(
        [COLLISION_TYPES.index(name) for name in reports_pdf.collision_type]
    )
    expected_curve, expected_models = [], []
    for model in make_model_tables()[table]:
        name, next_params = model["model_name"], [
            np.array(model[tensor]) for tensor in tensors
        ]
        for step in range(13):
            params = next_params
            next_params, loss, accuracy = gradient_step(params, features, labels, 0.1)
            expected_curve.append(
                {"model_name": name, "step": step, "loss": loss, "accuracy": accuracy}
            )
        param_lists = (param.tolist() for param in params)
        expected_models.append(
            {
                "model_name": name,
                **SCALING,
                **dict(zip(tensors, param_lists, strict=True)),
            }
        )
    assert_same_rows(
        collect_rows(job(spark, awkward, tmp_path, steps=12)), expected_curve
    )
    assert_same_rows(
        collect_rows(
            read_table(spark, tmp_path, table).select(list(expected_models[0]))
        ),
        expected_models,
    )


def test_training_resumed_from_snapshot_matches_uninterrupted_run(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(full_batch, "SNAPSHOT_STEPS", 4)
    expected = collect_rows(
        continue_network_training(spark, awkward, tmp_path / "unbroken", steps=8)
    )
    aggregate, calls = blocks.RowBlocks.aggregate, []

    def fail_on_seventh_call(self, measure):
        calls.append(measure)
        if len(calls) == 7:
            raise InterruptedError
        return aggregate(self, measure)

    monkeypatch.setattr(blocks.RowBlocks, "aggregate", fail_on_seventh_call)
    with pytest.raises(InterruptedError):
        continue_network_training(spark, awkward, tmp_path / "stopped", steps=8)
    resumed = collect_rows(
        continue_network_training(spark, awkward, tmp_path / "stopped", steps=8)
    )
    assert resumed == expected
    assert len(calls) == 7 + 5
    model_dfs = [
        read_table(spark, tmp_path / run, "network_models")
        for run in ("unbroken", "stopped")
    ]
    assert collect_rows(model_dfs[0]) == collect_rows(model_dfs[1])


def test_evaluates_trained_models_from_output_folder(spark, awkward, tmp_path):
    jobs = (continue_linear_training, continue_network_training)
    curve_dfs = [job(spark, awkward, tmp_path, steps=2) for job in jobs]
    final_losses = [
        row.loss for df in curve_dfs for row in df.where("step = 2").collect()
    ]
    metrics = evaluate_saved_models(spark, awkward, models_dir=tmp_path).collect()
    assert sorted(row.loss for row in metrics) == pytest.approx(sorted(final_losses))


def test_empty_input_yields_no_training_steps(spark, tmp_path):
    assert (
        continue_linear_training(
            spark, create_data_folder(tmp_path, **make_model_tables())
        ).collect()
        == []
    )
