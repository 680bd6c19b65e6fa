"""Tests that approximate jobs stay within their documented error bounds."""

from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from crashsift.plans.evaluation import approx_average_precision, model_comparison
from crashsift.plans.inputs import read_clean_reports
from crashsift.plans.places import approx_coordinate_quantiles
from crashsift.plans.quality import approx_distinct_audit
from crashsift.rules import COLLISION_TYPES
from tests.made_up import make_edge_case_tables
from tests.support import create_data_folder, collect_rows


@pytest.fixture(params=["sample", "awkward", "no_rows"])
def folder(request, tmp_path, sample_data) -> str:
    if request.param == "sample":
        return str(sample_data / "sf0.1")
    return create_data_folder(
        tmp_path, **(make_edge_case_tables() if request.param == "awkward" else {})
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    columns = (
        pq.read_table(f"{folder}/accident_reports.parquet")
        .drop_columns("row_id")
        .to_pydict()
    )
    estimates = approx_distinct_audit(spark, folder).collect()
    assert [row.column_name for row in estimates] == list(columns)
    for name, non_null_count, estimate in estimates:
        non_null_values = [value for value in columns[name] if pd.notna(value)]
        assert estimate <= non_null_count == len(non_null_values)
        assert estimate == pytest.approx(len(set(non_null_values)), rel=0.05, abs=2)


def test_quartiles_are_within_rank_error_bound(spark, folder):
    clean_pdf = (
        read_clean_reports(spark, folder)
        .select("collision_type", "x", "y")
        .toArrow()
        .to_pandas()
    )
    estimates = approx_coordinate_quantiles(spark, folder).collect()
    groups = {*clean_pdf.collision_type, "all"} if len(clean_pdf) else set()
    assert sorted(row[:2] for row in estimates) == sorted(product(groups, "xy"))
    for group, axis, count, *quartiles in estimates:
        values = clean_pdf[axis][(clean_pdf.collision_type == group) | (group == "all")]
        assert count == len(values)
        for q, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (values < estimate).sum() <= (q + 0.001) * count + 1
            assert (values <= estimate).sum() >= (q - 0.001) * count - 1


def exact_average_precision(scores: np.ndarray, hits: np.ndarray) -> float:
    """Compute average precision, using each positive row's score as an inclusive threshold."""
    if not hits.any():
        return 0.0
    predicted_positives = len(scores) - np.searchsorted(np.sort(scores), scores[hits])
    true_positives = hits.sum() - np.searchsorted(np.sort(scores[hits]), scores[hits])
    return float(np.mean(true_positives / predicted_positives))


@pytest.fixture(scope="module")
def hard_scores(tmp_path_factory) -> tuple[str, dict[str, float]]:
    """Return a folder of edge-case scores and each model's exact macro average precision.

    Covers near-constant scores, heavily tied scores, one very rare class and one absent class.
    """
    rng = np.random.default_rng(0)
    labels = np.append(rng.choice(5, 12_000, p=[0.6, 0.3, 0.06, 0.03, 0.01]), [5, 5])
    one_hot_labels = labels[:, None] == np.arange(7)
    base_scores = (rng.random(one_hot_labels.shape) + 0.4 * one_hot_labels) / 1.4
    scores_by_model = {
        "plain": base_scores,
        "squeezed": 1 / 7 + base_scores * 1e-9,
        "tied": base_scores.round(1),
    }
    actual_types = [COLLISION_TYPES[label] for label in labels]
    rows = [
        {
            "row_id": i,
            "model_name": name,
            "actual_type": actual_types[i],
            "probabilities": probs,
        }
        for name, scores in scores_by_model.items()
        for i, probs in enumerate(scores.tolist())
    ]
    expected = {
        name: np.mean(list(map(exact_average_precision, scores.T, one_hot_labels.T)))
        for name, scores in scores_by_model.items()
    }
    rows_with_duplicates = rows + rows[:1] * 9_000
    return (
        create_data_folder(
            tmp_path_factory.mktemp("scores"), submitted_scores=rows_with_duplicates
        ),
        expected,
    )


def test_approx_average_precision_is_accurate_and_deterministic(spark, hard_scores):
    folder, expected = hard_scores
    estimates = collect_rows(approx_average_precision(spark, folder))
    actual = {row["model_name"]: row["macro_average_precision"] for row in estimates}
    assert actual == pytest.approx(expected, abs=0.001)
    assert {row["scored_rows"] for row in estimates} == {12_002}
    assert collect_rows(approx_average_precision(spark, folder)) == estimates


def test_approx_average_precision_handles_empty_input(spark, tmp_path):
    assert approx_average_precision(spark, create_data_folder(tmp_path)).collect() == []
