"""Tests for order statistics and the splits, folds and feature scaling built on them."""

import math
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest

from crashsift.operators.ranking import OrderStatistics, with_bucket
from crashsift.operators.splitting import (
    assign_stratified_folds,
    sample_exact,
    random_split,
)
from crashsift.plans.features import (
    scale_by_fold,
    scale_by_training_split,
    split_accidents,
    stratified_folds,
)
from crashsift.session import create_small_dataframe
from tests.made_up import make_accident, make_edge_case_tables, add_row_ids
from tests.support import create_data_folder, collect_rows, collect_column


def test_ranks_are_exact_for_tied_and_nearly_equal_values(spark):
    rng = np.random.default_rng(0)
    groups = {
        "packed": [*(1 + 1e-13 * rng.random(12_000)), *[1.0] * 6_000, -1e9, 1e9],
        "spread": list(2.0 ** rng.integers(-60, 60, 500)),
        "lone": [7.5],
    }
    pairs = [(name, value) for name, values in groups.items() for value in values]
    bounds = {name: (min(values), max(values)) for name, values in groups.items()}
    stats = OrderStatistics(
        create_small_dataframe(spark, pairs, "name string, v double"),
        "v",
        "name",
        bounds,
    )
    quantiles = (0, 0.2, 0.5, 0.9, 1)
    ranks = [
        (name, int(q * (len(groups[name]) - 1))) for name in groups for q in quantiles
    ]
    assert stats.at(ranks) == {
        (name, rank): sorted(groups[name])[rank] for name, rank in ranks
    }
    with pytest.raises(IndexError):
        stats.at([("lone", 1)])


def test_ranks_are_exact_for_integers_beyond_double_precision(spark):
    values = [-(2**63), *range(2**62, 2**62 + 50), 2**63 - 1]
    df = create_small_dataframe(
        spark, [(0, value) for value in values], "g int, v long"
    )
    stats = OrderStatistics(df, "v", "g", {0: (values[0], values[-1])})
    actual = stats.at((0, rank) for rank in range(52))
    assert [actual[0, rank] for rank in range(52)] == values


@pytest.mark.parametrize(
    "edges",
    [[], [2.0], [1.0, 2.0, 2.0, 2.0, 5.0, 6.0, 7.0, 8.0], [i / 64 for i in range(500)]],
)
def test_bucket_index_matches_bisect_right(spark, edges):
    bucketed = collect_rows(with_bucket(spark.range(10), "id", edges, "bucket"))
    assert bucketed == [
        {"id": value, "bucket": bisect_right(edges, value)} for value in range(10)
    ]


@pytest.mark.parametrize(
    ("count", "train", "validation", "test"),
    [
        (0, 0, 0, 0),
        (1, 0, 0, 1),
        (2, 0, 1, 1),
        (3, 1, 1, 1),
        (15, 9, 3, 3),
        (14_749, 9_439, 2_360, 2_950),
    ],
)
def test_splits_have_exact_sizes(spark, count, train, validation, test):
    df = spark.range(count).toDF("row_id")
    split = random_split(df)
    actual = Counter(dict(split.apply(df).groupBy("split").count().collect()))
    assert (
        actual
        == Counter(split.sizes)
        == Counter(train=train, validation=validation, test=test)
    )


def test_splits_are_partition_independent_seeded_and_uniform(spark):
    df = spark.range(5_000).toDF("row_id")
    reordered_df = df.repartition(5).sortWithinPartitions("row_id", ascending=False)
    split_rows = collect_rows(random_split(df).apply(df))
    assert collect_rows(random_split(reordered_df).apply(reordered_df)) == split_rows
    assert collect_rows(random_split(df, seed=7).apply(df)) != split_rows
    test_ids = [row["row_id"] for row in split_rows if row["split"] == "test"]
    for counts in (
        Counter(i // 1_000 for i in test_ids),
        Counter(i % 5 for i in test_ids),
    ):
        assert all(150 < counts[bucket] < 250 for bucket in range(5))


@pytest.mark.parametrize(
    "sizes", [{"a": 3_001, "b": 13, "c": 2, "d": 1}, {"b": 1, "d": 1}]
)
def test_folds_are_balanced_overall_and_per_class(spark, sizes):
    df = create_small_dataframe(
        spark, enumerate(Counter(sizes).elements()), "row_id long, kind string"
    )
    assignment = assign_stratified_folds(df, "kind", "abcde")
    fold_rows = collect_rows(assignment.apply(df))
    for classes in ("abcd", *"abcd"):
        counts = Counter(row["fold"] for row in fold_rows if row["kind"] in classes)
        assert np.ptp([counts[fold] for fold in range(1, 6)]) <= 1
    assert Counter(row["fold"] for row in fold_rows) == Counter(assignment.sizes)
    assert (
        collect_rows(
            assign_stratified_folds(df.repartition(3), "kind", "abcde").apply(df)
        )
        == fold_rows
    )


@pytest.mark.parametrize(("count", "expected"), [(0, 0), (40, 40), (50_000, 100)])
def test_sample_has_exact_size_and_is_partition_independent(spark, count, expected):
    df = spark.range(count).toDF("row_id")
    sample = collect_rows(sample_exact(df, 100))
    assert len(sample) == expected
    assert collect_rows(sample_exact(df.repartition(3), 100)) == sample


def expected_z_score(value: float, train_values: list[float]) -> float | None:
    if not train_values:
        return None
    scale = np.std(train_values) if len(set(train_values)) > 1 else 1
    return pytest.approx(
        (value - math.fsum(train_values) / len(train_values)) / scale, abs=1e-9
    )


@pytest.fixture(params=["awkward", "constant_x", "one_row"])
def folder(request, tmp_path) -> str:
    reports = {
        "awkward": make_edge_case_tables()["accident_reports"],
        "constant_x": add_row_ids(
            make_accident(x=121.03, y=14.52 + i / 100) for i in range(11)
        ),
        "one_row": add_row_ids([make_accident()]),
    }
    return create_data_folder(tmp_path, accident_reports=reports[request.param])


def test_scaler_is_fit_on_training_rows_only(spark, folder):
    scaled_df = scale_by_training_split(spark, folder)
    rows = collect_rows(scaled_df)
    assert [row["split"] for row in rows] == collect_column(
        split_accidents(spark, folder), "split"
    )
    for axis in "xy":
        train_values = [row[axis] for row in rows if row["split"] == "train"]
        for row in rows:
            assert row[f"{axis}_scaled"] == expected_z_score(row[axis], train_values)
        if train_values:
            params = scaled_df.schema[f"{axis}_scaled"].metadata
            assert params["mean"] == pytest.approx(np.mean(train_values))


def test_scaler_fit_excludes_held_out_fold(spark, folder):
    rows = collect_rows(scale_by_fold(spark, folder))
    assert [row["fold"] for row in rows] == collect_column(
        stratified_folds(spark, folder), "fold"
    )
    for axis in "xy":
        train_sets = [
            [row[axis] for row in rows if row["fold"] != fold] for fold in range(1, 6)
        ]
        for row in rows:
            assert row[f"{axis}_scaled"] == [
                expected_z_score(row[axis], values) for values in train_sets
            ]
