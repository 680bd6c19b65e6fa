"""Tests for k-means and silhouette scores against single-node reference implementations."""

import numpy as np
import pytest

from crashsift.errors import InputError
from crashsift.learning import blocks, kmeans
from crashsift.learning.features import FeatureSpace
from crashsift.operators.scaling import Scaler
from crashsift.plans.inputs import read_clean_reports
from crashsift.plans.saved_clusters import (
    assign_saved_clusters,
    cluster_chi_square,
    cluster_summary,
    refine_saved_clusters,
    sampled_silhouette,
)
from crashsift.rules import SEVERITIES
from crashsift.sources.tables import read_table
from tests.made_up import (
    SCALING,
    make_accident,
    add_row_ids,
    make_learnable_reports,
    make_model_tables,
)
from tests.plain_models import (
    compute_best_wcss,
    build_feature_matrix,
    compute_squared_distances,
    fit_lloyd_kmeans,
    silhouette,
    standardize,
)
from tests.support import (
    assert_same_rows,
    create_data_folder,
    collect_rows,
    collect_column,
)


def load_points(
    spark, folder: str, scaling: dict | None = None, *, include_year: bool = False
) -> np.ndarray:
    df = read_clean_reports(spark, folder).select(
        "row_id", "x", "y", "year", "hour", "severity"
    )
    reports = df.toArrow().sort_by("row_id").to_pandas()
    points = build_feature_matrix(reports, SEVERITIES, scaling)
    return (
        np.column_stack([points, standardize(reports.year)]) if include_year else points
    )


def assert_fit_matches_centroids(fit: dict, points: np.ndarray) -> None:
    sq_distances = compute_squared_distances(points, fit["centres"])
    sizes = np.bincount(sq_distances.argmin(axis=1), minlength=fit["k"])
    assert (fit["min_cluster_size"], fit["max_cluster_size"]) == (
        sizes.min(),
        sizes.max(),
    )
    assert fit["wcss"] == pytest.approx(sq_distances.min(axis=1).sum())
    assert fit["wcss"] <= (1.01 if fit["k"] == 2 else 1.05) * compute_best_wcss(
        points, fit["k"]
    )


@pytest.fixture(scope="module")
def two_places(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("two_places")
    return create_data_folder(
        folder, accident_reports=make_learnable_reports(7_000), **make_model_tables()
    )


def test_refinement_matches_reference_lloyd_kmeans(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(blocks, "LEAST_BLOCK_ROWS", 100)
    points = load_points(spark, awkward, SCALING)
    expected = []
    for model in make_model_tables()["cluster_models"]:
        centroids, iterations = fit_lloyd_kmeans(points, np.array(model["centres"]))
        sq_distances = compute_squared_distances(points, centroids)
        for cluster, centroid in enumerate(centroids.tolist()):
            member_sq_distances = sq_distances[
                sq_distances.argmin(axis=1) == cluster, cluster
            ]
            expected.append(
                {
                    "k": model["k"],
                    "cluster": cluster + 1,
                    "rounds": iterations,
                    "centre": centroid,
                }
                | {
                    "accidents": len(member_sq_distances),
                    "wcss": float(member_sq_distances.sum()),
                }
            )
    refined = collect_rows(refine_saved_clusters(spark, awkward, tmp_path))
    assert_same_rows(refined, expected)
    saved = collect_column(read_table(spark, tmp_path, "cluster_models"), "centres")
    assert [centroid for centroids in saved for centroid in centroids] == [
        row["centre"] for row in refined
    ]


def test_refinement_refuses_to_overwrite_input_models(spark, awkward):
    with pytest.raises(InputError):
        refine_saved_clusters(spark, awkward, f"file:{awkward}/")


def test_silhouette_is_exact_when_sample_covers_all_rows(spark, awkward):
    points = load_points(spark, awkward, SCALING)
    expected = [
        {
            "k": len(centroids),
            "sample_rows": len(points),
            "silhouette": silhouette(points, centroids),
        }
        for centroids in (
            model["centres"] for model in make_model_tables()["cluster_models"]
        )
    ]
    assert_same_rows(collect_rows(sampled_silhouette(spark, awkward)), expected)


def test_sampled_silhouette_approximates_exact_score(spark, two_places):
    model = make_model_tables()["cluster_models"][-1]
    expected = silhouette(load_points(spark, two_places, SCALING), model["centres"])
    actual = collect_rows(sampled_silhouette(spark, two_places))[-1]
    assert (actual["k"], actual["sample_rows"]) == (model["k"], 3_000)
    assert actual["silhouette"] == pytest.approx(expected, abs=0.03)


def test_singleton_cluster_has_zero_silhouette(spark, tmp_path):
    model = {
        "k": 2,
        **SCALING,
        "centres": [[0, 0, 0, 0, 1, 0, 0], [0, 0, 0, 0, 0, 0, 1]],
    }
    reports = add_row_ids(
        [make_accident(), make_accident(), make_accident(severity="Fatal")]
    )
    folder = create_data_folder(
        tmp_path, accident_reports=reports, cluster_models=[model]
    )
    assert sampled_silhouette(spark, folder).first().silhouette == pytest.approx(2 / 3)


def test_kmeans_scans_all_rows_in_every_iteration_of_every_restart(spark, monkeypatch):
    original_gather = kmeans._gather_members
    counts_by_iteration = []

    def gather_spy(row_blocks, models):
        cluster_stats = original_gather(row_blocks, models)
        counts_by_iteration.append(
            [stats.sizes.sum() for stats in cluster_stats.values()]
        )
        return cluster_stats

    monkeypatch.setattr(kmeans, "_gather_members", gather_spy)
    df = spark.range(400_000).selectExpr("id AS row_id", "id % 2 * 9 + sin(id) AS a")
    (fit,) = kmeans.fit_kmeans(df, 400_000, [FeatureSpace(("a",), Scaler({}, {}))], [2])
    assert fit.sizes.tolist() == [200_000, 200_000]
    assert {count for counts in counts_by_iteration for count in counts} == {400_000}
    assert len(counts_by_iteration[0]) == kmeans.STARTS
    assert len(counts_by_iteration) <= kmeans.MAX_ITERATIONS + 1


def test_saved_model_jobs_handle_empty_input(spark, tmp_path):
    folder = create_data_folder(tmp_path, **make_model_tables())
    assert refine_saved_clusters(spark, folder).collect() == []
    silhouettes = sorted(sampled_silhouette(spark, folder).collect())
    assert silhouettes == [(1, 0, None), (2, 0, None), (5, 0, None)]


@pytest.mark.parametrize("job", [refine_saved_clusters, sampled_silhouette])
def test_returns_empty_result_without_saved_models(spark, tmp_path, job):
    folder = create_data_folder(
        tmp_path, accident_reports=add_row_ids([make_accident()])
    )
    assert job(spark, folder).collect() == []
