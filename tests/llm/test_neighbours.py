"""Tests for the inverted multi-index, checked against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from crashsift.llm import jobs
from crashsift.llm.multi_index import Codebooks
from crashsift.llm.neighbours import (
    IndexSettings,
    build_index,
    calibrate_search_budget,
    find_nearest_neighbours,
    search,
    prepare_vectors,
)
from crashsift.session import create_small_dataframe
from crashsift.sources.tables import read_table
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
    )


def brute_force_knn(vectors: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    expected = []
    for query_id in range(0, len(vectors), query_stride):
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return expected


def recall(actual: list, expected: list[tuple]) -> float:
    assert [row[:2] for row in sorted(actual)] == [row[:2] for row in expected]
    return len({row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}) / len(
        expected
    )


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 6)
    query = rng.normal(size=7)
    distances = -np.add.outer(codebooks.first @ query[:4], codebooks.second @ query[4:])
    assert list(codebooks.traverse(query)) == np.argsort(distances, axis=None).tolist()


def test_skewed_cell_is_split_and_full_budget_search_is_exact(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 9)).astype(np.float32)
    vectors[::3] = 3 * vectors[0]
    vectors_df = prepare_vectors(table(spark, enumerate(vectors.tolist())))
    index = build_index(vectors_df, IndexSettings(block_entries=50, batch_queries=7))
    assert index.cell_sizes.sum() == 900 and index.cell_sizes.max() >= 300
    assert max(len(block.ids) // 8 for block in index.blocks.collect()) < 90
    actual = (
        search(index, vectors_df.filter("vec_id % 20 = 0"), 20, budget=900)
        .drop("cell")
        .collect()
    )
    assert sorted(actual) == brute_force_knn(vectors, 20, 20)


def test_clustered_vectors_need_only_a_small_budget(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(60, 16))[rng.integers(60, size=8_000)]
    vectors = rng.normal(centroids, 0.2).astype(np.float32)
    vectors_df = prepare_vectors(table(spark, enumerate(vectors.tolist())))
    index = build_index(
        vectors_df, IndexSettings(8, training_vectors=2_000, calibration_queries=100)
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    budget = calibrate_search_budget(index, queries_df, 10, 0.97)
    assert budget < 0.1 * len(vectors)
    assert (
        recall(
            search(index, queries_df, 10, budget).collect(),
            brute_force_knn(vectors, 20, 10),
        )
        > 0.93
    )


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (1, [2.0]),
        (2, [0.0, 2.0, 5.0]),
        (3, [-1.0, 0.0]),
        (3, [-2.0, 9.0]),
    ]
    vectors_df = table(
        spark,
        [*rows, rows[1], (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)],
    )
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 20
    ).collect()
    assert sorted(actual) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]


@pytest.mark.parametrize(("indexed", "asking"), [(0, 0), (0, 1), (1, 1), (2, 0)])
def test_returns_no_rows_without_candidate_pairs(spark, indexed, asking):
    vectors_df, queries_df = (
        table(spark, enumerate([[1.0]] * size)) for size in (indexed, asking)
    )
    assert find_nearest_neighbours(vectors_df, queries_df, 3).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, sample_data, scale):
    rows = sorted(read_table(spark, sample_data / scale, "embeddings").collect())
    expected = brute_force_knn(np.array([row.embedding for row in rows]), 20, 20)
    assert (
        recall(
            jobs.embedding_neighbours(spark, sample_data / scale).collect(), expected
        )
        >= 0.95
    )
