"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell, and cells are packed into blocks of bounded size; a large cell
spans several blocks. A query probes cells in order of distance until it reaches its candidate
budget. Queries are routed in batches to those cells' blocks, where candidates are reranked exactly.

The number of candidates a query needs depends on how clustered the data are, so the budget is
calibrated on a sample of the queries against an exhaustive search.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashsift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from crashsift.llm.multi_index import Codebooks
from crashsift.llm.tables import materialize

log = logging.getLogger(__name__)

# Use smaller batches when each query probes a large number of cells and blocks.
_PROBES_PER_BATCH = 2_000_000
_HITS_SCHEMA = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True)
class IndexSettings:
    """Index sizing options. Every row is indexed; only the two samples are collected."""

    entries_per_cell: int = 32
    max_centroids: int = 1_024
    training_vectors: int = 20_000
    calibration_queries: int = 256
    block_entries: int = 4_096
    batch_queries: int = 512


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks, the number of entries in each cell, and the entries packed into ``blocks``."""

    codebooks: Codebooks
    cell_sizes: np.ndarray
    dimensions: int
    blocks: DataFrame
    settings: IndexSettings


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find each query's ``k`` nearest ``vectors``, calibrating the search to a target ``recall``.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the double-precision inner product).
    Ties go to the smaller id, and a query with fewer than ``k`` candidates returns all of them.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors
    are zero-padded. Empty input returns no rows, and other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall a share above 0")
    index = build_index(prepare_vectors(vectors), settings)
    queries = prepare_vectors(queries)
    return search(
        index, queries, k, calibrate_search_budget(index, queries, k, recall)
    ).drop("cell")


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate by id and materialize the result to shared storage."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    valid_df = df.select(F.col("vec_id").cast("long"), vector).filter(is_valid)
    return materialize(valid_df.groupBy("vec_id").agg(F.max(vector).alias("embedding")))


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> MultiIndex:
    """Fit codebooks on a sample of the `prepare_vectors` output, then index every vector."""
    count, dimensions = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dimensions = max(dimensions or 0, 2)
    _, sample = _sample_vectors(vectors, settings.training_vectors, dimensions)
    num_centroids = min(
        math.isqrt(count // settings.entries_per_cell) + 1, settings.max_centroids
    )
    codebooks = Codebooks.fit(
        sample if count else np.zeros((1, dimensions)), num_centroids
    )

    @F.arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(_to_matrix(embeddings, dimensions)))

    assigned_df = materialize(vectors.withColumn("cell", assign_cell("embedding")))
    cell_counts = assigned_df.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.cell_count, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    @F.arrow_udf("long")
    def assign_block(cells: pa.Array, ids: pa.Array) -> pa.Array:
        """Compute each entry's block from its cell's offset plus a hashed offset in the cell."""
        cells = cells.to_numpy()
        offset_in_cell = (
            splitmix64(ids.to_numpy().view(np.uint64)).view(np.int64) % sizes[cells]
        )
        return pa.array(
            (lengths_to_offsets(sizes)[cells] + offset_in_cell)
            // settings.block_entries
        )

    def pack_block(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("cell")
        return pa.table(
            {
                "block": entries["block"][:1],
                "ids": [entries["vec_id"].to_numpy().tobytes()],
                "cells": [entries["cell"].to_numpy().tobytes()],
                "vectors": [_to_matrix(entries["embedding"], dimensions).tobytes()],
            }
        )

    grouped = assigned_df.withColumn("block", assign_block("cell", "vec_id")).groupBy(
        "block"
    )
    blocks = grouped.applyInArrow(
        pack_block, "block long, ids binary, cells binary, vectors binary"
    )
    return MultiIndex(codebooks, sizes, dimensions, materialize(blocks), settings)


def calibrate_search_budget(
    index: MultiIndex, queries: DataFrame, k: int, recall: float
) -> int:
    """Return the smallest candidate budget that achieves ``recall`` on a sample of the queries."""
    total = int(index.cell_sizes.sum())
    limit = index.settings.calibration_queries
    sample = materialize(_order_by_hash(queries).limit(limit))
    neighbour_cells = defaultdict(list)
    for query_id, cell in (
        search(index, sample, k, total).select("query_id", "cell").collect()
    ):
        neighbour_cells[query_id].append(cell)
    min_budgets, sizes = [], index.cell_sizes
    for query_id, query in zip(*_sample_vectors(sample, limit, index.dimensions)):
        distances = np.add.outer(*index.codebooks.distances(query)).ravel()
        for cell in neighbour_cells[query_id]:
            min_budgets.append(
                int(sizes[distances <= distances[cell]].sum() - sizes[cell]) + 1
            )
    if not min_budgets:
        return total
    budget = sorted(min_budgets)[math.ceil(recall * len(min_budgets)) - 1]
    achieved_recall = np.mean(np.array(min_budgets) <= budget)
    log.info(
        "visiting %d of %d entries gives a recall of %.3f",
        budget,
        total,
        achieved_recall,
    )
    return budget


def search(index: MultiIndex, queries: DataFrame, k: int, budget: int) -> DataFrame:
    """Find each query's top ``k``, probing its nearest cells to cover at least ``budget`` entries.

    Returns the columns of `find_nearest_neighbours` and each neighbour's ``cell``.
    """
    dimensions = index.dimensions

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                fields = {
                    name: batch[name][row].as_buffer() for name in batch.schema.names
                }
                yield _rerank(fields, dimensions, k)

    # Force a sort-merge join: both sides far exceed Spark's estimates and must not be broadcast.
    routed_df = _route_queries(index, queries, max(budget, k + 1)).hint("merge")
    joined_df = routed_df.join(index.blocks, "block").drop("block")
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        joined_df.mapInArrow(rerank, _HITS_SCHEMA)
        .select(
            "query_id",
            F.row_number().over(window).alias("rank"),
            "vec_id",
            "score",
            "cell",
        )
        .filter(F.col("rank") <= k)
    )


def _route_queries(index: MultiIndex, queries: DataFrame, budget: int) -> DataFrame:
    """Return one row per query batch and block, with the queries and the cells they probe."""
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    dimensions = index.dimensions
    block_entries = index.settings.block_entries
    probes_per_query = budget * (
        len(cell_sizes) / max(cell_sizes.sum(), 1) + 1 / block_entries
    )
    batch_size = min(
        index.settings.batch_queries, math.ceil(_PROBES_PER_BATCH / probes_per_query)
    )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = cell_sizes.tolist()
        cell_offsets = lengths_to_offsets(cell_sizes)
        first_block = cell_offsets[:-1] // block_entries
        block_count = (cell_offsets[1:] - 1) // block_entries - first_block + 1
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                ids, matrix = chunk["vec_id"].to_numpy(), _to_matrix(
                    chunk["embedding"], dimensions
                )
                probed_cells = [
                    _select_probe_cells(codebooks, sizes, query, budget)
                    for query in matrix
                ]
                cells = np.concatenate(probed_cells)
                query_indices = offsets_to_row_indices(
                    lengths_to_offsets(list(map(len, probed_cells)))
                )
                blocks = concat_ranges(first_block[cells], block_count[cells])
                pairs = np.repeat(
                    np.column_stack([cells, query_indices]), block_count[cells], axis=0
                )
                order = np.lexsort((pairs[:, 0], blocks))
                block_ids, starts = np.unique(blocks[order], return_index=True)
                for block, probes in zip(block_ids, np.split(pairs[order], starts[1:])):
                    unique_indices, probes[:, 1] = np.unique(
                        probes[:, 1], return_inverse=True
                    )
                    yield pa.record_batch(
                        {
                            "block": [block],
                            "query_ids": [ids[unique_indices].tobytes()],
                            "queries": [matrix[unique_indices].tobytes()],
                            "probes": [probes.astype(np.int32).tobytes()],
                        }
                    )

    # Queries are cheap to read but slow to route, so size partitions by row count.
    batched_df = queries.repartition(queries.count() // batch_size + 1, "vec_id")
    return batched_df.mapInArrow(
        route, "block long, query_ids binary, queries binary, probes binary"
    )


def _select_probe_cells(
    codebooks: Codebooks, sizes: list[int], query: np.ndarray, budget: int
) -> np.ndarray:
    cells = []
    for cell in codebooks.traverse(query):
        if sizes[cell]:
            cells.append(cell)
            budget -= sizes[cell]
            if budget <= 0:
                break
    return np.array(cells, np.int64)


def _rerank(fields: dict[str, pa.Buffer], dimensions: int, k: int) -> pa.RecordBatch:
    """Return each routed query's top ``k`` entries from its probed cells in one block."""
    ids, cells, query_ids = (
        np.frombuffer(fields[n], "i8") for n in ("ids", "cells", "query_ids")
    )
    vectors = np.frombuffer(fields["vectors"]).reshape(-1, dimensions)
    queries = np.frombuffer(fields["queries"]).reshape(-1, dimensions)
    probed_cells, query_indices = (
        np.frombuffer(fields["probes"], np.int32).reshape(-1, 2).T
    )
    scores = np.full((len(queries), len(vectors)), -np.inf)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(probed_cells)), len(probed_cells)]
    ):
        entries = slice(
            *np.searchsorted(cells, [probed_cells[start], probed_cells[start] + 1])
        )
        scores[query_indices[start:end], entries] = (
            queries[query_indices[start:end]] @ vectors[entries].T
        )
    # Matmul rounding varies by position, so rescore all entries near the cutoff consistently.
    tolerance = 4 * dimensions * np.finfo(float).eps * np.abs(vectors).max()
    top_k = min(k, len(ids))
    hit_indices = []
    hit_scores = []
    for query_id, query, row in zip(query_ids, queries, scores):
        row[ids == query_id] = -np.inf
        candidates = np.flatnonzero(
            row > np.partition(row, -top_k)[-top_k] - tolerance * abs(query).sum()
        )
        products = (vectors[candidates] * query).sum(axis=1)
        best = np.lexsort((ids[candidates], -products))[:k]
        hit_indices.append(candidates[best])
        hit_scores.append(products[best])
    selected_indices = np.concatenate(hit_indices)
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, list(map(len, hit_indices))),
            "vec_id": ids[selected_indices],
            "score": np.concatenate(hit_scores),
            "cell": cells[selected_indices],
        }
    )


def _order_by_hash(vectors: DataFrame) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id")


def _sample_vectors(
    vectors: DataFrame, size: int, dimensions: int
) -> tuple[list[int], np.ndarray]:
    rows = _order_by_hash(vectors).limit(size).toArrow()
    return rows["vec_id"].to_pylist(), _to_matrix(rows["embedding"], dimensions)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Build a zero-padded float64 matrix. Truncated components would only be multiplied by zero."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dimensions]
