"""Connected components of an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.llm.skew import join_salted
from crashsift.llm.tables import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, folder: str | None = None, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its component's root (the smallest node), as ``parent``.

    In each iteration, tasks contract their local edges, about ``edges_per_task`` at a time. Every
    node is then hooked to its smallest neighbour and paths are halved (Liu and Tarjan, 2019). The
    edge count never grows, and each iteration is written to ``folder``.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.column_stack([column.to_numpy() for column in batch.columns])
            )
            if sum(map(len, buffer)) >= edges_per_task:
                yield _contract_to_stars(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.concatenate(buffer))

    while True:
        edges = materialize(edges.select("node", "parent").hint("rebalance"), folder)
        num_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        edges = materialize(
            edges.coalesce(num_tasks).mapInArrow(contract_partition, EDGE_SCHEMA),
            folder,
        )
        if _is_star_forest(edges):
            return edges
        edges = _hook_and_shortcut(edges)


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Replace the edges with one from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_child = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots][is_child]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).count() == 0


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("hook"))
    joined = join_salted(edges, min_parents, ["node"], by="parent")
    joined = join_salted(
        joined,
        min_parents.toDF("parent", "parent_hook"),
        ["parent"],
        by="node",
        how="left",
    )
    # Shortcut the edge to a node's smallest parent so it points to the grandparent. Rewire any
    # other edge to the smallest parents of its endpoints.
    src = F.when(F.col("parent") == F.col("hook"), F.col("node")).otherwise(
        F.col("hook")
    )
    dst = F.coalesce("parent_hook", "parent")
    rewired = joined.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return rewired.filter(F.col("node") != F.col("parent")).distinct()
