"""Distributed connected components using iterative graph contraction."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, when

from stationcast.llm.storage import store
from stationcast.llm.vectors import GOLDEN_GAMMA, Batches, mix64

MAX_TASK_EDGES = 1_000_000


def _chunk_batches(batches: Batches, max_rows: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= max_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_edges(batches: Batches, level: int, max_edges: int) -> Batches:
    """Run union-find on each chunk of edges, yielding every `node` with its chunk-local `root`.

    Roots are chosen by hash: using the minimum id would shorten a chain of ascending ids by only
    one node.
    """
    for edges in _chunk_batches(batches, max_edges):
        endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
        hashes = mix64(endpoints.view(np.uint64) * GOLDEN_GAMMA + np.uint64(level))
        _, first_idx, ranks = np.unique(hashes, return_index=True, return_inverse=True)
        nodes = endpoints[first_idx]
        parent = np.arange(len(first_idx))
        active_edges = ranks.reshape(2, -1)
        while (
            active_edges := active_edges[:, active_edges[0] != active_edges[1]]
        ).size:
            np.minimum.at(parent, active_edges.max(axis=0), active_edges.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            active_edges = parent[active_edges]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})


def _partition_edges_by_node(edges_df: DataFrame) -> DataFrame:
    """Emit each edge in both directions and partition by node. Spark splits skewed partitions."""
    bidirectional = expr(
        "array(struct(node, other), struct(other AS node, node AS other))"
    )
    return (
        edges_df.toDF("node", "other")
        .select(inline(bidirectional))
        .hint("rebalance", "node")
    )


def connected_components(
    edges_df: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each `node` in `edges_df` (two long columns) with its `component`, a member node's id.

    Each task contracts the edges incident to its nodes in chunks of `max_task_edges`. Conflicting
    roots for the same node form the next level's graph, which is smaller by a constant factor on
    average. Each level is materialized. Iteration stops once any conflicts fit in a single chunk.
    """
    levels: list[DataFrame] = []

    def compute_local_roots(partitioned_df: DataFrame) -> DataFrame:
        contract = partial(_contract_edges, level=len(levels), max_edges=max_task_edges)
        return store(
            partitioned_df.mapInArrow(contract, "node long, root long"), "roots"
        )

    while True:
        roots_df = compute_local_roots(_partition_edges_by_node(edges_df))
        by_node_df = roots_df.groupBy("node").agg(
            F.min("root").alias("component"),
            when(F.min("root") < F.max("root"), count("*")).alias("n_claims"),
        )
        labels_df = store(by_node_df, "labels")
        levels.append(labels_df.drop("n_claims"))
        if not (n_conflicts := labels_df.agg(F.sum("n_claims")).first()[0]):
            break
        conflicts_df = roots_df.join(labels_df.dropna(), "node").select(
            "root", "component"
        )
        edges_df = conflicts_df.where(col("root") != col("component"))
        if n_conflicts <= max_task_edges:
            levels.append(compute_local_roots(edges_df.repartition(1)))
            break
        edges_df = edges_df.distinct()

    labels_df = levels.pop()
    for level_df in reversed(levels):
        joined_df = level_df.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        final_component = coalesce("final", "component").alias("component")
        labels_df = store(joined_df.select("node", final_component), "labels")
    return labels_df
