"""Connected components for graphs of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020), in which every node is merged into its minimum-hash neighbour and the graph shrinks by a constant
fraction per iteration. This version also contracts any path whose edges are in the same task, so far fewer
iterations are needed. No task has to hold a whole component, or all edges of a high-degree node, in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from hazeline.sources.scratch import ScratchFolder, checkpointed

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges_df: DataFrame, edges_at_once: int = 2_000_000
) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by the undirected edges ``(a, b)``.

    Nodes are 64-bit integers, and each component is identified by one of its nodes. ``edges_at_once``
    bounds the number of edges a task holds in memory.
    """
    # Truncate lineage by writing tables: a checkpoint would retain size estimates that compound per iteration.
    with ScratchFolder(edges_df.sparkSession) as scratch:
        edges_df = scratch.keep(edges_df.select("a", "b").where("a != b"))
        root_mappings = []
        while not edges_df.isEmpty():
            roots_df = scratch.keep(
                _find_roots(edges_df, len(root_mappings), edges_at_once)
            )
            root_mappings.append(roots_df)
            edges_df = scratch.keep(_contract_edges(edges_df, roots_df))

        labels_df = root_mappings.pop() if root_mappings else edges_df
        for roots_df in reversed(root_mappings):
            joined_df = roots_df.join(labels_df.toDF("root", "final"), "root", "left")
            labels_df = joined_df.select("node", coalesce("final", "root"))
        return checkpointed(labels_df.toDF("node", "component"))


def _find_roots(edges_df: DataFrame, seed: int, edges_at_once: int) -> DataFrame:
    """Return ``(node, root)``, mapping each node to the minimum-hash node reachable from it within any one task."""
    bidirectional_df = edges_df.union(edges_df.select("b", "a")).hint("rebalance", "a")
    hashed_df = bidirectional_df.select(
        "a", "b", xxhash64("a", lit(seed)), xxhash64("b", lit(seed))
    )
    local_roots_df = hashed_df.mapInArrow(
        _make_local_roots_fn(edges_at_once), "node long, root long"
    )
    return local_roots_df.groupBy("node").agg(
        min_by("root", xxhash64("root", lit(seed))).alias("root")
    )


def _contract_edges(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    mapped_df = (
        edges_df.join(roots_df.toDF("a", "root_a"), "a")
        .join(roots_df.toDF("b", "root_b"), "b")
        .where("root_a != root_b")
    )
    return mapped_df.select(
        least("root_a", "root_b").alias("a"), greatest("root_a", "root_b").alias("b")
    ).distinct()


def _make_local_roots_fn(edges_at_once: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function as a closure, so executors don't need this package installed."""

    def find_local_roots(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.concatenate([hash_a, hash_b])[first_indices])
        nodes = nodes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        return pa.record_batch({"node": nodes, "root": nodes[parent]})

    def process_in_chunks(batches: Batches) -> Batches:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += batch.num_rows
            if n_edges >= edges_at_once:
                yield find_local_roots(chunk)
                chunk, n_edges = [], 0
        if n_edges:
            yield find_local_roots(chunk)

    return process_in_chunks
