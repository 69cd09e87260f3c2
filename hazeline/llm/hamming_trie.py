"""Hamming-distance self-join of 64-bit fingerprints, using binary tries.

Nodes are traversed in pairs. The bits on which every fingerprint under one node differs from every fingerprint
under the other give a lower bound on the distance, and the pair is pruned once that exceeds ``max_distance``.

Spark partitions the top levels of the tries. If the bits are split into ``max_distance + 1`` blocks, a matching
pair must agree on at least one whole block. There is therefore one trie per block, with that block as the prefix,
and only pairs within the same subtrie are compared. A subtrie too large for one task is split recursively.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from hazeline.llm.tasks import Batches, configure_executors
from hazeline.operators.frames import skew_join, union_by_name
from hazeline.sources.scratch import checkpointed

SUBTRIE_LEAVES = 500_000

_SUBTRIE_KEY = ["mask", "prefix"]
_PAIR_BATCH_SIZE = 2**16
_LEAF_BATCH_SIZE = 2**17


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_subtrie_leaves: int = SUBTRIE_LEAVES
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within ``max_distance``.

    ``fingerprints`` must have a single ``fingerprint`` column with no duplicates. Each task reduces its matches
    to a spanning forest, so the number of edges for a dense cluster is linear in its size rather than quadratic.
    """
    if not 0 <= max_distance < 16 or max_subtrie_leaves < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 15, and subtrie_leaves at least 2 to that power"
        )
    configure_executors(fingerprints.sparkSession)
    leaves_df = fingerprints.withColumn("mask", lit(0).cast("long"))
    masks = {0}
    ready_dfs = []
    while masks:
        leaves_df = _split_subtries(leaves_df, masks, max_distance + 1)
        oversized_df = checkpointed(
            leaves_df.groupBy(_SUBTRIE_KEY)
            .count()
            .where(col("count") > max_subtrie_leaves)
        )
        # Few masks are collected: they don't depend on the data, and a subtrie with few free bits can't be oversized.
        masks = {row.mask for row in oversized_df.select("mask").distinct().collect()}
        if masks:
            flagged_df = checkpointed(
                skew_join(leaves_df, oversized_df, _SUBTRIE_KEY, "left")
            )
            ready_dfs.append(flagged_df.where("count IS NULL").drop("count"))
            leaves_df = flagged_df.where("count IS NOT NULL").drop("count")
    sorted_df = (
        union_by_name([*ready_dfs, leaves_df])
        .repartition(*_SUBTRIE_KEY)
        .sortWithinPartitions(*_SUBTRIE_KEY, "fingerprint")
    )
    return sorted_df.mapInArrow(
        partial(_self_join_subtries, budget=max_distance), "a long, b long"
    )


def _split_subtries(leaves_df: DataFrame, masks: set[int], n_blocks: int) -> DataFrame:
    """Explode each leaf into one row per block of its unmasked bits, adding that block to the mask."""
    child_masks = lit(None)
    for mask in masks:
        free_bits = [
            -(2**63) if bit == 63 else 2**bit
            for bit in range(64)
            if not mask >> bit & 1
        ]
        block_masks = (
            lit(mask + sum(free_bits[block::n_blocks])).cast("long")
            for block in range(n_blocks)
        )
        child_masks = when(col("mask") == mask, array(*block_masks)).otherwise(
            child_masks
        )
    exploded_df = leaves_df.select("fingerprint", explode(child_masks).alias("mask"))
    return exploded_df.select(
        "mask",
        exploded_df.fingerprint.bitwiseAND(exploded_df["mask"]).alias("prefix"),
        "fingerprint",
    )


def _self_join_subtries(batches: Batches, budget: int) -> Batches:
    for fingerprints, same_subtrie in _iter_subtrie_chunks(batches):
        roots = np.arange(len(fingerprints))
        for edges in _TrieForest(fingerprints.view(np.uint64), same_subtrie).links(
            budget
        ):
            roots = _union_components(roots, edges)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )


def _iter_subtrie_chunks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted fingerprints in chunks of whole subtries, with flags for those sharing a subtrie with the next."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        same_subtrie = (buffer[:2, 1:] == buffer[:2, :-1]).all(axis=0)
        if buffer.shape[1] >= _LEAF_BATCH_SIZE and not same_subtrie.all():
            last_boundary = np.flatnonzero(~same_subtrie)[-1]
            yield buffer[2, : last_boundary + 1], same_subtrie[:last_boundary]
            buffer = buffer[:, last_boundary + 1 :]
            same_subtrie = same_subtrie[last_boundary + 1 :]
    if buffer.size:
        yield buffer[2], same_subtrie


class _TrieForest:
    """Path-compressed binary tries over runs of sorted fingerprints.

    Nodes ``0`` to ``n - 1`` are the leaves, and node ``n + i`` is the lowest common ancestor of leaves ``i`` and
    ``i + 1``. ``sample`` holds an arbitrary fingerprint under each node, and ``open_bits`` masks the bits that
    vary among the fingerprints under it.
    """

    def __init__(self, fingerprints: np.ndarray, same_subtrie: np.ndarray):
        n = len(fingerprints)
        self.sample = np.tile(fingerprints, 2)
        self.open_bits = np.zeros(2 * n, np.uint64)
        self.children = np.zeros((2, 2 * n), np.int32)
        first_leaf, last_leaf = np.tile(np.arange(n), (2, 2))
        node_by_start, node_by_end = np.tile(np.arange(n), (2, 1))

        splits = np.flatnonzero(same_subtrie)
        self.forks = n + splits
        adjacent_xor = fingerprints[splits] ^ fingerprints[splits + 1]
        for bit in range(64):
            level_splits = splits[adjacent_xor >> bit == 1]
            node = n + level_splits
            left = node_by_end[level_splits]
            right = node_by_start[level_splits + 1]
            self.children[:, node] = left, right
            differing_bits = self.sample[left] ^ self.sample[right]
            self.open_bits[node] = (
                self.open_bits[left] | self.open_bits[right] | differing_bits
            )
            first_leaf[node], last_leaf[node] = first_leaf[left], last_leaf[right]
            node_by_start[first_leaf[node]] = node_by_end[last_leaf[node]] = node

    def links(self, budget: int) -> Iterator[np.ndarray]:
        """Yield all pairs of leaves in the same trie within Hamming distance ``budget``, as ``(2, k)`` arrays.

        Pairing a node with itself only leads to the pair of its children, so traversal starts from sibling pairs.
        It is depth-first to bound the number of pending pairs.
        """
        stack = [self.children[:, self.forks]]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIR_BATCH_SIZE:
                stack += np.array_split(pairs, 2, axis=1)
                continue
            a, b = pairs
            open_a = self.open_bits[a]
            open_b = self.open_bits[b]
            open_bits = open_a | open_b
            within_budget = (
                np.bitwise_count((self.sample[a] ^ self.sample[b]) & ~open_bits)
                <= budget
            )
            if (is_match := within_budget & (open_bits == 0)).any():
                yield pairs[:, is_match]
            if (should_expand := within_budget & ~is_match).any():
                higher, lower = np.where(
                    (open_a > open_b)[should_expand],
                    pairs[:, should_expand],
                    pairs[::-1, should_expand],
                )
                stack.append(
                    np.stack([self.children[:, higher].ravel(), np.tile(lower, 2)])
                )


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components connected by ``edges`` using union-find, and return each leaf's root."""
    endpoint_roots = roots[edges]
    while (endpoint_roots[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoint_roots = roots[endpoint_roots]
    return roots
