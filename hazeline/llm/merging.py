"""Vectorized byte-pair encoding (BPE) merges over a batch of sequences.

Each iteration finds the lowest-ranked pair in every sequence and merges all of its occurrences. The whole
batch is processed in a few array operations, and sequences with no mergeable pairs leave the active set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from hazeline.llm.ragged import RaggedArray, lengths_to_offsets

_NO_RULE = np.iinfo(np.uint32).max


class MergeRules:
    """BPE merge rules ``(left id, right id, merged id)``, ordered by rank.

    Raises:
        ValueError: if a rule uses a token produced by a later rule. Training never generates such rules, and
            they would make merging all occurrences of a pair at once differ from merging them sequentially.
    """

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, self._merged = rule_table = (
            np.array(rules, np.int32).reshape(-1, 3).T
        )
        producer_ranks = np.full(rule_table.max(initial=0) + 1, -1)
        np.maximum.at(producer_ranks, self._merged, np.arange(len(rules)))
        if (
            np.maximum(producer_ranks[left], producer_ranks[right])
            >= np.arange(len(rules))
        ).any():
            raise ValueError(
                "the merges aren't in the order in which they were learned"
            )
        self._pairs = pd.Index(_encode_pairs(left, right))

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Apply all merge rules and return the resulting symbols for each sequence."""
        symbols = sequences.values.astype(np.int32)
        keep_mask = np.ones(len(sequences.values), bool)
        # Track the active sequences: their lengths, their symbol positions, and the rank of each adjacent pair.
        lengths = sequences.lengths[sequences.lengths > 0]
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_RULE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_RULE
            matches = _drop_overlapping_matches(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )

            merge_positions = positions[matches]
            symbols[merge_positions] = self._merged[ranks[matches]]
            keep_mask[positions[matches + 1]] = is_active[matches + 1] = False
            lengths = np.add.reduceat(is_active, offsets[:-1], dtype=np.int64)[
                min_ranks != _NO_RULE
            ]
            is_match = np.zeros(len(positions), bool)
            is_match[matches] = True
            positions = positions[is_active]
            ranks = ranks[is_active]
            is_match = is_match[is_active]

            changed = np.flatnonzero(is_match[:-1] | is_match[1:])
            ranks[changed] = self._ranks(
                symbols[positions[changed]], symbols[positions[changed + 1]]
            )
        return RaggedArray(symbols, sequences.offsets).where(keep_mask)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair. Missing pairs get -1, which becomes ``_NO_RULE`` when cast to unsigned."""
        return self._pairs.get_indexer(_encode_pairs(left, right)).astype(np.uint32)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair as a unique integer. The multiplier exceeds every id and spreads keys across hash buckets."""
    return left.astype(np.int64) * 2_654_435_761 + right


def _drop_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Keep every other match in a consecutive run, so that in ``a a a`` only the first two symbols merge."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(matches, prepend=-2) > 1, matches, 0)
    )
    return matches[(matches - run_starts) & 1 == 0]
