"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nystrom approximation.

A word's features are all its subsequences of three symbols, including start and end markers. Each symbol
that a subsequence skips multiplies its weight by ``decay``. The kernel is the cosine similarity of two such
feature vectors, so "idxiot" stays close to "idiot" even though they share few substrings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

from hazeline.llm.ragged import RaggedArray

# Words are rows of symbols from 2 to 127. Symbols 0 and 1 are reserved for the start and end markers.
N_SYMBOLS = 128
_N_SUBSEQUENCES = N_SYMBOLS**3
_WORD_BATCH_SIZE = 512


class _SubsequenceFeatures(NamedTuple):
    """Features of equal-length words: ``subsequences[s, w]`` has weight ``weights[s] / norms[w]`` in word ``rows[w]``."""

    rows: np.ndarray
    subsequences: np.ndarray
    weights: np.ndarray
    norms: np.ndarray


@dataclass(frozen=True)
class KernelExpansion:
    """A function of the form ``bias + sum(coefficient * kernel(word, landmark))``.

    The kernel is an inner product, so the landmarks are pre-aggregated into one weight per subsequence, and
    evaluation cost is independent of the number of landmarks.
    """

    decay: float
    weights: np.ndarray
    bias: float

    def __call__(self, words: RaggedArray) -> np.ndarray:
        values = np.zeros(len(words))
        for rows, subsequences, weights, norms in _extract_subsequence_features(
            words, self.decay
        ):
            values[rows] = weights @ self.weights.take(subsequences) / norms
        return values + self.bias


class Nystrom:
    """A feature map whose inner products approximate the kernel by projecting onto the span of the landmarks."""

    def __init__(self, landmarks: RaggedArray, decay: float):
        self._decay = decay
        feature_batches = list(_extract_subsequence_features(landmarks, decay))
        self._used = np.unique(
            np.concatenate([batch.subsequences.ravel() for batch in feature_batches])
        )
        # One row per subsequence that occurs in a landmark, plus a final all-zero row for unseen subsequences.
        self._row_of = np.full(_N_SUBSEQUENCES, len(self._used), np.int32)
        self._row_of[self._used] = np.arange(len(self._used))
        self._landmarks = np.zeros((len(self._used) + 1, len(landmarks)), np.float32)
        for rows, subsequences, weights, norms in feature_batches:
            np.add.at(
                self._landmarks,
                (self._row_of[subsequences], rows),
                weights[:, None] / norms,
            )

        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(landmarks).astype(np.float64)
        )
        is_stable = eigenvalues > 1e-4
        self._whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def kernel(self, words: RaggedArray) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and the landmarks."""
        kernel = np.zeros((len(words), self._landmarks.shape[1]), np.float32)
        for rows, subsequences, weights, norms in _extract_subsequence_features(
            words, self._decay
        ):
            for row, features, norm in zip(
                rows, self._row_of[subsequences].T, norms, strict=True
            ):
                kernel[row] = weights @ self._landmarks[features] / norm
        return kernel

    def coordinates(self, words: RaggedArray) -> np.ndarray:
        """Return the Nystrom feature matrix, with one row per word."""
        return self.kernel(words) @ self._whitening

    def expansion(self, coefficients: np.ndarray, bias: float) -> KernelExpansion:
        """Return the kernel expansion that computes ``coordinates(word) @ coefficients + bias``."""
        weights = np.zeros(_N_SUBSEQUENCES, np.float32)
        weights[self._used] = self._landmarks[:-1] @ (
            self._whitening @ coefficients
        ).astype(np.float32)
        return KernelExpansion(self._decay, weights, float(bias))


def constant_expansion(value: float) -> KernelExpansion:
    """Return an expansion with no landmarks, which evaluates to ``value`` for every word."""
    return KernelExpansion(1.0, np.zeros(_N_SUBSEQUENCES, np.float32), value)


def _extract_subsequence_features(
    words: RaggedArray, decay: float
) -> Iterator[_SubsequenceFeatures]:
    lengths = words.lengths
    for length in np.unique(lengths).tolist():
        (first, second, third), weights, gap_weights = _subsequence_positions(
            length + 2, decay
        )
        word_indices = np.flatnonzero(lengths == length)
        for start in range(0, len(word_indices), _WORD_BATCH_SIZE):
            rows = word_indices[start : start + _WORD_BATCH_SIZE]
            symbols = np.zeros((length + 2, len(rows)), np.int32)
            symbols[1:-1], symbols[-1] = (
                words.values[words.offsets[rows] + np.arange(length)[:, None]],
                1,
            )
            subsequences = (
                (symbols * N_SYMBOLS**2)[first]
                + (symbols * N_SYMBOLS)[second]
                + symbols[third]
            )
            yield _SubsequenceFeatures(
                rows, subsequences, weights, _kernel_norms(symbols, gap_weights)
            )


def _kernel_norms(symbols: np.ndarray, gap_weights: np.ndarray) -> np.ndarray:
    """Compute the square root of each word's unnormalized kernel with itself.

    For each pair of matching middle symbols, the weighted matches before it are multiplied by those after it,
    and the products are summed.
    """
    matches = (symbols[:, None] == symbols).astype(np.float32)
    before, after = (
        weights @ np.tensordot(weights, matches, 1)
        for weights in (gap_weights, gap_weights.T)
    )
    return np.sqrt(np.einsum("ijw,ijw,ijw->w", before, matches, after))


@cache
def _subsequence_positions(
    length: int, decay: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all ascending position triples, their weights, and the gap weight matrix indexed as ``[to, from]``."""
    triples = np.array(list(combinations(range(length), 3)), np.intp).reshape(-1, 3).T
    gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    gap_weights = np.where(gaps >= 0, decay ** np.abs(gaps), 0).astype(np.float32)
    return (
        triples,
        gap_weights[triples[1], triples[0]] * gap_weights[triples[2], triples[1]],
        gap_weights,
    )
