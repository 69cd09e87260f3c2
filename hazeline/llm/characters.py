"""Text normalization to arrays of lowercase code points, for character-level models."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa

from hazeline.llm.ragged import RaggedArray

SPACE, OTHER = 0, 1


def normalize_characters(texts: pa.Array) -> RaggedArray:
    """Map letters to their lowercase code points, whitespace to ``SPACE`` and all other characters to ``OTHER``."""
    characters = RaggedArray.of_code_points(texts)
    return RaggedArray(
        _case_folding_table().take(characters.values), characters.offsets
    )


@cache
def _case_folding_table() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    table = np.where(np.strings.isspace(characters), SPACE, OTHER).astype(np.uint32)
    letters = np.flatnonzero(np.strings.isalpha(characters))
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
