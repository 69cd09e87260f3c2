"""Cached tokenization that encodes each distinct word once rather than on every occurrence.

A piece is a word with its leading whitespace. Standard pre-tokenizer patterns never merge a word with the
whitespace, comma or period that follows it, so a text's tokens are the concatenation of its pieces' tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hazeline.llm.ragged import RaggedArray

_BYTES_PER_ENTRY = 130
# In UTF-8, non-ASCII whitespace always has a lead byte of C2, E1, E2 or E3.
_IS_NON_SPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_PROBE_TEXT = (
    "It's  a Test,\n\n  of 12 345 caf\u00e9s:\tone \u00a0two.\r\n three-- 'll\nend \n"
)


def split_into_pieces(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split UTF-8 texts into pieces. Also return the index of each text's first piece, followed by the total count.

    A piece starts at whitespace after a visible ASCII character, at a space before any character whose
    lead byte rules out whitespace, and at a comma or period after a lowercase ASCII letter.
    """
    data = texts.values
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == 0x20
    is_whitespace = is_space | ((data >= 0x09) & (data <= 0x0D))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_visible[:-1] & is_whitespace[1:]
    is_start[:-2] |= is_space[:-1] & _IS_NON_SPACE_LEAD_BYTE.take(data[1:])
    # Recompute each text's last byte so that a trailing space doesn't look ahead into the next text.
    last_positions = texts.offsets[texts.offsets > 1] - 1
    is_start[last_positions] = (
        is_visible[last_positions - 1] & is_whitespace[last_positions]
    )
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(",")) | (data == ord("."))
    is_start[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_start[texts.offsets] = True
    offsets = np.flatnonzero(is_start)
    return RaggedArray(data, offsets), np.searchsorted(offsets, texts.offsets)


class CachingPieceEncoder:
    """Encodes texts piece by piece, calling ``encode`` only for cache misses.

    Pieces are cached until they occupy ``cache_bytes``; frequent pieces tend to be seen first. The cache is
    cleared once misses total many times that size, so that it adapts to vocabulary drift in the corpus.
    """

    def __init__(
        self, encode: Callable[[list[str]], RaggedArray], cache_bytes: int = 80 * 2**20
    ):
        self._encode = encode
        self._cache_bytes = cache_bytes
        self._forget()

    def ids(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text."""
        table, row_indices = self._look_up(texts)
        return table.take(row_indices.values).joined(row_indices.offsets)

    def id_lists(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text as an Arrow list array."""
        return self.ids(texts).to_lists()

    def counts(self, texts: pa.Array) -> pa.Array:
        """Return the token count for each text."""
        table, row_indices = self._look_up(texts)
        return pa.array(
            RaggedArray(table.lengths[row_indices.values], row_indices.offsets).reduce(
                np.add, np.int64(0)
            )
        )

    def _look_up(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return a lookup table of encoded pieces and each text's row indices into that table."""
        if self._missed_bytes > 16 * self._cache_bytes:
            self._forget()
        pieces, text_offsets = split_into_pieces(RaggedArray.of_bytes(texts))
        dict_array = pieces.to_binary().dictionary_encode()
        distinct_pieces = dict_array.dictionary.to_numpy(zero_copy_only=False)
        row_indices = np.fromiter(
            map(self._rows.get, distinct_pieces, repeat(-1)),
            np.int64,
            len(distinct_pieces),
        )

        cache_misses = distinct_pieces[row_indices < 0].tolist()
        encoded = self._encode([piece.decode() for piece in cache_misses])
        table = self._table.followed_by(encoded)
        row_indices[row_indices < 0] = np.arange(len(self._table), len(table))
        if self._missed_bytes < self._cache_bytes:
            self._rows.update(
                zip(cache_misses, range(len(self._table), len(table)), strict=True)
            )
            self._table = table
        self._missed_bytes += (
            _BYTES_PER_ENTRY * len(cache_misses)
            + sum(map(len, cache_misses))
            + encoded.values.nbytes
        )
        return table, RaggedArray(
            row_indices[dict_array.indices.to_numpy()], text_offsets
        )

    def _forget(self) -> None:
        self._rows: dict[bytes, int] = {}
        self._table = RaggedArray(np.zeros(0, np.int32), np.zeros(1, np.int64))
        self._missed_bytes = 0


def load_tokenizer(path: str) -> Tokenizer:
    """Load a Hugging Face ``tokenizers`` file with truncation and padding disabled.

    Raises:
        ValueError: if encoding a probe text shows that tokens cross piece boundaries.
    """
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe_text = _PROBE_TEXT + "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    pieces = (
        split_into_pieces(RaggedArray.of_bytes(pa.array([probe_text])))[0]
        .to_binary()
        .cast(pa.string())
        .to_pylist()
    )
    piecewise_encoding = tokenizer.encode(
        pieces, is_pretokenized=True, add_special_tokens=False
    )
    if (
        piecewise_encoding.ids
        != tokenizer.encode(probe_text, add_special_tokens=False).ids
    ):
        raise ValueError(f"{path} doesn't tokenize word by word")
    return tokenizer
