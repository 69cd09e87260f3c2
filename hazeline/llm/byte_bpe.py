"""Byte-level BPE encoding and decoding, both implemented as tree reductions.

Encodings form a monoid: the encoding of two concatenated byte strings can be derived from their individual
encodings. Each match of the split pattern is therefore split into small leaves, the leaves are encoded, and
sibling nodes are joined level by level. A long match costs little more per byte than a short one.

The join relies on this property: a token sequence is the encoding of its bytes if and only if every adjacent
pair is the encoding of its own bytes (see Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
The tokens in a window around the boundary are re-encoded. If the window's outermost tokens are unchanged, every
pair outside it comes from an existing encoding, so the join is complete. Otherwise the window size doubles.

Decoding uses the same tree reduction, with plain concatenation as the join.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Callable
from functools import partial
from itertools import chain, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from hazeline.llm.merging import MergeRules
from hazeline.llm.pieces import CachingPieceEncoder
from hazeline.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from hazeline.llm.tasks import make_arrow_udf, sanitize_text

# Pre-tokenization pattern of GPT-2 and its successors: contractions, letters, digits, other symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. The regex module recognizes them, but tiktoken treats them as symbols.
_NEWER_UNICODE_CHARS = (
    r"[՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝꟢꟱"
    r"꭬-꭭\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    r"\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    r"\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    r"\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f]"
)
_SPLIT_REGEX = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{{L}}--{_NEWER_UNICODE_CHARS}]+| ?[\p{{N}}--{_NEWER_UNICODE_CHARS}]+| ?[[^\s\p{{L}}\p{{N}}]{_NEWER_UNICODE_CHARS}]+"
    r"|\s+(?!\S)|\s+",
    regex.VERSION1,
)

_LEAF_BYTES = 8
_LEAF_TOKENS = 16


def encode_texts(
    docs: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, matching tiktoken's output without special tokens.

    ``ranks_path`` is a ``.tiktoken`` file on the driver. Null and empty texts produce an empty array, and long
    texts are not truncated. Rows are encoded independently, without a shuffle, so duplicate rows are preserved
    and empty input gives empty output. An existing ``ids`` column is replaced; other columns are unchanged.
    """
    encoder = CachingPieceEncoder(_TreeEncoder(read_ranks(ranks_path)).encode)
    # Catalyst would inline a deterministic UDF into every downstream use of the ids, encoding each text repeatedly.
    encode_udf = make_arrow_udf(
        docs.sparkSession, encoder.id_lists, "array<int>"
    ).asNondeterministic()
    return docs.withColumn("ids", encode_udf(sanitize_text(text_column)))


def decode_ids(df: DataFrame, ranks_path: str, ids_column: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the bytes that each array of token ids represents.

    The output is binary because a slice of ids may end mid-character. Null and empty arrays decode to empty
    bytes, and a null or out-of-vocabulary id fails the job. An existing ``decoded`` column is replaced.
    """
    decode_batch = partial(
        _decode, vocabulary=_build_vocabulary(read_ranks(ranks_path))
    )
    return df.withColumn(
        "decoded", make_arrow_udf(df.sparkSession, decode_batch, "binary")(ids_column)
    )


def encode_and_decode(
    docs: DataFrame, ranks_path: str, packed: bool = False, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode_texts`` followed by ``decode_ids``, using one Python worker per task instead of two.

    If ``packed`` is set, ``ids`` is a binary column of little-endian unsigned 32-bit integers instead of an array.
    """
    ranks = read_ranks(ranks_path)
    encoder = CachingPieceEncoder(_TreeEncoder(ranks).encode)
    round_trip = partial(
        _round_trip_batch,
        encoder=encoder,
        vocabulary=_build_vocabulary(ranks),
        packed=packed,
    )
    result_type = (
        f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
    )
    result = make_arrow_udf(docs.sparkSession, round_trip, result_type)(
        sanitize_text(text_column)
    )
    return docs.withColumns({"ids": result.ids, "decoded": result.decoded})


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a mapping from token to rank. The rank is also the token id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


def _tree_reduce(
    rows: RaggedArray,
    leaf_size: int,
    map_leaves: Callable[[RaggedArray], RaggedArray],
    join: Callable[[RaggedArray, np.ndarray], RaggedArray],
) -> RaggedArray:
    """Split each row into leaves, map them, and join siblings until one node remains per row.

    ``join`` receives all nodes of a level and the indices of the right siblings to join to their predecessors.
    """
    n_nodes = np.maximum(1, -(-rows.lengths // leaf_size))
    starts = np.repeat(rows.offsets[:-1], n_nodes) + leaf_size * concat_ranges(
        0, n_nodes
    )
    nodes = map_leaves(RaggedArray(rows.values, np.append(starts, rows.offsets[-1])))
    while len(nodes) > len(rows):
        nodes = join(nodes, np.flatnonzero(concat_ranges(0, n_nodes) & 1))
        n_nodes = (n_nodes + 1) // 2
    return nodes


def _concatenate_siblings(nodes: RaggedArray, rights: np.ndarray) -> RaggedArray:
    return RaggedArray(nodes.values, np.delete(nodes.offsets, rights))


def _build_vocabulary(ranks: dict[bytes, int]) -> RaggedArray:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    return RaggedArray.of_bytes(
        pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]
        )
    )


def _ids_to_bytes(ids: RaggedArray, vocabulary: RaggedArray) -> RaggedArray:
    return vocabulary.take(ids.values).joined(ids.offsets)


def _decode(id_lists: pa.Array, vocabulary: RaggedArray) -> pa.Array:
    ids = RaggedArray.of_lists(id_lists)
    if (
        (ids.values < 0) | (ids.values >= len(vocabulary))
    ).any() or not vocabulary.lengths[ids.values].all():
        raise ValueError("an id isn't in the vocabulary")
    return _tree_reduce(
        ids,
        _LEAF_TOKENS,
        partial(_ids_to_bytes, vocabulary=vocabulary),
        _concatenate_siblings,
    ).to_binary()


def _round_trip_batch(
    texts: pa.Array, encoder: CachingPieceEncoder, vocabulary: RaggedArray, packed: bool
) -> pa.Array:
    ids = encoder.ids(texts)
    columns = [
        ids.to_binary("<u4") if packed else ids.to_lists(),
        _decode(ids.to_lists(), vocabulary),
    ]
    return pa.StructArray.from_arrays(columns, ["ids", "decoded"])


class _TreeEncoder:
    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._vocabulary = _build_vocabulary(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = (
            (_find_last_merge(token, ranks), token)
            for token in sorted(ranks, key=ranks.get)
        )
        self._rules = MergeRules(
            [
                (ranks[pair[0]], ranks[pair[1]], ranks[token])
                for pair, token in merges
                if pair
            ]
        )

    def encode(self, pieces: list[str]) -> RaggedArray:
        """Return the token ids of each piece."""
        piece_matches = list(map(_SPLIT_REGEX.findall, pieces))
        matches = list(map(str.encode, chain.from_iterable(piece_matches)))
        data = RaggedArray.of_bytes(pa.array(matches, pa.binary()))
        ids = _tree_reduce(data, _LEAF_BYTES, self._merge_bytes, self._join)

        # A match that is in the vocabulary encodes to that single token, even if no merge sequence produces it.
        match_ids = np.fromiter(
            map(self._ranks.get, matches, repeat(-1)), np.int32, len(matches)
        )
        unmerged = np.flatnonzero((match_ids >= 0) & (ids.lengths > 1))
        ids = _replace_spans(
            ids,
            ids.offsets[unmerged],
            ids.offsets[unmerged + 1],
            RaggedArray(match_ids[unmerged], np.arange(len(unmerged) + 1)),
        )
        return ids.joined(
            lengths_to_offsets(
                np.fromiter(map(len, piece_matches), np.int64, len(piece_matches))
            )
        )

    def _merge_bytes(self, data: RaggedArray) -> RaggedArray:
        return self._rules.merge(RaggedArray(self._byte_ids[data.values], data.offsets))

    def _join(self, nodes: RaggedArray, rights: np.ndarray) -> RaggedArray:
        start, boundary, end = nodes.offsets[[rights - 1, rights, rights + 1]]
        low, high, window_indices = np.zeros((3, len(rights)), np.int64)
        windows = nodes.take(rights[:0])
        pending = np.arange(len(rights))
        radius = 1
        while len(pending):
            low[pending] = np.maximum(boundary - radius, start)[pending]
            high[pending] = np.minimum(boundary + radius, end)[pending]
            old_ids = nodes.spans(low[pending], high[pending])
            new_ids = self._merge_bytes(_ids_to_bytes(old_ids, self._vocabulary))
            window_indices[pending] = len(windows) + np.arange(len(new_ids))
            windows = windows.followed_by(new_ids)

            same_start = (
                new_ids.values[new_ids.offsets[:-1]]
                == old_ids.values[old_ids.offsets[:-1]]
            )
            same_end = (
                new_ids.values[new_ids.offsets[1:] - 1]
                == old_ids.values[old_ids.offsets[1:] - 1]
            )
            is_stable = (same_start | (low == start)[pending]) & (
                same_end | (high == end)[pending]
            )
            pending, radius = pending[~is_stable], 2 * radius
        return _replace_spans(
            _concatenate_siblings(nodes, rights),
            low,
            high,
            windows.take(window_indices),
        )


def _replace_spans(
    rows: RaggedArray, low: np.ndarray, high: np.ndarray, replacements: RaggedArray
) -> RaggedArray:
    """Replace each ``low:high`` span of values in ``rows``. Spans must be sorted and must not cross row boundaries."""
    shifts = lengths_to_offsets(replacements.lengths - (high - low))
    unchanged = np.delete(rows.values, concat_ranges(low, high - low))
    values = np.empty(len(unchanged) + len(replacements.values), unchanged.dtype)
    is_replaced = np.zeros(len(values), bool)
    is_replaced[concat_ranges(low + shifts[:-1], replacements.lengths)] = True
    values[is_replaced], values[~is_replaced] = replacements.values, unchanged
    return RaggedArray(
        values, rows.offsets + shifts[np.searchsorted(low, rows.offsets)]
    )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes] | None:
    """Return the pair whose merge produces ``token``, or None. The pair is the same in every context."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not pairs:
            return None
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts if len(parts) == 2 else None
