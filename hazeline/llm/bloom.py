"""A Bloom filter for pre-filtering rows before a shuffle, and deduplication helpers built on it."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from hazeline.operators.ranking import first_row_per_key
from hazeline.sources.scratch import checkpointed

MAX_FILTER_BYTES = 64 * 2**20

_BYTES_PER_KEY = 2
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


class BloomFilter:
    """A split-block Bloom filter built from a single-column DataFrame of 64-bit hashes.

    Each hash sets one bit in each of the eight words of one block (Putze, Sanders and Singler, "Cache-,
    hash- and space-efficient Bloom filters", 2007). The filter is a DataFrame of blocks capped at
    ``max_bytes``, so it is safe to broadcast. The false positive rate is about 0.1% at up to one hash per
    two bytes and increases beyond that. There are no false negatives.
    """

    def __init__(self, hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES):
        hashes_df = checkpointed(hashes_df.toDF("hash"))
        self.n_blocks = max(
            1,
            min(hashes_df.count() * _BYTES_PER_KEY, max_bytes)
            // (8 * len(_WORD_COLUMNS)),
        )
        word_aggs = (
            bit_or(mask).alias(word) for word, mask in _bits(hashes_df.hash).items()
        )
        self._blocks = hashes_df.groupBy(
            self._block(hashes_df.hash).alias("block")
        ).agg(*word_aggs)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without shuffling it."""
        probe_df = df.select(struct("*").alias("row"), hash_col.alias("probe"))
        joined_df = probe_df.join(
            broadcast(self._blocks), self._block(probe_df.probe) == col("block"), "left"
        )
        bit_checks = (
            zeroifnull(word).bitwiseAND(mask) != 0
            for word, mask in _bits(probe_df.probe).items()
        )
        might_contain = reduce(operator.and_, bit_checks)
        return joined_df.where(might_contain).select("row.*"), joined_df.where(
            ~might_contain
        ).select("row.*")

    def _block(self, hash_col: Column) -> Column:
        return pmod(xxhash64(hash_col, lit(0)), lit(self.n_blocks))


def _bits(hash_col: Column) -> dict[str, Column]:
    """Return a single-bit mask for each word, with its position taken from six bits of a secondary hash."""
    bit_positions = {
        word: shiftrightunsigned(xxhash64(hash_col), 6 * i).bitwiseAND(63)
        for i, word in enumerate(_WORD_COLUMNS)
    }
    one = lit(1).cast("long")
    return {
        word: call_function("shiftleft", one, position.cast("int"))
        for word, position in bit_positions.items()
    }


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of ID and text hash, to distinguish documents with null or duplicate IDs."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def drop_duplicate_rows(
    docs_df: DataFrame, members_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Deduplicate ``docs_df``, keeping one row from each duplicate group.

    ``members_df`` has a ``(key, kept)`` row for each document in a group of two or more, keyed by
    ``row_key``. Text is shuffled only for those documents and the Bloom filter's few false positives.
    """
    members_df = checkpointed(members_df.select("key", "kept"))
    candidates_df, unique_df = BloomFilter(members_df.select(xxhash64("key.id"))).split(
        docs_df, xxhash64(id_column)
    )
    keyed_df = candidates_df.select(
        struct("*").alias("row"), row_key(id_column, text_column).alias("key")
    )
    dropped_keys_df = (
        members_df.groupBy("key").agg(bool_or("kept").alias("kept")).where("NOT kept")
    )
    deduplicated_df = first_row_per_key(keyed_df, ["key"], ["key"]).join(
        dropped_keys_df, "key", "left_anti"
    )
    return unique_df.union(deduplicated_df.select("row.*"))
