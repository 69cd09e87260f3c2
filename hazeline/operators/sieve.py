"""Pre-filter a large table, without shuffling it, by a key set that is too large to broadcast.

The keys are hashed into a Bloom filter of about one byte per key, stored as rows so that an ordinary
broadcast join can apply it. The filter allows false positives, so an exact join must follow.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 64
# Caps the broadcast at about 64 MB. Beyond 33 million keys false positives increase, but no match is lost.
_MAX_BLOCKS = 2**19


class BloomKeyFilter:
    """Bloom filter over ``keys``, sized for about ``n_keys`` rows.

    Filtered DataFrames must have the same key columns, with the same types.

    Args:
        pruning_predicate: A condition that all matching rows are known to satisfy, so a scan can skip the rest.
        materialize: Persists the filter, for reuse across several actions.
    """

    def __init__(
        self,
        keys: DataFrame,
        n_keys: int,
        pruning_predicate: Column | bool = True,
        materialize: Callable[[DataFrame], DataFrame] | None = None,
    ):
        key_hash = xxhash64(*keys.columns)
        n_blocks = min(n_keys // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)

        def hash_bucket(shift: int, n_buckets: int) -> Column:
            return shiftrightunsigned(key_hash, shift) % n_buckets

        bits = (
            call_function(
                "shiftleft", lit(1).cast("long"), hash_bucket(offset, 64).cast("int")
            )
            for offset in (0, 6, 12)
        )
        self._bits = reduce(lambda a, b: a.bitwiseOR(b), bits)
        self._word = hash_bucket(18, _WORDS_PER_BLOCK).cast("int")
        self._block = hash_bucket(24, n_blocks)
        key_bits = keys.select(
            self._block.alias("_block"),
            self._word.alias("word"),
            self._bits.alias("bits"),
        )
        words = (
            bit_or(when(key_bits.word == word, key_bits.bits).otherwise(0))
            for word in range(_WORDS_PER_BLOCK)
        )
        blocks = key_bits.groupBy("_block").agg(array(*words).alias("_words"))
        self._blocks = broadcast(materialize(blocks) if materialize else blocks)
        self._within = pruning_predicate

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus a few percent of the rest as false positives."""
        return df.join(self._blocks, self._passes(), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``candidates`` excludes."""
        return df.join(self._blocks, self._passes(), "left_anti")

    def _passes(self) -> Column:
        all_bits_set = get("_words", self._word).bitwiseAND(self._bits) == self._bits
        return (self._block == col("_block")) & all_bits_set & self._within


class BroadcastKeyFilter:
    """Exact alternative to ``BloomKeyFilter``, for when ``keys`` is small enough to broadcast."""

    def __init__(self, keys: DataFrame, pruning_predicate: Column | bool = True):
        self._keys = broadcast(keys.toDF(*(f"_listed_{name}" for name in keys.columns)))
        self._is_listed = [
            col(name).eqNullSafe(col(f"_listed_{name}")) for name in keys.columns
        ]
        self._within = lit(pruning_predicate)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key, using null-safe equality."""
        return df.where(self._within).join(self._keys, self._is_listed, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``candidates`` excludes."""
        return df.join(self._keys, self._is_listed, "left_anti")
