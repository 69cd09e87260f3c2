"""Row-level logic for a keyed merge (upsert), in two steps: detect a batch's changes, then apply them.

Both steps use inner and left joins, never a full outer join, so Spark can broadcast a small batch
and split skewed keys in the target. A large batch is shuffled, but the target rows are first
pruned with a Bloom filter on the batch's keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, lit, struct, when

from hazeline.operators.sieve import BloomKeyFilter

CHANGE_TYPE_COLUMN = "_change"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class KeyedMerge:
    """An upsert on ``key``. Keys must be unique within each batch.

    Attributes:
        null_keys_match: Whether to compare keys with null-safe equality. Otherwise null keys never match.
        broadcast_batch: Broadcast the batch to avoid shuffling the target. Use only after checking the batch's size.
    """

    key: Sequence[str]
    null_keys_match: bool = False
    broadcast_batch: bool = False

    def find_changes(self, target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Add ``CHANGE_TYPE_COLUMN`` to the batch: inserted, updated, or unchanged if all matching target rows equal it."""
        old_row, new_row = (
            struct(*(f"{side}.{name}" for name in batch_df.columns))
            for side in ("old", "new")
        )
        target_df = (
            target_df
            if self.broadcast_batch
            else self._sieve(target_df, batch_df).candidates(target_df)
        )
        matched_df = (
            self._beside_stored(target_df, batch_df, "inner")
            # Grouping by the raw key columns would reuse the join's partitioning and prevent skew splitting.
            .groupBy(struct(*(f"new.{name}" for name in self.key)).alias("_key"))
            .agg(bool_or(~old_row.eqNullSafe(new_row)).alias("_differs"))
            .select("_key.*", "_differs")
        )
        change_type = (
            when(col("_differs"), UPDATED)
            .when(~col("_differs"), UNCHANGED)
            .otherwise(INSERTED)
        )
        joined_df = batch_df.alias("new").join(
            self._hinted(matched_df).alias("old"), self._same_key(), "left"
        )
        return joined_df.select("new.*", change_type.alias(CHANGE_TYPE_COLUMN))

    def find_changes_among(
        self, candidates_df: DataFrame, batch_df: DataFrame
    ) -> DataFrame:
        """Run ``find_changes`` on target rows that are already pruned by the batch's keys and are cheap to rescan.

        The candidates are few enough to Bloom-filter a large batch in turn, so its new keys skip the shuffle.
        """
        if self.broadcast_batch:
            return self.find_changes(candidates_df, batch_df)
        bloom_filter = self._sieve(batch_df, candidates_df)
        inserts_df = bloom_filter.others(batch_df).withColumn(
            CHANGE_TYPE_COLUMN, lit(INSERTED)
        )
        return inserts_df.unionByName(
            self.find_changes(candidates_df, bloom_filter.candidates(batch_df))
        )

    def apply_changes(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the target rows with the inserts and updates applied.

        Every target row with an updated key takes the batch's values, including nulls, so duplicates in the
        target are preserved. Columns that exist only in the target keep their values. No rows are deleted.
        """
        if self.broadcast_batch:
            return self._changed(target_df, changes_df)
        bloom_filter = self._sieve(
            target_df, changes_df.where(col(CHANGE_TYPE_COLUMN) == UPDATED)
        )
        return bloom_filter.others(target_df).unionByName(
            self._changed(bloom_filter.candidates(target_df), changes_df)
        )

    def _changed(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        updates_df = changes_df.where(col(CHANGE_TYPE_COLUMN) == UPDATED)
        inserts_df = changes_df.where(col(CHANGE_TYPE_COLUMN) == INSERTED).drop(
            CHANGE_TYPE_COLUMN
        )
        update_columns = set(inserts_df.columns) - set(self.key)

        def merge_column(name: str) -> Column:
            old_value = col(f"old.{name}")
            if name not in update_columns:
                return old_value
            return (
                when(col(CHANGE_TYPE_COLUMN).isNull(), old_value)
                .otherwise(col(f"new.{name}"))
                .alias(name)
            )

        updated_df = self._beside_stored(target_df, updates_df, "left").select(
            *map(merge_column, target_df.columns)
        )
        return updated_df.unionByName(inserts_df, allowMissingColumns=True)

    def _beside_stored(
        self, target_df: DataFrame, batch_df: DataFrame, how: str
    ) -> DataFrame:
        return target_df.alias("old").join(
            self._hinted(batch_df).alias("new"), self._same_key(), how
        )

    def _hinted(self, batch_df: DataFrame) -> DataFrame:
        """Add a join strategy hint. Without one, Spark would broadcast a large batch whose files compress well."""
        return batch_df.hint("broadcast" if self.broadcast_batch else "merge")

    def _sieve(self, probe_df: DataFrame, build_df: DataFrame) -> BloomKeyFilter:
        keys_df = build_df.select(
            *(
                col(name).try_cast(probe_df.schema[name].dataType).alias(name)
                for name in self.key
            )
        )
        return BloomKeyFilter(keys_df, keys_df.count())

    def _same_key(self) -> list[Column]:
        key_pairs = [(col(f"old.{name}"), col(f"new.{name}")) for name in self.key]
        return [
            old.eqNullSafe(new) if self.null_keys_match else old == new
            for old, new in key_pairs
        ]
