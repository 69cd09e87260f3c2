"""Deduplicate landed rows by merge key.

A precedence is a struct column, and the row with the highest value is kept. It is a value rather than a
sort order so that a streaming query can store it and compare rows that arrive days apart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from hazeline.operators.ranking import first_row_per_key
from hazeline.operators.sieve import BloomKeyFilter


def last_landed() -> Column:
    """Return the precedence for daily weather rows: latest response, then last position within it."""
    return struct("fetched_at", "payload_id", "pos")


def last_released(undated_wins: bool = True) -> Column:
    """Return the precedence for flu records: latest release, with ties going to the last record landed.

    By default, a record with a null release date is treated as the most recent.
    """
    undated = (col("release_date").isNull() & lit(undated_wins)).alias("undated")
    return struct(undated, "release_date", "fetched_at", "payload_id", "pos")


def staging_precedence() -> Column:
    """Return the precedence for staged readings: the most recent arrival ranks highest."""
    return struct("row_id")


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], precedence: Column
) -> DataFrame:
    """Keep the highest-precedence row per key. Its nulls are never filled from the discarded duplicates."""
    return first_row_per_key(df, key, [precedence.desc()])


def deduplicate_with_bloom_filter(
    df: DataFrame,
    key: Sequence[str],
    precedence: Column,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate like ``deduplicate_by_key``, but shuffle only a hash for rows with a unique key.

    Use this when ``df`` is cheap to rescan. All rows of a key get the same Bloom filter result, so a hash
    collision only causes a row to be ranked unnecessarily. ``materialize`` persists the duplicate key hashes.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*key))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().where("count > 1").select("_hash")
    )
    bloom_filter = BloomKeyFilter(duplicate_hashes, duplicate_hashes.count())
    unique_df, candidates_df = (
        filter_fn(hashed_df).drop("_hash")
        for filter_fn in (bloom_filter.others, bloom_filter.candidates)
    )
    return unique_df.unionByName(deduplicate_by_key(candidates_df, key, precedence))


def with_inserted_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add the load timestamp as ``inserted_at``."""
    return df.withColumn("inserted_at", lit(run_time))
