"""Helpers for combining and transforming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Add literal columns before the existing columns of ``df``."""
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    condition: Column | bool = True,
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a ``lookup_df`` with few rows per key.

    Spark splits a skewed join partition only if both sides come directly from the join's own shuffle and
    the next operator doesn't depend on that partitioning. If ``lookup_df`` was grouped by the key, Spark would
    reuse its partitioning and leave the hot key in a single task. Wrapping the join key in a struct prevents
    that reuse. Null keys never match, as in a regular join, and matches must also satisfy ``condition``.

    ``df`` is never broadcast. Spark estimates rows parsed from JSON at a fraction of the source file's size, so
    an inner join would collect them on the driver. Inner joins therefore run as a left join plus a filter.
    """
    keyed_df = (
        lookup_df.dropna(subset=list(key)).withColumn("_key", struct(*key)).drop(*key)
    )
    join_condition = (struct(*key) == col("_key")) & condition
    if how != "inner":
        return df.join(keyed_df, join_condition, how).drop("_key")
    # An isNotNull filter would let the optimizer rewrite this back to an inner join.
    return (
        df.join(keyed_df, join_condition, "left")
        .where(struct(*key).eqNullSafe(col("_key")))
        .drop("_key")
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it, which would
    parse a JSON body once per predicate. Generator output is not inlined.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
