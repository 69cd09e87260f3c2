"""Select the top rows per key with window functions.

Spark applies the limit to each group before the shuffle (``WindowGroupLimit`` in the plan), so even a
heavily skewed key shuffles only a few rows per input task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``row_number_col``."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(row_number_col, row_number).where(col(row_number_col) <= n)


def first_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key with all its columns. Deterministic if ``order_by`` has no ties."""
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def top_ranked_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top-ranked rows per key, including ties."""
    rank = F.rank().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", rank).where(col("_place") == 1).drop("_place")
