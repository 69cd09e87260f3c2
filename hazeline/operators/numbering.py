"""Global row numbering in a given sort order, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from hazeline.sources.scratch import checkpointed

# ``monotonically_increasing_id`` stores the row's position in the low 33 bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Prepend ``output_column`` with 1-based row numbers in ``order_by`` order. Ties are broken arbitrarily.

    The rows are sorted globally, and each row's number is its position within its partition plus the sizes of
    all preceding partitions. Only the partition sizes are collected. The sorted data is checkpointed because
    Spark resamples the range partition bounds each time it runs a sort.
    """
    # Using the input partition ID as the last sort key spreads a large group of ties across many tasks.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    indexed_df = checkpointed(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)

    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = expr(
        "array(" + ", ".join(f"{offset}L" for offset in offsets) + ")"
    )[partition_id]
    return indexed_df.select(
        (partition_offset + position).alias(output_column), *df.columns
    )
