"""Explode and split inclusive date ranges stored in the ``start_date`` and ``end_date`` columns.

Weekly ranges run from Monday to Monday with ``step_days=7``. Reversed or null ranges produce no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
)

from hazeline.functions.times import count_periods


def explode_dates(ranges: DataFrame, output_col: str, step_days: int = 1) -> DataFrame:
    """Explode each range into one row per date, stored in ``output_col``."""
    dates = sequence("start_date", "end_date", expr(f"INTERVAL {step_days:d} DAYS"))
    return (
        _filter_valid_ranges(ranges)
        .withColumn(output_col, explode(dates))
        .drop("start_date", "end_date")
    )


def split_by_month(ranges: DataFrame) -> DataFrame:
    """Split each range at calendar month boundaries."""
    months = sequence(
        trunc("start_date", "month"), "end_date", expr("INTERVAL 1 MONTH")
    )
    bounds = {
        "start_date": greatest("start_date", "_month"),
        "end_date": least("end_date", last_day("_month")),
    }
    return (
        _filter_valid_ranges(ranges)
        .withColumn("_month", explode(months))
        .withColumns(bounds)
        .drop("_month")
    )


def split_into_chunks(
    ranges: DataFrame, chunk_size: Column, step_days: int = 1
) -> DataFrame:
    """Split each range into chunks of ``chunk_size`` steps from its start. The last chunk may be shorter.

    Ranges with a non-positive chunk size produce no rows.
    """
    chunk_size = chunk_size.cast("long")
    last_step = count_periods("start_date", "end_date", step_days) - 1

    def step_to_date(step: Column) -> Column:
        return date_add("start_date", (step * step_days).cast("int"))

    first_step = col("_first")
    return (
        _filter_valid_ranges(ranges)
        .where(chunk_size > 0)
        .withColumn(
            "_first", explode(sequence(lit(0).cast("long"), last_step, chunk_size))
        )
        .withColumns(
            {
                "start_date": step_to_date(first_step),
                "end_date": step_to_date(least(first_step + chunk_size - 1, last_step)),
            }
        )
        .drop("_first")
    )


def _filter_valid_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.where(col("start_date") <= col("end_date"))
