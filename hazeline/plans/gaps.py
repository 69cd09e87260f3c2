"""Find gaps in the raw tables and plan the requests to backfill them.

Like its responses, a planned range has the entity plus ``chunk_start`` and ``chunk_end`` in the feed's
own unit (dates or week keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hazeline.functions.times import count_periods
from hazeline.functions.weeks import week_key
from hazeline.operators.ranges import split_by_month, split_into_chunks
from hazeline.operators.runs import find_date_gaps
from hazeline.settings import Period
from hazeline.sources.flu import listed_regions


def find_missing_day_ranges(
    points: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """Return the ranges of missing days for each configured point. Rows with null temperatures count as present."""
    return find_date_gaps(points, weather, "point_id", "date", period)


def find_missing_week_ranges(
    regions: DataFrame, flu: DataFrame, period: Period
) -> DataFrame:
    """Return the Monday-to-Monday ranges of missing weeks for each configured region."""
    return find_date_gaps(listed_regions(regions), flu, "region", "week_start", period)


def weather_gap_ranges(
    points: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """Plan weather requests for the missing days, split at calendar month boundaries."""
    return split_by_month(find_missing_day_ranges(points, weather, period)).select(
        "point_id",
        col("start_date").alias("chunk_start"),
        col("end_date").alias("chunk_end"),
        count_periods("start_date", "end_date").alias("n_days"),
    )


def plan_flu_gap_requests(
    regions: DataFrame, flu: DataFrame, period: Period, weeks_per_chunk: int
) -> DataFrame:
    """Plan flu requests for the missing weeks, in chunks of at most ``weeks_per_chunk``."""
    if weeks_per_chunk <= 0:
        raise ValueError("weeks_per_chunk must be positive")
    return to_week_key_ranges(
        split_into_chunks(
            find_missing_week_ranges(regions, flu, period),
            lit(weeks_per_chunk),
            step_days=7,
        )
    )


def to_week_key_ranges(ranges: DataFrame) -> DataFrame:
    """Convert Monday-to-Monday ranges to ``chunk_start`` and ``chunk_end`` week keys, plus ``n_weeks``."""
    chunk_cols = {
        "chunk_start": week_key("start_date"),
        "chunk_end": week_key("end_date"),
        "n_weeks": count_periods("start_date", "end_date", step_days=7),
    }
    return ranges.withColumns(chunk_cols).drop("start_date", "end_date")
