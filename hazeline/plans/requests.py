"""Validate manually entered backfill requests, split them into fetch ranges and check their coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    nullif,
    trim,
    when,
    zeroifnull,
)

from hazeline.functions.times import count_periods, strict_date
from hazeline.functions.weeks import iso_week_start
from hazeline.operators.frames import skew_join, with_columns_evaluated_once
from hazeline.operators.ranges import split_by_month, split_into_chunks, explode_dates
from hazeline.operators.runs import find_date_islands
from hazeline.plans.gaps import to_week_key_ranges


def resolve_requests(requests: DataFrame, today: date) -> DataFrame:
    """Parse each request into an inclusive ``start_date`` and ``end_date``, or set ``error`` if it is invalid.

    A blank end date defaults to ``today``. Flu request dates are truncated to Monday before they are compared.
    """

    def trim_to_null(col_name: str) -> Column:
        return nullif(trim(col_name), lit(""))

    def align_to_period(date_col: Column) -> Column:
        return when(col("feed") == "flu", iso_week_start(date_col)).otherwise(date_col)

    start = col("start_date")
    end = col("end_date")
    parsed_dates = {
        "start_date": strict_date(trim_to_null("start_text")),
        "end_date": when(trim_to_null("end_text").isNull(), lit(today)).otherwise(
            strict_date(trim_to_null("end_text"))
        ),
    }
    error = (
        when(trim_to_null("start_text").isNull(), "missing_start")
        .when(start.isNull(), "bad_start")
        .when(end.isNull(), "bad_end")
        .when(end < start, "reversed")
    )
    is_valid = col("error").isNull()
    return (
        with_columns_evaluated_once(requests, **parsed_dates)
        .withColumns(
            {"start_date": align_to_period(start), "end_date": align_to_period(end)}
        )
        .withColumn("error", error)
        .withColumns(
            {"start_date": when(is_valid, start), "end_date": when(is_valid, end)}
        )
        .drop("start_text", "end_text")
    )


def filter_valid_requests(resolved_requests: DataFrame, feed: str) -> DataFrame:
    """Keep the resolved requests for ``feed`` that have no error."""
    return resolved_requests.where((col("feed") == feed) & col("error").isNull()).drop(
        "error"
    )


def split_into_month_windows(resolved_requests: DataFrame) -> DataFrame:
    """Split each valid weather request into one fetch window per calendar month."""
    windows = split_by_month(filter_valid_requests(resolved_requests, "weather"))
    return windows.select(
        "request_id",
        col("start_date").alias("window_start"),
        col("end_date").alias("window_end"),
        "entity",
    )


def split_into_week_chunks(
    resolved_requests: DataFrame, default_weeks: int
) -> DataFrame:
    """Split each valid flu request into chunks of up to ``max_weeks``, or ``default_weeks`` if that is null."""
    chunks = split_into_chunks(
        filter_valid_requests(resolved_requests, "flu"),
        coalesce("max_weeks", lit(default_weeks)),
        step_days=7,
    )
    return to_week_key_ranges(chunks).select(
        "request_id", "chunk_start", "chunk_end", "n_weeks", "entity"
    )


def get_rejected_requests(resolved_requests: DataFrame) -> DataFrame:
    """Return the rejected requests with their ``error``. Date errors take precedence over ``bad_chunk_size``."""
    has_invalid_chunk_size = (col("feed") == "flu") & (col("max_weeks") <= 0)
    validated = resolved_requests.withColumn(
        "error", coalesce("error", when(has_invalid_chunk_size, "bad_chunk_size"))
    )
    return validated.where(col("error").isNotNull()).select(
        "request_id", "feed", "entity", "max_weeks", "error"
    )


def compute_coverage(
    requests: DataFrame,
    stored_df: DataFrame,
    entity_col: str,
    date_col: str,
    step_days: int = 1,
) -> DataFrame:
    """Count the expected and stored days or weeks per valid request, with the first and last stored dates."""
    return (
        _join_stored_ranges(requests, stored_df, entity_col, date_col, step_days)
        .groupBy(
            "request_id",
            "feed",
            "entity",
            count_periods("start_date", "end_date", step_days).alias("n_expected"),
        )
        .agg(
            zeroifnull(F.sum(count_periods("part_start", "part_end", step_days))).alias(
                "n_stored"
            ),
            F.min("part_start").alias("first_stored"),
            F.max("part_end").alias("last_stored"),
        )
    )


def get_stored_dates(
    requests: DataFrame,
    stored_df: DataFrame,
    entity_col: str,
    date_col: str,
    step_days: int = 1,
) -> DataFrame:
    """Return ``(request_id, entity_col, date_col)`` for every stored day or week within each valid request."""
    overlaps = _join_stored_ranges(requests, stored_df, entity_col, date_col, step_days)
    ranges = overlaps.select("request_id", "entity", "part_start", "part_end")
    return explode_dates(
        ranges.toDF("request_id", entity_col, "start_date", "end_date"),
        date_col,
        step_days,
    )


def _join_stored_ranges(
    requests: DataFrame,
    stored_df: DataFrame,
    entity_col: str,
    date_col: str,
    step_days: int,
) -> DataFrame:
    """Left join each request to its overlapping stored date ranges, clipped to the request's bounds.

    Unmatched requests get null bounds. Joining on contiguous ranges instead of individual rows limits fan-out.
    """
    stored_ranges = find_date_islands(stored_df, entity_col, date_col, step_days).toDF(
        "entity", "run_start", "run_end"
    )
    overlap_condition = expr("start_date <= run_end AND end_date >= run_start")
    is_matched = col("run_start").isNotNull()
    clipped_bounds = {
        "part_start": when(is_matched, greatest("start_date", "run_start")),
        "part_end": when(is_matched, least("end_date", "run_end")),
    }
    return skew_join(
        requests, stored_ranges, ["entity"], "left", overlap_condition
    ).withColumns(clipped_bounds)
