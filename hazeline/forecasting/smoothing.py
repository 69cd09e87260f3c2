"""Baseline flu forecast using simple exponential smoothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from hazeline.plans.flu_analysis import valid_wili

ALPHA_GRID = tuple(tenths / 10 for tenths in range(1, 11))


def forecast_exponential_smoothing(
    flu: DataFrame, alphas: Sequence[float] = ALPHA_GRID
) -> DataFrame:
    """Return the lowest-RMSE ``alpha`` and its forecast for each region with at least three valid weeks.

    The recurrence is sequential, so each region's values are collected into a sorted array and reduced. The
    array stays small because a region has one row per week. RMSE ties at nine decimals go to the smallest alpha.
    """
    series = (
        flu.where(valid_wili().isNotNull())
        .groupBy("region")
        .agg(
            count("*").alias("n_weeks"),
            F.max("epiweek").alias("last_epiweek"),
            sort_array(collect_list(struct("epiweek", "wili")))["wili"].alias("values"),
        )
        .where(col("n_weeks") >= 3)
    )
    best_fit = array_min(transform(lit(list(alphas)), _exponential_smoothing))
    return series.withColumn("best", best_fit).select(
        "region", "n_weeks", "last_epiweek", "best.alpha", "best.rmse", "best.forecast"
    )


def _exponential_smoothing(alpha: Column) -> Column:
    def make_state(level: Column, sum_squared_errors: Column) -> Column:
        return struct(level.alias("level"), sum_squared_errors.alias("squares"))

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return make_state(
            state["level"] + alpha * error, state["squares"] + error * error
        )

    def finalize(state: Column) -> Column:
        rmse = sqrt(state["squares"] / (col("n_weeks") - 1))
        return struct(
            F.round(rmse, 9).alias("rank"),
            alpha.alias("alpha"),
            rmse.alias("rmse"),
            state["level"].alias("forecast"),
        )

    # The level is initialized to the first value, so the first error is zero.
    return aggregate(
        "values", make_state(col("values")[0], lit(0.0)), update_state, finalize
    )
