"""Time-series analysis of stored temperatures. Each point has at most one row per day, which bounds window sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    lower,
    month,
    sequence,
    stddev_samp,
    try_divide,
    when,
)


def filter_by_region(weather: DataFrame, label: str) -> DataFrame:
    """Return daily weather rows matching ``label`` case-insensitively, with the lowercased label as ``region``."""
    region_df = weather.withColumn("region", lower("region_label")).where(
        col("region") == lower(lit(label))
    )
    return region_df.select(
        "date", "region", "point_id", "temp_mean", "temp_max", "temp_min"
    )


def compute_temperature_anomalies(weather: DataFrame) -> DataFrame:
    """Compare each non-null mean temperature with its point's average for that calendar month across all years."""
    month_window = Window.partitionBy("point_id", "month")
    temperature = col("temp_mean")
    statistics = {
        "normal": avg(temperature).over(month_window),
        "spread": stddev_samp(temperature).over(month_window),
    }
    return (
        _select_non_null_temperatures(weather)
        .withColumn("month", month("date"))
        .withColumns(statistics)
        .withColumn("anomaly", temperature - col("normal"))
        .withColumn("z_score", try_divide("anomaly", "spread"))
        .drop("month", "spread")
    )


def interpolate_missing_days(weather: DataFrame) -> DataFrame:
    """Return a continuous daily series per point, linearly interpolating missing and null days between observations."""
    date_window = Window.partitionBy("point_id").orderBy("date")
    delta_columns = {
        "span": coalesce(datediff(lead("date").over(date_window), "date"), lit(1)),
        "rise": lead("temp_mean").over(date_window) - col("temp_mean"),
    }
    is_interpolated = col("offset") > 0
    interpolated_temp = col("temp_mean") + col("rise") * col("offset") / col("span")
    return (
        _select_non_null_temperatures(weather)
        .withColumns(delta_columns)
        .withColumn("offset", explode(sequence(lit(0), col("span") - 1)))
        .select(
            "point_id",
            date_add("date", col("offset")).alias("date"),
            when(is_interpolated, interpolated_temp)
            .otherwise(col("temp_mean"))
            .alias("temp_mean"),
            is_interpolated.alias("filled"),
            when(is_interpolated, col("span") - 1).otherwise(0).alias("gap_days"),
        )
    )


def _select_non_null_temperatures(weather: DataFrame) -> DataFrame:
    return weather.select("point_id", "date", "temp_mean").where(
        col("temp_mean").isNotNull()
    )
