"""Streaming aggregate tables. Spark's state store holds at most one row per sensor, or per feed and hour."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import hour_start, utc_date
from hazeline.settings import Settings
from hazeline.sources.layout import HashPartitioning, TimePartitioning, TableSpec
from hazeline.sources.responses import EMPTY, FAILED, MALFORMED, OK
from hazeline.sources.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, columns
from hazeline.sources.scratch import ScratchFolder, checkpointed
from hazeline.streaming.runner import StreamRunner

PM25_WEATHER = TableSpec(
    name="pm25_weather_live",
    schema=columns(
        measurement_date=DATE,
        location_id=LONG,
        n_values=LONG,
        pm25_avg=DOUBLE,
        pm25_max=DOUBLE,
        pm25_min=DOUBLE,
        temp_mean=DOUBLE,
        temp_max=DOUBLE,
        temp_min=DOUBLE,
        pm25_total=DOUBLE,
        last_batch=LONG,
    ),
    key=("measurement_date", "location_id"),
    partitioning=TimePartitioning("measurement_date"),
    cluster_by=("location_id", "measurement_date"),
    null_keys_match=True,
)

CURRENT_CONDITIONS = TableSpec(
    name="current_conditions",
    schema=columns(
        sensor_id=LONG,
        location_id=LONG,
        datetime_utc=TIMESTAMP,
        value=DOUBLE,
        unit=STRING,
    ),
    key=("sensor_id",),
    partitioning=HashPartitioning("sensor_id", Settings.sensor_buckets),
    cluster_by=("sensor_id",),
)

FETCH_HEALTH = TableSpec(
    name="fetch_health",
    schema=columns(
        feed=STRING,
        hour_start=TIMESTAMP,
        n_ok=LONG,
        n_empty=LONG,
        n_failed=LONG,
        n_malformed=LONG,
        n_records=LONG,
    ),
    key=("feed", "hour_start"),
    partitioning=TimePartitioning("hour_start", "year", "year"),
    cluster_by=("feed", "hour_start"),
)


def track_pm25_weather(
    readings_df: DataFrame, weather_daily_df: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Maintain daily PM2.5 aggregates per location, joined to temperatures from the static daily weather model.

    The target table is the only state. Each row stores its running total and the ID of the last batch applied,
    so a batch updates only its own dates, and a replayed batch skips the rows it has already updated.
    """
    table = runner.warehouse.table(PM25_WEATHER)
    table.ensure()
    # One row per calendar day regardless of data volume, so it is safe to broadcast.
    temperatures_df = broadcast(
        checkpointed(weather_daily_df.withColumnRenamed("date", "measurement_date"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchFolder(table.spark) as scratch:
            by_date_and_location = batch_df.groupBy(
                utc_date("datetime_utc"), "location_id"
            )
            batch_stats = by_date_and_location.agg(
                count("value"), F.sum("value"), F.max("value"), F.min("value")
            )
            incoming_df = scratch.keep(
                batch_stats.toDF(*PM25_WEATHER.key, "n", "total", "high", "low")
            )
            existing_df = table.read_partitions(table.partitions_of(incoming_df))
            joined_df = incoming_df.join(
                existing_df,
                [
                    incoming_df[name].eqNullSafe(existing_df[name])
                    for name in PM25_WEATHER.key
                ],
                "left",
            )
            updated_df = joined_df.where(
                ~col("last_batch").eqNullSafe(batch_id)
            ).select(
                *(incoming_df[name] for name in PM25_WEATHER.key),
                (zeroifnull("n_values") + col("n")).alias("n_values"),
                (zeroifnull("pm25_total") + zeroifnull("total")).alias("pm25_total"),
                greatest("pm25_max", "high").alias("pm25_max"),
                least("pm25_min", "low").alias("pm25_min"),
                lit(batch_id).alias("last_batch"),
            )
            daily_df = updated_df.withColumn(
                "pm25_avg", try_divide("pm25_total", "n_values")
            )
            table.merge(daily_df.join(temperatures_df, "measurement_date", "left"))

    timestamped_df = readings_df.select("location_id", "datetime_utc", "value").dropna(
        subset="datetime_utc"
    )
    return runner.start(PM25_WEATHER.name, timestamped_df, process_batch)


def select_daily_metrics(live_df: DataFrame) -> DataFrame:
    """Drop the internal state columns from the output of ``track_pm25_weather``."""
    return live_df.drop("pm25_total", "last_batch")


def track_current_conditions(
    readings_df: DataFrame, runner: StreamRunner, n_buckets: int
) -> StreamingQuery:
    """Maintain the latest reading per sensor. Ties are broken by the greatest value, then location, then unit."""
    latest_df = (
        readings_df.dropna(subset=["sensor_id", "datetime_utc"])
        .groupBy("sensor_id")
        .agg(
            F.max(struct("datetime_utc", "value", "location_id", "unit")).alias(
                "reading"
            )
        )
    )
    spec = replace(
        CURRENT_CONDITIONS, partitioning=HashPartitioning("sensor_id", n_buckets)
    )
    return runner.keep_current(spec, latest_df.select("sensor_id", "reading.*"))


def track_fetch_health(statuses_df: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Maintain hourly response counts per feed and status from a ``quality.union_response_statuses`` stream."""
    status_counts = (
        count_if(col("status") == status).alias(f"n_{status}")
        for status in (OK, EMPTY, FAILED, MALFORMED)
    )
    hourly_df = statuses_df.groupBy(
        "feed", hour_start("fetched_at").alias("hour_start")
    ).agg(*status_counts, F.sum("n_records").alias("n_records"))
    return runner.keep_current(FETCH_HEALTH, hourly_df)
