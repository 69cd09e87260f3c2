"""Queries that stream all landed data into a scratch warehouse and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.jobs.setup import compute_raw_table_stats
from hazeline.queries.snapshot import SNAPSHOT_SETTINGS, create_scratch_warehouse
from hazeline.settings import Settings
from hazeline.sources.inputs import Inputs
from hazeline.sources.layout import TableSpec
from hazeline.sources.warehouse import FLU, PM25, RAW_TABLES, WEATHER, Warehouse
from hazeline.streaming.aggregates import (
    CURRENT_CONDITIONS,
    FETCH_HEALTH,
    PM25_WEATHER,
    select_daily_metrics,
)
from hazeline.streaming.catalogue import run_streams
from hazeline.streaming.outages import SENSOR_OUTAGES, get_outages_as_of
from hazeline.streaming.runner import StreamRunner


def stream_upsert_weather(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Upsert the stream of weather responses into the raw weather table and return the table."""
    return (
        _run_in_scratch_warehouse(spark, data_dir, settings, WEATHER)
        .table(WEATHER)
        .read()
    )


def stream_upsert_flu(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Upsert the stream of flu responses into the raw flu table and return the table."""
    return _run_in_scratch_warehouse(spark, data_dir, settings, FLU).table(FLU).read()


def stream_upsert_pm25(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Upsert the stream of staged readings into the raw PM2.5 table and return the table."""
    return _run_in_scratch_warehouse(spark, data_dir, settings, PM25).table(PM25).read()


def stream_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run the three raw table streams concurrently and return daily row and entity counts for each table."""
    return compute_raw_table_stats(
        _run_in_scratch_warehouse(spark, data_dir, settings, WEATHER, FLU, PM25)
    )


def stream_pm25_weather(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return daily PM2.5 per site with that date's temperatures, updated incrementally from a stream of readings."""
    return select_daily_metrics(
        _run_in_scratch_warehouse(spark, data_dir, settings, PM25_WEATHER)
        .table(PM25_WEATHER)
        .read()
    )


def stream_latest_per_sensor(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the latest reading per sensor, updated incrementally from a stream of readings."""
    return (
        _run_in_scratch_warehouse(spark, data_dir, settings, CURRENT_CONDITIONS)
        .table(CURRENT_CONDITIONS)
        .read()
    )


def stream_sensor_outages(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return sensor outages (over 48 hours without a reading), updated incrementally from a stream of readings."""
    intervals_df = (
        _run_in_scratch_warehouse(spark, data_dir, settings, SENSOR_OUTAGES)
        .table(SENSOR_OUTAGES)
        .read()
    )
    return get_outages_as_of(intervals_df, settings.run_time)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return hourly counts of ok, empty, failed and malformed responses, updated incrementally from all three feeds."""
    return (
        _run_in_scratch_warehouse(spark, data_dir, settings, FETCH_HEALTH)
        .table(FETCH_HEALTH)
        .read()
    )


def _run_in_scratch_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings, *tables: TableSpec
) -> Warehouse:
    """Run the streams for ``tables`` in a new scratch warehouse and return it. Raw tables are seeded from their exports."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(
        inputs, *(table for table in tables if table in RAW_TABLES.values())
    )
    run_streams(
        [table.name for table in tables], inputs, StreamRunner(warehouse), settings
    )
    return warehouse
