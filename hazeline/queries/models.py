"""Queries that build and publish the silver and gold models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from hazeline.jobs.nightly import publish_warehouse
from hazeline.jobs.pm25_loads import upsert_staged_readings
from hazeline.jobs.publish import (
    MODEL_SOURCES,
    read_gold_models_between,
    count_model_rows,
    publish,
)
from hazeline.operators.frames import prepend_literal_columns, union_by_name
from hazeline.plans import weather_analysis
from hazeline.plans.models import Models
from hazeline.queries.snapshot import (
    SNAPSHOT_SETTINGS,
    schemas_are_in_use,
    trial_schemas,
    create_scratch_warehouse,
)
from hazeline.settings import Period, Settings
from hazeline.sources.inputs import Inputs
from hazeline.sources.scratch import checkpointed
from hazeline.sources.warehouse import RAW_TABLES

RECENT_WEEKS = Period(date(2026, 12, 2), date(2026, 12, 29))


def flu_weather(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the gold model joining weekly flu metrics with weekly temperatures for each configured region."""
    return Models(spark, Inputs(spark, data_dir), settings)["flu_weather"]


def pm25_weather(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the gold model joining each site's daily PM2.5 with the model region's temperatures by date."""
    return Models(spark, Inputs(spark, data_dir), settings)["pm25_weather"]


def weather_daily(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the silver model of daily temperatures, averaged over the model region's weather points."""
    return Models(spark, Inputs(spark, data_dir), settings)["weather_daily"]


def weather_weekly(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the silver model of temperatures per region and ISO week, averaged over all points and days."""
    return Models(spark, Inputs(spark, data_dir), settings)["weather_weekly"]


def flu_region_semi(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the silver model of stored flu rows for the configured regions, matched case-insensitively."""
    return Models(spark, Inputs(spark, data_dir), settings)["flu_region_semi"]


def pm25_measurements(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the silver model of readings with a non-null timestamp, with title-cased site names and UTC dates."""
    return Models(spark, Inputs(spark, data_dir), settings)["pm25_measurements"]


def pm25_daily(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the silver model of mean, maximum and minimum PM2.5 per site and UTC date, across the site's sensors."""
    return Models(spark, Inputs(spark, data_dir), settings)["pm25_daily"]


def region_label_filter(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the model region's daily rows per weather point, which the daily weather model averages."""
    return weather_analysis.filter_by_region(
        Inputs(spark, data_dir)["weather_raw"], settings.region_label
    )


def publish_models(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Publish the eight models over the tables in ``data_dir``, and return the row count of each.

    If the configured schemas belong to a production warehouse, publish to temporary schemas instead.
    """
    inputs = Inputs(spark, data_dir)
    paths = {name: inputs.path(name) for name in MODEL_SOURCES}
    warehouse = create_scratch_warehouse(inputs)
    if not schemas_are_in_use(spark, settings):
        return count_model_rows(publish(paths, warehouse, settings))
    with trial_schemas(spark, settings) as trial_settings:
        return checkpointed(count_model_rows(publish(paths, warehouse, trial_settings)))


def gold_range_read(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SNAPSHOT_SETTINGS,
    days: Period = RECENT_WEEKS,
) -> DataFrame:
    """Publish over day-partitioned tables, upsert staged readings, then read a date range from both gold models."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(
        inputs, *RAW_TABLES.values(), partition_unit="day"
    )
    with trial_schemas(spark, settings) as trial_settings:
        publish_warehouse(inputs, warehouse, trial_settings)
        upsert_staged_readings(inputs["pm25_staging"], warehouse, trial_settings)
        gold_models = read_gold_models_between(
            spark, days.start, days.end, trial_settings
        )
    combined_df = union_by_name(
        prepend_literal_columns(df, model=name) for name, df in gold_models.items()
    )
    output_columns = ("location_id", "region", "epiweek", "pm25_avg", "wili")
    temperature_columns = (
        coalesce(name, f"{name}_epiwk").alias(name)
        for name in ("temp_mean", "temp_max", "temp_min")
    )
    return combined_df.select(
        "model",
        coalesce("measurement_date", "week_start").alias("day"),
        *output_columns,
        *temperature_columns,
    )
