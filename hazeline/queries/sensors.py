"""Queries on the air-quality sites and sensors found in landed responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.boxes import join_points_to_boxes
from hazeline.plans import sensors
from hazeline.queries.snapshot import SNAPSHOT_SETTINGS
from hazeline.settings import Settings
from hazeline.sources import air_quality
from hazeline.sources.inputs import Inputs


def site_name_exclude(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return listed sites, excluding those whose name indicates a temporary or test site."""
    return sensors.filter_permanent_sites(
        air_quality.extract_sites(_decode_air_quality(spark, data_dir)),
        settings.excluded_site_terms,
    )


def pm25_sensor_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed sensors that measure PM2.5."""
    return (
        air_quality.extract_sensors(_decode_air_quality(spark, data_dir))
        .where("is_pm25")
        .drop("is_pm25")
    )


def locations_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each known site to every bounding box that contains it."""
    sites_in_boxes = join_points_to_boxes(
        sensors.get_current_sites(_decode_air_quality(spark, data_dir)),
        Inputs(spark, data_dir)["aq_boxes"],
    )
    return sites_in_boxes.select("box_id", "location_id", *sensors.SITE_ATTRIBUTES)


def sensor_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue of PM2.5 sensors, each with its current site, coordinates and unit."""
    return sensors.build_sensor_catalogue(_decode_air_quality(spark, data_dir))


def sensor_quota(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the PM2.5 sensors selected for nightly ingestion in each bounding box."""
    return sensors.select_sensors_per_box(
        _decode_air_quality(spark, data_dir),
        Inputs(spark, data_dir)["aq_boxes"],
        settings,
    )


def latest_per_sensor(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the latest landed reading for each sensor within the lookback window."""
    lookback = timedelta(hours=settings.lookback_hours)
    return sensors.get_latest_readings(
        _decode_air_quality(spark, data_dir), settings.run_time, lookback
    )


def latest_with_fallback(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each PM2.5 sensor's latest reading, falling back to a longer lookback, then to its site's latest."""
    decoded_df = _decode_air_quality(spark, data_dir)
    return sensors.get_latest_with_fallback(
        sensors.get_sensor_site_pairs(decoded_df), decoded_df, settings
    )


def sweep_preview(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Preview the readings the nightly job would load, to test bounding boxes and settings without loading data."""
    return sensors.build_nightly_batch(
        _decode_air_quality(spark, data_dir),
        Inputs(spark, data_dir)["aq_boxes"],
        settings,
    )


def resolve_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known sensors' landed readings as raw table rows, defaulting missing units to the sensor's unit."""
    return sensors.build_backfill_batch(_decode_air_quality(spark, data_dir))


def unknown_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors whose landed readings the backfill skips because no site lists them as PM2.5 sensors."""
    return sensors.find_unknown_sensors(_decode_air_quality(spark, data_dir))


def _decode_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.decode(Inputs(spark, data_dir)["aq_payloads"])
