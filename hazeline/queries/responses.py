"""Queries that parse landed responses and staged readings into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.frames import prepend_literal_columns, union_by_name
from hazeline.operators.schema import conform_to_schema
from hazeline.plans import flu_analysis, quality, sensors
from hazeline.plans.batches import with_inserted_at
from hazeline.queries.snapshot import SNAPSHOT_SETTINGS
from hazeline.settings import Settings
from hazeline.sources import air_quality, flu, schemas, staging, weather
from hazeline.sources.inputs import Inputs


def payload_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed response from the three feeds as failed, malformed, empty or ok."""
    inputs = Inputs(spark, data_dir)
    statuses = quality.union_response_statuses(
        inputs["weather_payloads"], inputs["flu_payloads"], inputs["aq_payloads"]
    )
    return statuses.drop("fetched_at")


def weather_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid weather responses into daily rows with point attributes and request metadata."""
    inputs = Inputs(spark, data_dir)
    return weather.extract_point_days(
        weather.decode(inputs["weather_payloads"]), inputs["weather_points"]
    )


def lineage_columns(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each landed daily weather row with its lineage columns: request metadata and load timestamp."""
    daily_df = with_inserted_at(
        weather_payload_rows(spark, data_dir), settings.run_time
    )
    return daily_df.select(
        "payload_id",
        "pos",
        "date",
        "point_id",
        "source_url",
        "chunk_start",
        "chunk_end",
        "inserted_at",
    )


def lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from valid flu responses before filtering, with unparseable fields set to null."""
    return flu.extract_typed_records(_decode_flu(spark, data_dir))


def chunk_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flu records whose week falls within the requested range of their source response."""
    return lenient_cast(spark, data_dir).where(flu.is_within_request_range())


def flu_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loadable flu records: those with a valid ISO week within the requested range."""
    return flu.valid_records(_decode_flu(spark, data_dir))


def flu_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flu records rejected during loading, each with its rejection reason."""
    return flu.rejected_records(_decode_flu(spark, data_dir))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform valid flu records to the raw table's schema and column order, filling missing columns with null."""
    return conform_to_schema(
        flu_payload_rows(spark, data_dir), schemas.FLU_RAW.toNullable()
    )


def latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest release for each region and week across all landed flu records."""
    return flu_analysis.get_latest_releases(flu_payload_rows(spark, data_dir))


def union_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and landed flu records with an ``origin`` column, keeping duplicates."""
    stored_df = Inputs(spark, data_dir)["flu_raw"]
    landed_df = flu_payload_rows(spark, data_dir)
    return union_by_name(
        [
            prepend_literal_columns(stored_df, origin="stored"),
            prepend_literal_columns(landed_df, origin="landed"),
        ]
    )


def aq_location_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed site lists into one row per element, including its array position."""
    return air_quality.extract_sites(_decode_air_quality(spark, data_dir))


def aq_sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed sensor lists, recognizing all spelling variants of PM2.5 and its unit."""
    return air_quality.extract_sensors(_decode_air_quality(spark, data_dir))


def aq_measurement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every landed reading to a value, unit and event time, regardless of payload format."""
    return air_quality.extract_readings(_decode_air_quality(spark, data_dir))


def pick_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp string selected for each landed reading, along with its parsed value."""
    return air_quality.extract_reading_timestamps(_decode_air_quality(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed sensor readings with a non-null sensor ID, value and timestamp."""
    return sensors.get_complete_readings(_decode_air_quality(spark, data_dir))


def aq_rename_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged readings with a valid timestamp, renamed and cast to match the raw table's schema."""
    return staging.timed_readings(Inputs(spark, data_dir)["pm25_staging"])


def _decode_flu(spark: SparkSession, data_dir: str) -> DataFrame:
    return flu.decode(Inputs(spark, data_dir)["flu_payloads"])


def _decode_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return air_quality.decode(Inputs(spark, data_dir)["aq_payloads"])
