"""Staged PM2.5 readings awaiting merge, and their serialization as newline-delimited JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.functions.times import iso_timestamp
from hazeline.operators.frames import with_columns_evaluated_once
from hazeline.operators.schema import conform_to_schema
from hazeline.sources import schemas

# JSON field names, in the same order as the staging columns.
JSON_LINE_KEYS = (
    "RowId",
    "SensorId",
    "LocationId",
    "LocationName",
    "Lat",
    "Lon",
    "Value",
    "Unit",
    "DateTimeUTC",
)

_RAW_COLUMN_MAPPING = {
    "sensorid": "sensor_id",
    "locationid": "location_id",
    "locationname": "location_name",
    "lat": "latitude",
    "lon": "longitude",
}


def write_json_lines(staged: DataFrame, folder: str) -> None:
    """Write staged readings as UTF-8 JSON Lines, overwriting ``folder``.

    Nulls are written explicitly so that schema inference still finds all-null columns.
    """
    json_df = conform_to_schema(staged, schemas.PM25_STAGING).toDF(*JSON_LINE_KEYS)
    json_df.write.json(
        folder, mode="overwrite", encoding="UTF-8", ignoreNullFields=False
    )


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines with schema inference and conform the result to the staging schema."""
    json_df = spark.read.json(folder, encoding="UTF-8", mode="FAILFAST")
    return conform_to_schema(
        json_df.withColumnsRenamed(
            dict(zip(JSON_LINE_KEYS, schemas.PM25_STAGING.names))
        ),
        schemas.PM25_STAGING,
    )


def timed_readings(staged: DataFrame) -> DataFrame:
    """Return staged readings with a valid timestamp, as ``row_id`` plus the raw table's columns."""
    valid_df = _with_parsed_timestamp(staged).where(col("datetime_utc").isNotNull())
    return valid_df.withColumnsRenamed(_RAW_COLUMN_MAPPING).select(
        "row_id", *schemas.PM25_RAW.names
    )


def get_invalid_timestamp_rows(staged: DataFrame) -> DataFrame:
    """Return staged rows with a missing or unparseable timestamp, unmodified. ``timed_readings`` excludes these."""
    return (
        _with_parsed_timestamp(staged)
        .where(col("datetime_utc").isNull())
        .drop("datetime_utc")
    )


def set_aside(staged: DataFrame) -> dict[str, DataFrame]:
    """Return the rejected rows, keyed by report name."""
    return {"unreadable_times": get_invalid_timestamp_rows(staged)}


def _with_parsed_timestamp(staged: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        staged, datetime_utc=iso_timestamp(col("datetimeutc"))
    )
