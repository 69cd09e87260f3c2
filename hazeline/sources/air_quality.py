"""Parsing for the air quality feed, whose responses list sites per bounding box, sensors per site, or readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, try_variant_get, when

from hazeline.functions.json_values import (
    first_integer,
    first_string,
    json_at,
    json_integer,
    json_number,
    json_string,
)
from hazeline.functions.times import iso_timestamp
from hazeline.operators.frames import with_columns_evaluated_once
from hazeline.sources.responses import (
    BODY_PATH,
    OK,
    explode_records,
    classify_responses,
)

SITES = "locations"
SENSORS = "sensors"
SENSOR_READINGS = "measurements"
SITE_READINGS = "location_latest"

_RECORDS_PATH = f"{BODY_PATH}.results"

# The API's identifiers for PM2.5, and the default unit when none is given.
PM25_PARAMETER_ID = 2
PM25_CODES = ("pm25", "pm2.5", "pm2_5")
PM25_DEFAULT_UNIT = "µg/m³"

# Candidate JSON paths for a reading's timestamp, in priority order.
TIMESTAMP_PATHS = (
    "datetime.utc",
    "datetime.UTC",
    "datetime",
    "period.datetimeTo.utc",
    "period.datetimeTo.UTC",
    "period.datetimeFrom.utc",
    "period.datetimeFrom.UTC",
    "datetime_utc",
    "date_utc",
    "observed_at",
    "observedAt",
    "lastUpdated",
    "last_updated",
    "time",
    "timestamp",
    "date.utc",
    "date.UTC",
    "date.iso",
    "period.to",
    "period.end",
)

# Top-level keys extracted from every record, regardless of response kind.
_RECORD_KEYS = (
    "id",
    "name",
    "coordinates",
    "parameter",
    "parameter_id",
    "parameterId",
    "parameterCode",
    "value",
    "unit",
)
_RECORD_KEYS += tuple(dict.fromkeys(path.partition(".")[0] for path in TIMESTAMP_PATHS))


def classify(payloads: DataFrame) -> DataFrame:
    """Parse each response and assign its status."""
    return classify_responses(payloads, _RECORDS_PATH)


def decode(payloads: DataFrame) -> DataFrame:
    """Explode responses into one typed row per record. Fields that don't apply to the response kind are null."""
    is_site = col("kind") == SITES
    is_sensor = col("kind") == SENSORS
    is_reading = col("kind").isin(SENSOR_READINGS, SITE_READINGS)
    unit_hint = coalesce(
        first_string(
            *map(
                _get_record_field, ("unit", "parameter.preferredUnit", "parameter.unit")
            )
        ),
        when(
            json_integer(_get_record_field("parameter_id")) == PM25_PARAMETER_ID,
            PM25_DEFAULT_UNIT,
        ),
    )
    fields = {
        "listed_id": when(is_site | is_sensor, json_integer(_get_record_field("id"))),
        "location_name": when(
            is_site,
            when(_get_record_field("name").isNull(), "").otherwise(
                json_string(_get_record_field("name"))
            ),
        ),
        "latitude": when(
            is_site, json_number(_get_record_field("coordinates.latitude"))
        ),
        "longitude": when(
            is_site, json_number(_get_record_field("coordinates.longitude"))
        ),
        "parameter_id": first_integer(
            *map(_get_record_field, ("parameter_id", "parameter.id", "parameterId"))
        ),
        "parameter_code": first_string(
            *map(_get_record_field, ("parameter.code", "parameterCode"))
        ),
        "unit_hint": when(is_sensor, unit_hint),
        "value": when(is_reading, json_number(_get_record_field("value"))),
        "unit": when(
            is_reading,
            first_string(*map(_get_record_field, ("unit", "parameter.units"))),
        ),
        "time_text": when(
            is_reading, first_string(*map(_get_record_field, TIMESTAMP_PATHS))
        ),
    }
    # A single cast extracts all top-level keys, which is much cheaper than searching the record once per path.
    struct_fields = ", ".join(f"{key}: variant" for key in _RECORD_KEYS)
    records_df = explode_records(
        classify(payloads),
        try_variant_get("json", _RECORDS_PATH, f"array<struct<{struct_fields}>>"),
    )
    typed_df = records_df.withColumns(fields).drop("record")
    return with_columns_evaluated_once(
        typed_df, datetime_utc=iso_timestamp(col("time_text"))
    )


def extract_sites(decoded: DataFrame) -> DataFrame:
    """Return the site records listed for each bounding box. A missing name key becomes an empty string."""
    return _filter_ok_by_kind(decoded, SITES).select(
        "payload_id",
        "pos",
        "box_id",
        "fetched_at",
        col("listed_id").alias("location_id"),
        "location_name",
        "latitude",
        "longitude",
    )


def extract_sensors(decoded: DataFrame) -> DataFrame:
    """Return the sensor records listed for each site, for all pollutants."""
    return _filter_ok_by_kind(decoded, SENSORS).select(
        "payload_id",
        "pos",
        "location_id",
        "fetched_at",
        col("listed_id").alias("sensor_id"),
        *("parameter_id", "parameter_code", _is_pm25(), "unit_hint"),
    )


def extract_readings(decoded: DataFrame) -> DataFrame:
    """Return all readings from both per-sensor and per-site requests."""
    return _filter_ok_by_kind(decoded, SENSOR_READINGS, SITE_READINGS).select(
        "payload_id",
        "pos",
        "kind",
        "sensor_id",
        "location_id",
        "fetched_at",
        *("value", "unit", _is_pm25(), "datetime_utc"),
    )


def extract_reading_timestamps(decoded: DataFrame) -> DataFrame:
    """Return each reading's raw and parsed timestamp, to distinguish missing values from unparseable ones."""
    return _filter_ok_by_kind(decoded, SENSOR_READINGS, SITE_READINGS).select(
        "payload_id", "pos", "time_text", "datetime_utc"
    )


def _get_record_field(path: str) -> Column:
    key, _, subpath = path.partition(".")
    return (
        json_at(col("record")[key], f"$.{subpath}") if subpath else col("record")[key]
    )


def _filter_ok_by_kind(decoded: DataFrame, *kinds: str) -> DataFrame:
    return decoded.where(col("kind").isin(*kinds) & (col("status") == OK))


def _is_pm25() -> Column:
    matches = (col("parameter_id") == PM25_PARAMETER_ID) | lower("parameter_code").isin(
        *PM25_CODES
    )
    return coalesce(matches, lit(False)).alias("is_pm25")
