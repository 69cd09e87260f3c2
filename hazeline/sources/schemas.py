"""Schemas for all input datasets. Non-nullable columns are required."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(required: tuple[str, ...] = (), **types: DataType) -> StructType:
    """Build a schema from the given columns in order, marking those in ``required`` as non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in types.items()
        ]
    )


WEATHER_RAW = columns(
    date=DATE,
    region_label=STRING,
    point_id=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    temp_mean=DOUBLE,
    inserted_at=TIMESTAMP,
    source_url=STRING,
    chunk_start=DATE,
    chunk_end=DATE,
    required=("date", "region_label", "point_id", "lat", "lon", "inserted_at"),
)

FLU_RAW = columns(
    region=STRING,
    epiweek=LONG,
    week_start=DATE,
    wili=DOUBLE,
    ili=DOUBLE,
    num_ili=LONG,
    num_patients=LONG,
    release_date=TIMESTAMP,
    source_url=STRING,
    chunk_start=LONG,
    chunk_end=LONG,
    inserted_at=TIMESTAMP,
    required=("region", "epiweek", "week_start", "inserted_at"),
)

PM25_RAW = columns(
    sensor_id=LONG,
    location_id=LONG,
    location_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    value=DOUBLE,
    unit=STRING,
    datetime_utc=TIMESTAMP,
)

FLU_LEGACY = columns(
    epiweek=LONG,
    issue=LONG,
    region=STRING,
    wili=DOUBLE,
    ili=DOUBLE,
    num_ili=LONG,
    num_patients=LONG,
    num_providers=LONG,
    release_date=DATE,
    week_start_date=DATE,
    inserted_at=TIMESTAMP,
    source_url=STRING,
)

PM25_STAGING = columns(
    row_id=LONG,
    sensorid=LONG,
    locationid=LONG,
    locationname=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    value=DOUBLE,
    unit=STRING,
    datetimeutc=STRING,
)

WEATHER_PAYLOADS = columns(
    payload_id=LONG,
    point_id=STRING,
    chunk_start=DATE,
    chunk_end=DATE,
    source_url=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
)

FLU_PAYLOADS = columns(
    payload_id=LONG,
    region=STRING,
    chunk_start=LONG,
    chunk_end=LONG,
    source_url=STRING,
    fetched_at=TIMESTAMP,
    body=STRING,
)

AQ_PAYLOADS = columns(
    payload_id=LONG,
    kind=STRING,
    box_id=LONG,
    location_id=LONG,
    sensor_id=LONG,
    fetched_at=TIMESTAMP,
    body=STRING,
)

WEATHER_POINTS = columns(
    entry_id=LONG, point_id=STRING, lat=DOUBLE, lon=DOUBLE, region_label=STRING
)

FLU_REGIONS = columns(region=STRING)

AQ_BOXES = columns(
    box_id=LONG, min_lon=DOUBLE, min_lat=DOUBLE, max_lon=DOUBLE, max_lat=DOUBLE
)

BACKFILL_REQUESTS = columns(
    request_id=LONG,
    feed=STRING,
    entity=STRING,
    start_text=STRING,
    end_text=STRING,
    max_weeks=INT,
)

INPUTS = {
    "weather_points": WEATHER_POINTS,
    "weather_payloads": WEATHER_PAYLOADS,
    "weather_raw": WEATHER_RAW,
    "flu_regions": FLU_REGIONS,
    "flu_payloads": FLU_PAYLOADS,
    "flu_raw": FLU_RAW,
    "flu_legacy": FLU_LEGACY,
    "aq_boxes": AQ_BOXES,
    "aq_payloads": AQ_PAYLOADS,
    "pm25_staging": PM25_STAGING,
    "pm25_raw": PM25_RAW,
    "backfill_requests": BACKFILL_REQUESTS,
}
