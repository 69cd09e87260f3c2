"""Transform decoded air-quality responses into sites, sensors and batches of readings to load.

The ``decoded`` parameter is always the output of ``air_quality.decode``.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    when,
)

from hazeline.functions.text import contains_any
from hazeline.operators.frames import skew_join
from hazeline.operators.ranking import (
    top_n_per_key,
    first_row_per_key,
    top_ranked_per_key,
)
from hazeline.settings import Settings
from hazeline.sources import schemas
from hazeline.sources.air_quality import (
    SENSOR_READINGS,
    SITE_READINGS,
    extract_readings,
    extract_sensors,
    extract_sites,
)

SITE_ATTRIBUTES = ("location_name", "latitude", "longitude")


def get_current_sites(decoded: DataFrame) -> DataFrame:
    """Return every site ever listed, with the name and coordinates from its latest listing."""
    listings = extract_sites(decoded).where(col("location_id").isNotNull())
    return first_row_per_key(listings, ["location_id"], _latest_first_order()).select(
        "location_id", *SITE_ATTRIBUTES
    )


def filter_permanent_sites(
    sites: DataFrame, excluded_terms: Iterable[str]
) -> DataFrame:
    """Drop sites whose name contains any excluded term as a substring. Sites with a null name are kept."""
    return sites.where(~contains_any(col("location_name"), excluded_terms))


def build_sensor_catalogue(decoded: DataFrame) -> DataFrame:
    """Return every PM2.5 sensor with its latest site. Site attributes are null if no bounding box lists the site."""
    sensors = first_row_per_key(
        _get_pm25_listings(decoded), ["sensor_id"], _latest_first_order()
    )
    sensors_with_sites = skew_join(
        sensors, get_current_sites(decoded), ["location_id"], "left"
    )
    return sensors_with_sites.select(
        "sensor_id", "location_id", *SITE_ATTRIBUTES, "unit_hint"
    )


def select_sensors_per_box(
    decoded: DataFrame, boxes: DataFrame, settings: Settings
) -> DataFrame:
    """Select the first PM2.5 sensors in each bounding box, numbered by ``slot`` in the order of the latest lists.

    A sensor with a null ID counts toward the limit but is omitted from the output.
    """
    max_sensors = settings.sensors_per_box
    sites = _filter_latest_lists(extract_sites(decoded), "box_id").join(
        boxes, "box_id", "left_semi"
    )
    sites = filter_permanent_sites(sites, settings.excluded_site_terms)
    sensors = _filter_latest_lists(extract_sensors(decoded), "location_id").where(
        "is_pm25"
    )
    # Apply the limit per site before the join, since sensors beyond it cannot be selected for any box.
    sensors = top_n_per_key(
        sensors, ["location_id"], ["pos"], max_sensors, "place_at_site"
    )
    candidates = skew_join(
        sites,
        sensors.select("location_id", "place_at_site", "sensor_id", "unit_hint"),
        ["location_id"],
    )
    return (
        top_n_per_key(
            candidates, ["box_id"], ["pos", "place_at_site"], max_sensors, "slot"
        )
        .where(col("sensor_id").isNotNull())
        .select(
            "box_id", "slot", "sensor_id", "location_id", *SITE_ATTRIBUTES, "unit_hint"
        )
    )


def get_latest_readings(
    decoded: DataFrame, end_time: datetime, lookback: timedelta
) -> DataFrame:
    """Return each sensor's latest reading in the inclusive lookback window, even if its value is null."""
    end_time = end_time.astimezone(timezone.utc)
    recent = _get_sensor_readings(decoded).where(
        col("datetime_utc").between(end_time - lookback, end_time)
    )
    latest = first_row_per_key(
        recent, ["sensor_id"], [desc("datetime_utc"), *_latest_first_order()]
    )
    return latest.select("sensor_id", "value", "unit", "datetime_utc")


def get_latest_with_fallback(
    sensors: DataFrame, decoded: DataFrame, settings: Settings
) -> DataFrame:
    """Join ``sensors``, which must have ``sensor_id`` and ``location_id``, to each sensor's latest valid reading.

    ``tier`` identifies the source: 1 for the sensor's latest reading in the primary lookback, 2 for its latest
    in the fallback lookback, and 3 for its site's latest record of any age. Only the latest candidate per tier
    is considered, and it must have a value and a timestamp. Sensors with no valid candidate are dropped.
    """
    primary_lookback = timedelta(hours=settings.lookback_hours)
    fallback_lookback = timedelta(days=settings.fallback_days)
    # Both windows end at the run time, so the latest reading in the longer one covers tiers 1 and 2.
    sensor_readings = get_latest_readings(
        decoded, settings.run_time, max(primary_lookback, fallback_lookback)
    )
    sensor_tier = when(
        col("datetime_utc")
        >= settings.run_time.astimezone(timezone.utc) - primary_lookback,
        1,
    ).otherwise(2)

    first_records = extract_readings(decoded).where(
        (col("kind") == SITE_READINGS) & (col("pos") == 0)
    )
    site_readings = first_row_per_key(
        first_records, ["location_id"], _latest_first_order()
    ).where("is_pm25")

    def select_candidates(
        readings: DataFrame, join_key: str, tier: Column, output_col: str
    ) -> DataFrame:
        reading = struct(tier.alias("tier"), "value", "unit", "datetime_utc")
        return readings.dropna(subset=["value", "datetime_utc"]).select(
            join_key, reading.alias(output_col)
        )

    with_sensor_reading = skew_join(
        sensors,
        select_candidates(sensor_readings, "sensor_id", sensor_tier, "own"),
        ["sensor_id"],
        "left",
    )
    return (
        skew_join(
            with_sensor_reading,
            select_candidates(site_readings, "location_id", lit(3), "of_site"),
            ["location_id"],
            "left",
        )
        .withColumn("reading", coalesce("own", "of_site"))
        .where(col("reading").isNotNull())
        .select(*sensors.columns, "reading.*")
    )


def get_sensor_site_pairs(decoded: DataFrame) -> DataFrame:
    """Return the distinct ``(sensor_id, location_id)`` pairs across all PM2.5 sensor listings."""
    return _get_pm25_listings(decoded).select("sensor_id", "location_id").distinct()


def build_nightly_batch(
    decoded: DataFrame, boxes: DataFrame, settings: Settings
) -> DataFrame:
    """Build the nightly batch: the latest reading per selected sensor, deduplicated across overlapping boxes."""
    selected_sensors = first_row_per_key(
        select_sensors_per_box(decoded, boxes, settings),
        ["sensor_id", "location_id"],
        ["box_id", "slot"],
    )
    return _to_raw_schema(get_latest_with_fallback(selected_sensors, decoded, settings))


def get_complete_readings(decoded: DataFrame) -> DataFrame:
    """Return readings from per-sensor requests with a non-null sensor ID, value and timestamp. Zeros are kept."""
    return _get_sensor_readings(decoded).dropna(subset=["value", "datetime_utc"])


def build_backfill_batch(decoded: DataFrame) -> DataFrame:
    """Build the backfill batch: the latest version of every reading from a catalogued sensor."""
    deduplicated = first_row_per_key(
        get_complete_readings(decoded),
        ["sensor_id", "datetime_utc"],
        _latest_first_order(),
    )
    return _to_raw_schema(
        skew_join(
            deduplicated.drop("location_id"),
            build_sensor_catalogue(decoded),
            ["sensor_id"],
        )
    )


def find_unknown_sensors(decoded: DataFrame) -> DataFrame:
    """Return the sensors that ``build_backfill_batch`` excludes, with their reading counts and time ranges.

    ``reason`` is "not_pm25" if a site lists the sensor for another pollutant, and "unlisted" otherwise.
    Readings with a null sensor ID are grouped into one row.
    """
    readings = (
        extract_readings(decoded)
        .where(col("kind") == SENSOR_READINGS)
        .dropna(subset=["value", "datetime_utc"])
    )
    timestamp = col("datetime_utc")
    aggregations = {
        "n_readings": count("*"),
        "first_reading": F.min(timestamp),
        "last_reading": F.max(timestamp),
    }
    sensor_stats = readings.groupBy("sensor_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    listings = extract_sensors(decoded).dropna(subset=["sensor_id", "location_id"])
    listed_sensors = listings.groupBy("sensor_id").agg(
        bool_or("is_pm25").alias("is_pm25")
    )
    reason = (
        when(col("is_pm25").isNull(), "unlisted").otherwise("not_pm25").alias("reason")
    )
    return (
        sensor_stats.join(listed_sensors, "sensor_id", "left")
        .where("is_pm25 IS NOT TRUE")
        .select("sensor_id", reason, *aggregations)
    )


def _latest_first_order() -> list[Column]:
    return [desc("fetched_at"), desc("payload_id"), asc("pos")]


def _filter_latest_lists(elements: DataFrame, key_col: str) -> DataFrame:
    """Keep the elements of the latest non-empty list for each key."""
    return top_ranked_per_key(
        elements, [key_col], [desc("fetched_at"), desc("payload_id")]
    )


def _get_pm25_listings(decoded: DataFrame) -> DataFrame:
    return (
        extract_sensors(decoded)
        .where("is_pm25")
        .dropna(subset=["sensor_id", "location_id"])
    )


def _get_sensor_readings(decoded: DataFrame) -> DataFrame:
    return extract_readings(decoded).where(
        (col("kind") == SENSOR_READINGS) & col("sensor_id").isNotNull()
    )


def _to_raw_schema(readings: DataFrame) -> DataFrame:
    return readings.withColumn("unit", coalesce("unit", "unit_hint")).select(
        *schemas.PM25_RAW.names
    )
