"""Prepare stored readings for aggregation by normalizing units and flagging invalid values and spikes."""

from __future__ import annotations

from datetime import timedelta
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    first,
    floor,
    greatest,
    isnull,
    lit,
    percentile,
    sequence,
    try_element_at,
    unix_micros,
    when,
)

from hazeline.operators.frames import skew_join, union_by_name

# Conversion factors to micrograms per cubic metre. The first two keys differ: micro sign versus Greek mu.
UNIT_FACTORS = {"\u00b5g/m³": 1, "\u03bcg/m³": 1, "ug/m3": 1, "mg/m³": 1000}

SPIKE_LIMIT = 200.0
MEDIAN_WINDOW_RADIUS = timedelta(hours=72)

# Skew threshold: a series with more readings than this in any time bucket is pre-aggregated before the shuffle.
CROWDED_STRETCH = 20_000

_SERIES_KEY = ["sensor_id", "location_id"]
_READING_KEY = [*_SERIES_KEY, "datetime_utc"]


def screen(
    readings: DataFrame,
    spike_limit: float = SPIKE_LIMIT,
    radius: timedelta = MEDIAN_WINDOW_RADIUS,
) -> DataFrame:
    """Add ``pm25`` in µg/m³, the series' ``local_median`` within ``radius``, and a ``status`` to each reading.

    The status is the first match among "incomplete", "unknown_unit", "negative", "spike" and "ok". A null
    unit defaults to µg/m³. Readings with one of the first three statuses get a null median and are excluded
    from all other medians. A spike exceeds its median by more than ``spike_limit``.
    """
    factors = create_map(*map(lit, chain.from_iterable(UNIT_FACTORS.items())))
    pm25 = col("value") * when(isnull("unit"), 1).otherwise(
        try_element_at(factors, "unit")
    )
    error = (
        when(greatest(*map(isnull, [*_READING_KEY, "value"])), "incomplete")
        .when(pm25.isNull(), "unknown_unit")
        .when(pm25 < 0, "negative")
    )
    radius_micros = radius // timedelta(microseconds=1)
    valid_readings = readings.where(error.isNull())
    bucket_counts = valid_readings.groupBy(
        *_SERIES_KEY, _time_bucket(radius_micros)
    ).count()
    # Safe to broadcast: at most one row per CROWDED_STRETCH readings.
    skewed_keys = broadcast(
        bucket_counts.where(col("count") > CROWDED_STRETCH).select(*_SERIES_KEY)
    )

    non_skewed = _with_rolling_median(
        valid_readings.join(skewed_keys, _SERIES_KEY, "left_anti"),
        pm25,
        lit(1),
        radius_micros,
    )
    # For skewed series, collapse duplicates into one weighted row before the shuffle, then join the medians back.
    skewed = valid_readings.join(skewed_keys, _SERIES_KEY, "left_semi")
    weighted = _with_rolling_median(
        skewed.groupBy(*_READING_KEY, "value", "unit").count(),
        pm25,
        col("count"),
        radius_micros,
    )
    medians = weighted.groupBy(*_READING_KEY).agg(
        first("local_median").alias("local_median")
    )
    combined = union_by_name(
        [
            non_skewed,
            skew_join(skewed, medians, _READING_KEY, "left"),
            readings.where(error.isNotNull()),
        ]
    )

    is_spike = F.round(pm25 - col("local_median"), 6) > spike_limit
    status = coalesce(error, when(is_spike, "spike").otherwise("ok"))
    return combined.select(
        *readings.columns, pm25.alias("pm25"), "local_median", status.alias("status")
    )


def _with_rolling_median(
    readings: DataFrame, pm25: Column, weight: Column, radius_micros: int
) -> DataFrame:
    """Add ``local_median``, the exact centred rolling median per sensor and site.

    Each series is partitioned into time buckets, padded with rows from the adjacent buckets, so that no task
    has to hold an entire long series.
    """
    window = (
        Window.partitionBy(*_SERIES_KEY, "stretch")
        .orderBy(unix_micros("datetime_utc"))
        .rangeBetween(-radius_micros, radius_micros)
    )
    return (
        readings.withColumn(
            "stretch",
            explode(
                sequence(
                    _time_bucket(radius_micros, -radius_micros),
                    _time_bucket(radius_micros, radius_micros),
                )
            ),
        )
        # Repartition explicitly; the window's implicit shuffle would also include its derived input columns.
        .repartition(*_SERIES_KEY, "stretch")
        # Adding 0.0 normalizes -0.0 to 0.0.
        .withColumn("local_median", percentile(pm25 + 0.0, 0.5, weight).over(window))
        .where(col("stretch") == _time_bucket(radius_micros))
        .drop("stretch")
    )


def _time_bucket(radius_micros: int, offset_micros: int = 0) -> Column:
    """Return the time bucket index of a row's timestamp shifted by ``offset_micros``."""
    return floor(
        (unix_micros("datetime_utc") + offset_micros) / (20 * max(radius_micros, 1))
    )
