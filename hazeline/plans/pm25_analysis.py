"""Statistics on the stored PM2.5 readings.

Every function first reduces the readings to one row per site and day or hour. That aggregate is partial
before its shuffle, and leaves even the busiest site no more rows than the calendar has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    date_add,
    desc_nulls_last,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    row_number,
    sequence,
    trunc,
    unix_date,
    unix_seconds,
    when,
    year,
)

from hazeline.functions.times import hour_start, count_periods, utc_date
from hazeline.operators.frames import skew_join, union_by_name
from hazeline.operators.numbering import add_row_numbers
from hazeline.operators.ranking import top_n_per_key
from hazeline.operators.runs import find_date_islands

# The 24-hour limit for PM2.5, in µg/m³.
DAILY_LIMIT = 35.0


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """The readings with a site, a time and a value of 0 or more. Negative values are instrument codes."""
    return readings.dropna(subset=["location_id", "datetime_utc"]).where(
        col("value") >= 0
    )


def site_day_levels(readings: DataFrame) -> DataFrame:
    """``(location_id, day, level)``: each site's mean usable value per UTC date."""
    by_day = filter_valid_readings(readings).groupBy(
        "location_id", utc_date("datetime_utc").alias("day")
    )
    return by_day.agg(avg("value").alias("level"))


def find_exceedance_days(readings: DataFrame, limit: float = DAILY_LIMIT) -> DataFrame:
    """The site-days whose level is above the limit."""
    return site_day_levels(readings).where(_round_mean("level") > limit)


def find_exceedance_episodes(
    readings: DataFrame, limit: float = DAILY_LIMIT
) -> DataFrame:
    """Each site's runs of consecutive days above the limit, with their peak and mean level."""
    ordinal = row_number().over(Window.partitionBy("location_id").orderBy("day"))
    return (
        find_exceedance_days(readings, limit)
        .withColumn("episode", unix_date("day") - ordinal)
        .groupBy("location_id", "episode")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            count("*").alias("n_days"),
            F.max("level").alias("peak_level"),
            avg("level").alias("mean_level"),
        )
        .drop("episode")
    )


def rank_most_polluted_sites(readings: DataFrame, per_month: int = 10) -> DataFrame:
    """Each month's sites with the highest mean daily level. Ties go to the lowest id."""
    monthly = (
        site_day_levels(readings)
        .groupBy(trunc("day", "month").alias("month_start"), "location_id")
        .agg(count("*").alias("n_days"), avg("level").alias("pm25_avg"))
    )
    order = [_round_mean("pm25_avg").desc(), "location_id"]
    top = top_n_per_key(monthly, ["month_start"], order, per_month, "site_rank")
    return top.select("month_start", "site_rank", "location_id", "n_days", "pm25_avg")


def compute_rolling_24h_mean(readings: DataFrame) -> DataFrame:
    """Each site's hourly means, and their mean over the 24 clock hours up to each. Silent hours don't count."""
    last_day = (
        Window.partitionBy("location_id")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-23 * 3600, 0)
    )
    return (
        filter_valid_readings(readings)
        .groupBy("location_id", hour_start("datetime_utc").alias("hour_start"))
        .agg(avg("value").alias("pm25_hour"))
        .withColumns(
            {
                "n_hours": count("*").over(last_day),
                "pm25_24h": avg("pm25_hour").over(last_day),
            }
        )
    )


def compute_sensor_bias(readings: DataFrame) -> DataFrame:
    """How far each sensor's daily level lies from the mean of the other sensors at its site.

    The others' mean is the site's total less the sensor's own level, so sensors are never paired.
    """
    levels = (
        filter_valid_readings(readings)
        .where(col("sensor_id").isNotNull())
        .groupBy("location_id", utc_date("datetime_utc").alias("day"), "sensor_id")
        .agg(avg("value").alias("level"))
        # The look-up puts this filter on the totals. With it on both sides, they share one scan and shuffle.
        .dropna(subset=["location_id", "day"])
    )
    totals = levels.groupBy("location_id", "day").agg(
        F.sum("level").alias("total"), count("*").alias("sensors")
    )
    difference = col("level") - (col("total") - col("level")) / (col("sensors") - 1)
    return (
        skew_join(levels, totals.where("sensors > 1"), ["location_id", "day"])
        .groupBy("location_id", "sensor_id")
        .agg(
            count("*").alias("n_days"),
            avg(difference).alias("bias"),
            avg(F.abs(difference)).alias("mean_abs_diff"),
        )
    )


def find_sensor_active_periods(readings: DataFrame) -> DataFrame:
    """Each sensor's unbroken runs of UTC dates with a reading, whatever its value."""
    runs = find_date_islands(
        readings.dropna(subset=["sensor_id", "datetime_utc"]),
        "sensor_id",
        utc_date("datetime_utc"),
    )
    return runs.withColumn("n_days", count_periods("start_date", "end_date"))


def number_readings_by_recency(readings: DataFrame) -> DataFrame:
    """All readings numbered by ``row_no`` from newest to oldest, then by sensor, site and value; nulls last."""
    order = [
        desc_nulls_last("datetime_utc"),
        *map(asc_nulls_last, ("sensor_id", "location_id", "value")),
    ]
    return add_row_numbers(
        readings.select("datetime_utc", "sensor_id", "location_id", "value"),
        order,
        "row_no",
    )


def estimate_yearly_quantiles(
    readings: DataFrame, sketch_size: int = 1000
) -> DataFrame:
    """Estimates of the median, 90th and 98th percentile per year and site, and per year under a null site.

    The sites' KLL sketches are merged into the year's, so the readings are scanned once. The default
    size keeps the error in rank near 0.3%.
    """
    per_site = (
        filter_valid_readings(readings)
        .groupBy(year(utc_date("datetime_utc")).alias("year"), "location_id")
        .agg(
            count("*").alias("n_values"),
            kll_sketch_agg_double("value", sketch_size).alias("sketch"),
        )
    )
    per_year = per_site.groupBy("year").agg(
        F.sum("n_values").alias("n_values"),
        kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
    )
    shares = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
    return (
        union_by_name([per_site, per_year])
        .withColumn(
            "estimates",
            kll_sketch_get_quantile_double("sketch", lit(list(shares.values()))),
        )
        .select(
            "year",
            "location_id",
            "n_values",
            *(col("estimates")[i].alias(n) for i, n in enumerate(shares)),
        )
    )


def estimate_active_sensors(readings: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimates of the distinct sensors and sites reporting on each UTC date and in the 30 days up to it.

    Each day's HyperLogLog sketches, not its readings, are handed on to the 29 days after it. The default
    precision gives a standard error of 0.8%.
    """
    ids = {"sensors": "sensor_id", "sites": "location_id"}
    daily = (
        readings.where(col("datetime_utc").isNotNull())
        .groupBy(utc_date("datetime_utc").alias("day"))
        .agg(
            count("*").alias("n"),
            *(hll_sketch_agg(ids[name], precision_bits).alias(name) for name in ids),
        )
    )

    def on_the_day(figure: Column) -> Column:
        return F.max(when(col("age") == 0, figure))

    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(29))))
        .groupBy(date_add("day", col("age")).alias("measurement_date"))
        .agg(
            on_the_day(col("n")).alias("n_readings"),
            *(
                on_the_day(hll_sketch_estimate(name)).alias(f"{name}_day")
                for name in ids
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_30d")
                for name in ids
            ),
        )
        .where(col("n_readings").isNotNull())
    )


def _round_mean(mean: str) -> Column:
    """A mean to six decimals, so that the order of summation can't decide a comparison."""
    return F.round(mean, 6)
