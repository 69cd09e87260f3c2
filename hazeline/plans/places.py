"""Geospatial analyses of air-quality sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    desc,
    lag,
    lead,
    lower,
    regr_intercept,
    regr_slope,
    row_number,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from hazeline.functions.geo import to_cartesian
from hazeline.functions.numbers import has_variance
from hazeline.functions.times import local_date, utc_date
from hazeline.functions.weeks import week_key
from hazeline.operators.frames import skew_join
from hazeline.operators.proximity import cluster_by_distance, find_nearest_within
from hazeline.operators.ranking import first_row_per_key
from hazeline.plans.pm25_analysis import (
    DAILY_LIMIT,
    find_exceedance_days,
    site_day_levels,
    filter_valid_readings,
)
from hazeline.sources.scratch import checkpointed
from hazeline.sources.weather import deduplicate_points


def get_latest_site_positions(readings: DataFrame) -> DataFrame:
    """Return each site's latest valid latitude and longitude, with the Cartesian equivalent in ``point``.

    The result is checkpointed because it has only one row per site and every caller reuses it.
    """
    positions = (
        readings.dropna(subset=["location_id", "datetime_utc"])
        .where(col("latitude").between(-90, 90) & col("longitude").between(-180, 180))
        .groupBy("location_id", "latitude", "longitude")
        .agg(F.max("datetime_utc").alias("last_seen"))
    )
    latest = first_row_per_key(
        positions,
        ["location_id"],
        [desc(name) for name in ("last_seen", "latitude", "longitude")],
    )
    return checkpointed(
        latest.drop("last_seen").withColumn(
            "point", to_cartesian("latitude", "longitude")
        )
    )


def build_site_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of site names and positions, with ``version``, ``valid_from`` and ``valid_to``.

    Conflicting readings at the same timestamp resolve to the maximum (name, latitude, longitude). Changes are
    detected per month first, so the per-site window only processes those changes and each month's first row.
    """

    def filter_changed_rows(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        previous_state = lag("state").over(
            Window.partitionBy(*partition_cols).orderBy("valid_from")
        )
        return df.withColumn("is_new", ~col("state").eqNullSafe(previous_state)).where(
            "is_new"
        )

    states = (
        readings.dropna(subset=["location_id", "datetime_utc"])
        .groupBy("location_id", col("datetime_utc").alias("valid_from"))
        .agg(F.max(struct("location_name", "latitude", "longitude")).alias("state"))
    )
    versions = filter_changed_rows(
        filter_changed_rows(
            states, "location_id", trunc(utc_date("valid_from"), "month")
        ),
        "location_id",
    )
    site_window = Window.partitionBy("location_id").orderBy("valid_from")
    version = row_number().over(site_window)
    valid_to = lead("valid_from").over(site_window)
    return versions.select(
        "location_id",
        version.alias("version"),
        "state.*",
        "valid_from",
        valid_to.alias("valid_to"),
    )


def find_nearest_points(
    readings: DataFrame, points: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Match each site to the nearest weather point within ``radius_km`` and its region, or nulls if there is none."""
    sites = get_latest_site_positions(readings)
    unique_points = deduplicate_points(points)
    nearest = find_nearest_within(
        sites,
        unique_points.withColumn("point", to_cartesian("lat", "lon")),
        "point_id",
        radius_km,
    )
    regions = unique_points.select("point_id", lower("region_label").alias("region"))
    joined = skew_join(
        sites, skew_join(nearest, regions, ["point_id"]), ["point"], "left"
    )
    return joined.select(
        "location_id", "latitude", "longitude", "point_id", "region", "distance_km"
    )


def join_daily_pm25_with_weather(
    readings: DataFrame, nearest_points: DataFrame, weather: DataFrame, time_zone: str
) -> DataFrame:
    """Join each site's daily mean PM2.5, in the weather feed's ``time_zone``, to its nearest point's temperatures."""
    daily_pm25 = (
        filter_valid_readings(readings)
        .groupBy(
            "location_id", local_date("datetime_utc", time_zone).alias("local_date")
        )
        .agg(count("*").alias("n_readings"), avg("value").alias("pm25_avg"))
    )
    temperature_cols = ("temp_mean", "temp_max", "temp_min")
    daily_weather = weather.select(
        "point_id", col("date").alias("local_date"), *temperature_cols
    )
    return (
        daily_pm25.join(
            nearest_points.select("location_id", "point_id"), "location_id", "left"
        )
        .join(daily_weather, ["point_id", "local_date"], "left")
        .select(*daily_pm25.columns, "point_id", *temperature_cols)
    )


def fit_temperature_regressions(daily_pm25_weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily PM2.5 on temperature for each site.

    Takes the output of ``join_daily_pm25_with_weather``. A site needs at least three days and two distinct
    temperatures. ``r_squared`` is null if its PM2.5 is constant.
    """
    y, x = "pm25_avg", "temp_mean"
    return (
        daily_pm25_weather.where(col(x).isNotNull())
        .groupBy("location_id")
        .agg(
            count("*").alias("n_days"),
            regr_slope(y, x).alias("slope"),
            regr_intercept(y, x).alias("intercept"),
            when(
                has_variance(y),
                try_divide(covar_pop(y, x) ** 2, var_pop(y) * var_pop(x)),
            ).alias("r_squared"),
            (F.min(x) < F.max(x)).alias("has_spread"),
        )
        .where("n_days >= 3 AND has_spread")
        .drop("has_spread")
    )


def build_region_week_panel(
    flu_weather: DataFrame, readings: DataFrame, nearest_points: DataFrame
) -> DataFrame:
    """Join the gold flu model to weekly regional PM2.5, assigning each site to its nearest weather point's region."""
    site_weeks = (
        site_day_levels(readings)
        .groupBy("location_id", week_key("day").alias("epiweek"))
        .agg(count("*").alias("days"), F.sum("level").alias("total"))
    )
    regional_pm25 = (
        site_weeks.join(
            nearest_points.select("location_id", "region").dropna(), "location_id"
        )
        .groupBy("region", "epiweek")
        .agg(
            (F.sum("total") / F.sum("days")).alias("pm25_avg"),
            count("*").alias("n_sites"),
            F.sum("days").alias("n_site_days"),
        )
    )
    flu = flu_weather.select(
        "region", "epiweek", "week_start", "wili", "temp_mean_epiwk"
    )
    return flu.join(regional_pm25, ["region", "epiweek"], "left").fillna(
        0, ["n_sites", "n_site_days"]
    )


def cluster_sites(readings: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Cluster sites into connected components, linking those within ``radius_km``. The lowest site ID is the cluster ID."""
    clustered = cluster_by_distance(get_latest_site_positions(readings), radius_km)
    clusters = clustered.groupBy("cluster").agg(
        F.min("location_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_join(clustered, clusters, ["cluster"]).select(
        "location_id", "cluster_id", "cluster_size"
    )


def detect_pollution_events(
    readings: DataFrame, threshold: float = DAILY_LIMIT, radius_km: float = 10.0
) -> DataFrame:
    """Return one row per pollution event.

    An event is a connected component of site-days above ``threshold``, where two site-days are linked if
    they are within one day and ``radius_km`` of each other.
    """
    positions = get_latest_site_positions(readings).select("location_id", "point")
    exceedances = (
        find_exceedance_days(readings, threshold)
        .join(positions, "location_id")
        .withColumn("step", unix_date("day"))
    )
    per_site = (
        cluster_by_distance(checkpointed(exceedances), radius_km, step="step")
        .groupBy("cluster", "location_id")
        .agg(F.min("day"), F.max("day"), count("*"), F.max("level"))
        .toDF("cluster", "location_id", "first_day", "last_day", "days", "peak")
    )
    return (
        per_site.groupBy("cluster")
        .agg(
            F.min("first_day").alias("start_date"),
            F.min(struct("first_day", "location_id"))["location_id"].alias(
                "first_location_id"
            ),
            F.max("last_day").alias("end_date"),
            count("*").alias("n_sites"),
            F.sum("days").alias("n_site_days"),
            F.max("peak").alias("peak_level"),
        )
        .drop("cluster")
    )
