"""Analytical queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.plans import flu_analysis, places, pm25_analysis, weather_analysis
from hazeline.plans.models import Models
from hazeline.queries.snapshot import SNAPSHOT_SETTINGS
from hazeline.settings import Settings
from hazeline.sources import flu
from hazeline.sources.inputs import Inputs


def readings_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all stored readings by descending timestamp, with nulls last."""
    return pm25_analysis.number_readings_by_recency(Inputs(spark, data_dir)["pm25_raw"])


def day_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive reporting days for each sensor."""
    return pm25_analysis.find_sensor_active_periods(Inputs(spark, data_dir)["pm25_raw"])


def pm25_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly PM2.5 and its trailing 24-hour mean for each site."""
    return pm25_analysis.compute_rolling_24h_mean(Inputs(spark, data_dir)["pm25_raw"])


def pm25_exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive days on which each site exceeded the daily PM2.5 limit."""
    return pm25_analysis.find_exceedance_episodes(Inputs(spark, data_dir)["pm25_raw"])


def top_polluted_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sites with the highest PM2.5 in each month."""
    return pm25_analysis.rank_most_polluted_sites(Inputs(spark, data_dir)["pm25_raw"])


def colocated_sensor_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor with the others at its site to identify sensors that bias the site mean."""
    return pm25_analysis.compute_sensor_bias(Inputs(spark, data_dir)["pm25_raw"])


def approx_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly median and upper percentiles of PM2.5, per site and across all sites."""
    return pm25_analysis.estimate_yearly_quantiles(Inputs(spark, data_dir)["pm25_raw"])


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting sensors and sites, per day and over the trailing 30 days."""
    return pm25_analysis.estimate_active_sensors(Inputs(spark, data_dir)["pm25_raw"])


def site_nearest_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's nearest weather point within 25 km, along with that point's region."""
    inputs = Inputs(spark, data_dir)
    return places.find_nearest_points(inputs["pm25_raw"], inputs["weather_points"])


def pm25_nearest_weather(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Join each site's PM2.5 per local date with the temperatures at its nearest weather point."""
    inputs = Inputs(spark, data_dir)
    nearest_points = site_nearest_point(spark, data_dir)
    return places.join_daily_pm25_with_weather(
        inputs["pm25_raw"], nearest_points, inputs["weather_raw"], settings.weather_zone
    )


def pm25_temperature_fit(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Fit a linear regression of daily PM2.5 on local temperature for each site."""
    return places.fit_temperature_regressions(
        pm25_nearest_weather(spark, data_dir, settings)
    )


def region_week_panel(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Build a panel of flu, temperature and PM2.5 metrics by region and week."""
    models = Models(spark, Inputs(spark, data_dir), settings)
    return places.build_region_week_panel(
        models["flu_weather"], models["pm25_raw"], site_nearest_point(spark, data_dir)
    )


def flu_exposure_model(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Regress flu activity on the prior week's temperature and PM2.5, controlling for region and shared seasonality."""
    return flu_analysis.fit_exposure_model(region_week_panel(spark, data_dir, settings))


def site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each site's name and coordinates, with a validity period for each version."""
    return places.build_site_history(Inputs(spark, data_dir)["pm25_raw"])


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites that are close enough to be likely duplicates of one location under different IDs."""
    return places.cluster_sites(Inputs(spark, data_dir)["pm25_raw"])


def pollution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pollution events and track them over time across neighbouring sites."""
    return places.detect_pollution_events(Inputs(spark, data_dir)["pm25_raw"])


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies relative to each point's average for that calendar month."""
    return weather_analysis.compute_temperature_anomalies(
        Inputs(spark, data_dir)["weather_raw"]
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous daily temperature series for each point, with missing values interpolated."""
    return weather_analysis.interpolate_missing_days(
        Inputs(spark, data_dir)["weather_raw"]
    )


def flu_weather_sunday_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join weekly flu data for the configured regions with temperatures, using Sunday-start reporting weeks."""
    inputs = Inputs(spark, data_dir)
    return flu_analysis.join_sunday_week_weather(
        _read_configured_flu(inputs), inputs["weather_raw"]
    )


def flu_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lagged flu and temperature features and a next-week target for each configured region and week."""
    inputs = Inputs(spark, data_dir)
    return flu_analysis.build_forecast_features(
        _read_configured_flu(inputs), inputs["weather_raw"]
    )


def flu_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each region's flu activity and temperature at lags of zero to eight weeks."""
    inputs = Inputs(spark, data_dir)
    return flu_analysis.compute_lag_correlations(
        inputs["flu_raw"], inputs["weather_raw"]
    )


def flu_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each week's flu metrics between successive releases."""
    return flu_analysis.build_revision_history(
        flu.valid_records(flu.decode(Inputs(spark, data_dir)["flu_payloads"]))
    )


def flu_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each region's flu seasons, including the peak and the pooled share of visits."""
    return flu_analysis.summarize_seasons(Inputs(spark, data_dir)["flu_raw"])


def _read_configured_flu(inputs: Inputs) -> DataFrame:
    return flu_analysis.filter_configured_regions(
        inputs["flu_raw"], inputs["flu_regions"]
    )
