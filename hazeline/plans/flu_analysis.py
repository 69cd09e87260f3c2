"""Time-series analysis of the flu data. Each region has at most one stored row per week, which bounds window sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    date_add,
    date_sub,
    dayofweek,
    explode,
    first,
    floor,
    lead,
    lit,
    log,
    lower,
    map_from_arrays,
    max_by,
    min_by,
    posexplode,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from hazeline.functions.numbers import has_variance
from hazeline.functions.weeks import iso_week_start, week_key, week_sunday
from hazeline.operators.fixed_effects import fit_two_way_fixed_effects
from hazeline.operators.frames import union_by_name
from hazeline.plans.batches import last_landed, last_released, deduplicate_by_key
from hazeline.sources.flu import listed_regions
from hazeline.sources.scratch import checkpointed

# A flu season starts in this ISO week.
SEASON_START_WEEK = 40


def valid_wili() -> Column:
    """Return ``wili`` with negative values set to null, since the feed uses them to mark suppressed values."""
    return when(col("wili") >= 0, col("wili"))


def filter_configured_regions(flu: DataFrame, regions: DataFrame) -> DataFrame:
    """Keep the stored rows whose region exactly matches a normalized configured region."""
    return flu.join(listed_regions(regions), "region", "left_semi")


def compute_weekly_temperatures(weather: DataFrame) -> DataFrame:
    """Return ``(region, week_start, temperature)``, averaging each region's non-null point-days per ISO week."""
    return (
        weather.where(col("temp_mean").isNotNull())
        .groupBy(
            lower("region_label").alias("region"),
            iso_week_start("date").alias("week_start"),
        )
        .agg(avg("temp_mean").alias("temperature"))
    )


def get_latest_releases(records: DataFrame, undated_wins: bool = True) -> DataFrame:
    """Return the latest release and the number of landed records for each region and week."""
    release_struct = struct(
        "week_start",
        "wili",
        "ili",
        "num_ili",
        "num_patients",
        "release_date",
        "payload_id",
    )
    return (
        records.groupBy("region", "epiweek")
        .agg(
            max_by(release_struct, last_released(undated_wins)).alias("winner"),
            count("*").alias("n_records"),
        )
        .select("region", "epiweek", "winner.*", "n_records")
    )


def build_revision_history(records: DataFrame) -> DataFrame:
    """Return each dated release per region and week, with its version, ``valid_to`` date and change in ``wili``."""
    dated_records = records.where(col("release_date").isNotNull())
    release_window = Window.partitionBy("region", "epiweek").orderBy("release_date")
    return deduplicate_by_key(
        dated_records, ["region", "epiweek", "release_date"], last_landed()
    ).select(
        "region",
        "epiweek",
        "release_date",
        row_number().over(release_window).alias("version"),
        lead("release_date").over(release_window).alias("valid_to"),
        "wili",
        "num_ili",
        (col("wili") - F.lag("wili").over(release_window)).alias("wili_change"),
    )


def summarize_seasons(flu: DataFrame) -> DataFrame:
    """Compute the peak and pooled ILI percentage per region and season. Seasons are labelled by start year."""
    season = floor((col("epiweek") - SEASON_START_WEEK) / 100).cast("int")
    has_valid_counts = (col("num_ili") >= 0) & (col("num_patients") > 0)
    ili_visits, total_visits = (
        F.sum(when(has_valid_counts, col(name).cast("double")))
        for name in ("num_ili", "num_patients")
    )
    highest_then_earliest = when(
        valid_wili().isNotNull(), struct(-col("wili"), "epiweek")
    )
    return flu.groupBy("region", season.alias("season")).agg(
        count("*").alias("n_weeks"),
        min_by("epiweek", highest_then_earliest).alias("peak_epiweek"),
        F.max(valid_wili()).alias("peak_wili"),
        (100 * ili_visits / total_visits).alias("pooled_ili"),
    )


def join_sunday_week_weather(flu: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join flu rows to weekly average temperatures, using the Sunday-start weeks of disease reporting."""
    sunday = date_sub("date", dayofweek("date") - 1)
    weekly_weather = weather.groupBy(
        lower("region_label").alias("region"), sunday.alias("sunday")
    ).agg(
        *(
            avg(name).alias(f"{name}_epiwk")
            for name in ("temp_mean", "temp_max", "temp_min")
        )
    )
    flu_weeks = flu.select(
        "region", "epiweek", week_sunday(col("epiweek")).alias("sunday"), "wili"
    )
    return flu_weeks.join(weekly_weather, ["region", "sunday"], "left").select(
        *flu_weeks.columns, *weekly_weather.columns[2:]
    )


def week_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-region range window between two calendar-week offsets. Missing weeks don't shift the frame."""
    return (
        Window.partitionBy("region")
        .orderBy(unix_date("week_start"))
        .rangeBetween(7 * start_offset, 7 * end_offset)
    )


def build_forecast_features(flu: DataFrame, weather: DataFrame) -> DataFrame:
    """Build lagged flu and temperature features for each flu row, with next week's ``wili`` as the target."""
    lagged_temperatures = compute_weekly_temperatures(weather).withColumn(
        "week_start", date_add("week_start", 7)
    )

    def avg_wili(start_offset: int, end_offset: int) -> Column:
        return avg("wili").over(week_range_window(start_offset, end_offset))

    return (
        flu.select("region", "epiweek", "week_start", valid_wili().alias("wili"))
        .join(lagged_temperatures, ["region", "week_start"], "left")
        .select(
            "region",
            "epiweek",
            "wili",
            *(avg_wili(-lag, -lag).alias(f"wili_lag{lag}") for lag in (1, 2, 52)),
            avg_wili(-3, 0).alias("wili_mean4"),
            col("temperature").alias("temp_lag1"),
            week_key(date_add("week_start", 7)).alias("next_epiweek"),
            avg_wili(1, 1).alias("wili_next"),
        )
    )


def compute_lag_correlations(
    flu: DataFrame, weather: DataFrame, max_lag_weeks: int = 8
) -> DataFrame:
    """Compute the Pearson correlation between ``wili`` and lagged temperature, per region and lag in weeks.

    Lags with fewer than three pairs are dropped. The correlation is null if either series is constant.
    """
    # Compute all lags in one window over both feeds, so rows are only exploded after the last large shuffle.
    weeks = union_by_name(
        [
            flu.select("region", "week_start", valid_wili().alias("wili")),
            compute_weekly_temperatures(weather),
        ]
    )
    temperature_lags = array(
        *(
            F.max("temperature").over(week_range_window(-lag, -lag))
            for lag in range(max_lag_weeks + 1)
        )
    )
    pairs = (
        weeks.withColumn("by_lag", temperature_lags)
        .select(
            "region", "wili", posexplode("by_lag").alias("lag_weeks", "temperature")
        )
        .dropna()
    )
    # ``corr`` would raise an error on a constant series.
    pearson = try_divide(
        covar_pop("wili", "temperature"), stddev_pop("wili") * stddev_pop("temperature")
    )
    correlation = when(has_variance("wili") & has_variance("temperature"), pearson)
    return (
        pairs.groupBy("region", "lag_weeks")
        .agg(count("*").alias("n_pairs"), correlation.alias("correlation"))
        .where(col("n_pairs") >= 3)
    )


def fit_exposure_model(panel: DataFrame) -> DataFrame:
    """Regress log ``wili`` on the previous week's temperature and PM2.5 across all regions.

    Region and week fixed effects absorb regional baselines and shared seasonality.
    Returns one row per ``term``. The ``coefficient`` is null unless both terms are identifiable.
    """
    terms = {"temp_lag1": "temp_mean_epiwk", "pm25_lag1": "pm25_avg"}
    # Each region has at most one row per week, so the number of weeks bounds the window partition size.
    previous_week_window = (
        Window.partitionBy("region")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    lags = (
        first(column).over(previous_week_window).alias(term)
        for term, column in terms.items()
    )
    observations = checkpointed(
        panel.select("region", "epiweek", log("wili").alias("log_wili"), *lags).dropna()
    )
    coefficients = fit_two_way_fixed_effects(
        observations, "region", "epiweek", "log_wili", list(terms)
    ) or [None] * len(terms)
    sample_sizes = observations.agg(
        count("*"), count_distinct("region"), count_distinct("epiweek")
    )
    term_coefficients = explode(
        map_from_arrays(lit(list(terms)), lit(coefficients).cast("array<double>"))
    )
    return sample_sizes.toDF("n_obs", "n_regions", "n_weeks").select(
        term_coefficients.alias("term", "coefficient"), "*"
    )
