"""Queries that plan API fetches from stored data, coverage gaps and operator backfill requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.functions import weeks
from hazeline.jobs.reporting import Reporter
from hazeline.operators.frames import union_by_name
from hazeline.operators.ranges import explode_dates
from hazeline.operators.runs import find_date_islands
from hazeline.plans import gaps, requests
from hazeline.plans.feeds import FluFeed, RangeFeed, WeatherFeed
from hazeline.queries.snapshot import SNAPSHOT_SETTINGS, create_scratch_warehouse
from hazeline.settings import Settings
from hazeline.sources.inputs import Inputs
from hazeline.sources.scratch import checkpointed


def missing_days(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the dates with no stored row for each configured weather point."""
    inputs = Inputs(spark, data_dir)
    return explode_dates(
        gaps.find_missing_day_ranges(
            inputs["weather_points"], inputs["weather_raw"], settings.days()
        ),
        "date",
    )


def missing_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the weeks with no stored row for each configured flu region."""
    inputs = Inputs(spark, data_dir)
    return _explode_weeks(
        gaps.find_missing_week_ranges(
            inputs["flu_regions"], inputs["flu_raw"], settings.weeks()
        )
    )


def loaded_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return each region's distinct stored weeks within the period covered by the nightly job."""
    period = settings.weeks()
    stored_df = Inputs(spark, data_dir)["flu_raw"].where(
        col("week_start").between(period.start, period.end)
    )
    return stored_df.select("region", "epiweek").distinct()


def week_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive stored weeks for each region."""
    return gaps.to_week_key_ranges(
        find_date_islands(
            Inputs(spark, data_dir)["flu_raw"], "region", "week_start", step_days=7
        )
    )


def weather_gap_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the missing date ranges to fetch for each weather point, split at calendar month boundaries."""
    inputs = Inputs(spark, data_dir)
    return WeatherFeed(inputs).gap_ranges(inputs["weather_raw"], settings)


def flu_gap_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the missing week ranges to fetch for each flu region, split into chunks of bounded length."""
    inputs = Inputs(spark, data_dir)
    return FluFeed(inputs).gap_ranges(inputs["flu_raw"], settings)


def failed_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the missing weather and flu ranges that have no successful response and need to be retried."""
    return union_by_name(
        feed.failed_ranges(ranges, feed.classify(payloads))
        for feed, ranges, payloads in _build_feed_plans(spark, data_dir, settings)
    )


def ingest_summary(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Summarize what the nightly weather and flu jobs would plan and load, per entity and in total."""

    def summarize_feed(
        feed: RangeFeed, ranges: DataFrame, payloads: DataFrame
    ) -> DataFrame:
        ranges = checkpointed(ranges)
        return feed.summary(ranges, feed.gap_fills(feed.decode(payloads), ranges))

    return union_by_name(
        summarize_feed(*plan) for plan in _build_feed_plans(spark, data_dir, settings)
    )


def resolve_ranges(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Resolve each operator-entered backfill request to an inclusive date range or a validation error."""
    return _load_resolved_requests(spark, data_dir, settings).drop("max_weeks")


def month_windows(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Split valid weather requests into one fetch window per calendar month."""
    return requests.split_into_month_windows(
        _load_resolved_requests(spark, data_dir, settings)
    )


def week_chunks(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Split valid flu requests into chunks of weeks, and write rejected requests to a report."""
    resolved_requests = _load_resolved_requests(spark, data_dir, settings)
    reporter = Reporter(
        "plan_backfills", create_scratch_warehouse(Inputs(spark, data_dir)), settings
    )
    reporter.write(
        "refused_requests", requests.get_rejected_requests(resolved_requests)
    )
    return requests.split_into_week_chunks(resolved_requests, settings.weeks_per_chunk)


def day_spine(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Explode each valid weather request into one row per day."""
    weather_requests = requests.filter_valid_requests(
        _load_resolved_requests(spark, data_dir, settings), "weather"
    )
    return explode_dates(weather_requests.drop("feed", "max_weeks"), "date")


def week_spine(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Explode each valid flu request into one row per week."""
    return _explode_weeks(
        requests.filter_valid_requests(
            _load_resolved_requests(spark, data_dir, settings), "flu"
        ).drop("feed", "max_weeks")
    )


def scan_key_range(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the dates already stored for each valid weather request's point and date range."""
    weather_requests = requests.filter_valid_requests(
        _load_resolved_requests(spark, data_dir, settings), "weather"
    )
    return requests.get_stored_dates(
        weather_requests, Inputs(spark, data_dir)["weather_raw"], "point_id", "date"
    )


def request_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Compute how much of each valid request's range is already stored."""
    inputs = Inputs(spark, data_dir)
    resolved_requests = _load_resolved_requests(spark, data_dir, settings)
    weather_coverage = requests.compute_coverage(
        requests.filter_valid_requests(resolved_requests, "weather"),
        inputs["weather_raw"],
        "point_id",
        "date",
    )
    flu_coverage = requests.compute_coverage(
        requests.filter_valid_requests(resolved_requests, "flu"),
        inputs["flu_raw"],
        "region",
        "week_start",
        7,
    )
    return union_by_name([weather_coverage, flu_coverage])


def week_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point, date and ISO week key of each stored weather row."""
    return Inputs(spark, data_dir)["weather_raw"].select(
        "point_id", "date", weeks.week_key("date").alias("epiweek")
    )


def week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legacy flu row's recorded start date and the Monday of its ISO week (null for invalid weeks)."""
    monday = weeks.week_monday(col("epiweek")).alias("week_start")
    return Inputs(spark, data_dir)["flu_legacy"].select(
        "region", "epiweek", "week_start_date", monday
    )


def week_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored flu week with the keys of the previous week, the next week and the week 52 weeks earlier."""
    week_offsets = {"previous_epiweek": -1, "next_epiweek": 1, "year_ago_epiweek": -52}
    shifted_columns = (
        weeks.shift_weeks(col("epiweek"), offset).alias(name)
        for name, offset in week_offsets.items()
    )
    return Inputs(spark, data_dir)["flu_raw"].select(
        "region", "epiweek", *shifted_columns
    )


def _build_feed_plans(
    spark: SparkSession, data_dir: str, settings: Settings
) -> list[tuple[RangeFeed, DataFrame, DataFrame]]:
    """Return a ``(feed, planned ranges, landed responses)`` tuple for each of the weather and flu feeds."""
    inputs = Inputs(spark, data_dir)
    return [
        (
            feed,
            feed.gap_ranges(inputs[feed.spec.name], settings),
            inputs[f"{feed.name}_payloads"],
        )
        for feed in (WeatherFeed(inputs), FluFeed(inputs))
    ]


def _load_resolved_requests(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return requests.resolve_requests(
        Inputs(spark, data_dir)["backfill_requests"], settings.today
    )


def _explode_weeks(ranges: DataFrame) -> DataFrame:
    return explode_dates(ranges, "week_start", step_days=7).withColumn(
        "epiweek", weeks.week_key("week_start")
    )
