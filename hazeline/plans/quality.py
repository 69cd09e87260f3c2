"""Data quality assertions for the models and monitoring checks for ingestion."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from hazeline.functions.times import utc_date
from hazeline.functions.weeks import week_key
from hazeline.operators.assertions import (
    AcceptedValues,
    Assertion,
    UniqueCombination,
    count_failures,
    non_negative,
    not_null,
    find_row_violations,
)
from hazeline.operators.frames import prepend_literal_columns, union_by_name
from hazeline.operators.runs import build_date_bitmasks, explode_date_bitmasks
from hazeline.sources import air_quality, flu, weather
from hazeline.sources.inputs import DataFrameProvider


def build_model_assertions(regions: DataFrame) -> dict[str, list[Assertion]]:
    """Return the assertions keyed by model name. ``regions`` contains the configured flu regions."""
    return {
        "pm25_measurements": [
            not_null("sensor_id"),
            not_null("datetime_utc"),
            not_null("pm25_value"),
            non_negative("pm25_value"),
        ],
        "pm25_daily": [
            not_null("measurement_date"),
            not_null("location_id"),
            not_null("pm25_avg"),
            non_negative("pm25_avg"),
            UniqueCombination("measurement_date", "location_id"),
        ],
        "flu_weather": [
            not_null("epiweek"),
            non_negative("wili"),
            non_negative("ili"),
            AcceptedValues("region", flu.listed_regions(regions)),
        ],
        "pm25_weather": [
            not_null("measurement_date"),
            not_null("location_id"),
            non_negative("pm25_avg"),
        ],
    }


def build_assertion_report(models: DataFrameProvider, regions: DataFrame) -> DataFrame:
    """Return one row per assertion, with its ``failures`` count and ``passed`` flag."""
    failure_counts = union_by_name(
        prepend_literal_columns(count_failures(models[model], assertions), model=model)
        for model, assertions in build_model_assertions(regions).items()
    )
    return failure_counts.withColumn("passed", col("failures") == 0)


def find_negative_values(models: DataFrameProvider, regions: DataFrame) -> DataFrame:
    """Return ``(model, column_name, value)`` for every value that violates a non-negative assertion."""

    def find_model_violations(model: str, assertions: list[Assertion]) -> DataFrame:
        checks = [
            assertion for assertion in assertions if assertion.name == "non_negative"
        ]
        value = coalesce(
            *(
                when(col("column_name") == check.column, col(check.column))
                for check in checks
            )
        )
        return prepend_literal_columns(
            find_row_violations(models[model], checks).select(
                "column_name", value.alias("value")
            ),
            model=model,
        )

    return union_by_name(
        find_model_violations(model, assertions)
        for model, assertions in build_model_assertions(regions).items()
    )


def find_attribute_conflicts(readings: DataFrame) -> DataFrame:
    """Return the site-days with conflicting names, positions or units, with the distinct count of each.

    Each variant's dates are encoded as bitmasks, and only dates shared by multiple variants are exploded into rows.
    """
    attributes = {
        "n_names": ["location_name"],
        "n_positions": ["latitude", "longitude"],
        "n_units": ["unit"],
    }
    all_attribute_cols = [name for names in attributes.values() for name in names]

    def build_variant_struct(attribute: str) -> Column:
        """Build a struct with only this attribute's columns populated, or null if any of them is null."""
        attribute_cols = attributes[attribute]
        fields = (
            when(lit(name in attribute_cols), col(name)).alias(name)
            for name in all_attribute_cols
        )
        return when(
            reduce(and_, map(isnotnull, attribute_cols)),
            struct(lit(attribute).alias("attribute"), *fields),
        )

    keyed_readings = readings.dropna(subset=["location_id", "datetime_utc"])
    variants = (
        build_date_bitmasks(
            keyed_readings,
            ["location_id", *all_attribute_cols],
            utc_date("datetime_utc"),
        )
        .withColumn("variant", explode(array(*map(build_variant_struct, attributes))))
        .where(col("variant").isNotNull())
        .groupBy("location_id", "block", "variant")
        .agg(bit_or("mask").alias("mask"))
        .select("location_id", "block", "variant.attribute", "mask")
        .repartition("location_id", "block")
    )
    site_window = Window.partitionBy("location_id", "block")
    attribute_window = Window.partitionBy("location_id", "block", "attribute").orderBy(
        "mask"
    )
    preceding_mask = bit_or("mask").over(
        attribute_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    conflicts = (
        variants.withColumn("shared", col("mask").bitwiseAND(preceding_mask))
        .withColumn("mask", col("mask").bitwiseAND(bit_or("shared").over(site_window)))
        .where(col("mask") != 0)
    )
    counts = (
        count_if(col("attribute") == attribute).alias(attribute)
        for attribute in attributes
    )
    return (
        explode_date_bitmasks(conflicts, "measurement_date")
        .groupBy("measurement_date", "location_id")
        .agg(*counts)
    )


def union_response_statuses(
    weather_payloads: DataFrame, flu_payloads: DataFrame, aq_payloads: DataFrame
) -> DataFrame:
    """Union the landed responses of all three feeds, each with its ``status``. Supports streaming inputs."""
    classified = {
        "weather": weather.classify(weather_payloads),
        "flu": flu.classify(flu_payloads),
        "aq": air_quality.classify(aq_payloads),
    }
    return union_by_name(
        prepend_literal_columns(
            df.select("payload_id", "fetched_at", "status", "n_records"), feed=feed
        )
        for feed, df in classified.items()
    )


def select_entity_days(raw_tables: DataFrameProvider) -> dict[str, DataFrame]:
    """Project each feed's raw table to ``(entity, day)``, keyed by feed name."""
    cols_by_feed: dict[str, tuple[str, Column | str]] = {
        "weather": ("point_id", "date"),
        "flu": ("region", "week_start"),
        "pm25": ("sensor_id", utc_date("datetime_utc")),
    }
    return {
        feed: raw_tables[f"{feed}_raw"].select(*cols).toDF("entity", "day")
        for feed, cols in cols_by_feed.items()
    }


def build_freshness_report(raw_tables: DataFrameProvider, today: date) -> DataFrame:
    """Report row counts and date coverage for the three raw tables, per entity and in total."""

    def summarize_feed(feed: str, df: DataFrame) -> DataFrame:
        metric_cols = ("row_count", "first_day", "last_day")
        per_entity = (
            df.groupBy("entity")
            .agg(count("*"), F.min("day"), F.max("day"))
            .toDF("entity", *metric_cols)
        )
        total = per_entity.agg(
            zeroifnull(F.sum("row_count")), F.min("first_day"), F.max("last_day")
        ).toDF(*metric_cols)
        per_entity = per_entity.withColumn("entity", col("entity").cast("string"))
        return union_by_name(
            [
                prepend_literal_columns(per_entity, feed=feed, is_total=False),
                prepend_literal_columns(total, feed=feed, is_total=True),
            ]
        )

    coverage = union_by_name(
        summarize_feed(feed, df) for feed, df in select_entity_days(raw_tables).items()
    )
    return coverage.withColumn("days_behind", datediff(lit(today), "last_day"))


def count_rows_per_week(
    calendar: DataFrame, raw_tables: DataFrameProvider
) -> DataFrame:
    """Count each raw table's rows per week of the calendar model, to reveal weeks with no data."""
    feeds = select_entity_days(raw_tables)
    daily_counts = union_by_name(
        prepend_literal_columns(df.groupBy("day").count(), feed=feed)
        for feed, df in feeds.items()
    )
    join_condition = (week_key("day") == calendar.epiweek) & col("day").between(
        calendar.start_date, calendar.end_date
    )
    counts = (
        F.sum(when(col("feed") == feed, col("count")).otherwise(0)).alias(
            f"{feed}_rows"
        )
        for feed in feeds
    )
    return (
        calendar.join(daily_counts, join_condition, "left")
        .groupBy(*calendar.columns)
        .agg(*counts)
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return the number of rows as a single-row DataFrame with a ``row_count`` column."""
    return df.agg(count("*").alias("row_count"))
