"""Data quality queries for the raw tables and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.assertions import (
    AcceptedValues,
    UniqueCombination,
    not_null,
    find_row_violations,
)
from hazeline.operators.frames import prepend_literal_columns, union_by_name
from hazeline.plans import quality
from hazeline.plans.audit import audit_feeds
from hazeline.plans.models import Models
from hazeline.queries.snapshot import SNAPSHOT_SETTINGS
from hazeline.settings import Settings
from hazeline.sources.flu import listed_regions
from hazeline.sources.inputs import Inputs
from hazeline.sources.warehouse import PM25, RAW_TABLES


def dq_suite(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the failure count for every assertion declared on the models."""
    inputs = Inputs(spark, data_dir)
    return quality.build_assertion_report(
        Models(spark, inputs, settings), inputs["flu_regions"]
    ).drop("rows_checked")


def dq_not_null(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return measurements with a null sensor ID, timestamp or value, with one row per violation."""
    measurements = Models(spark, Inputs(spark, data_dir), settings)["pm25_measurements"]
    assertions = [
        not_null(column) for column in ("sensor_id", "datetime_utc", "pm25_value")
    ]
    return find_row_violations(
        measurements.select("sensor_id", "location_id", "datetime_utc", "pm25_value"),
        assertions,
    )


def dq_non_negative(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return negative values found in model columns that must be non-negative."""
    inputs = Inputs(spark, data_dir)
    return quality.find_negative_values(
        Models(spark, inputs, settings), inputs["flu_regions"]
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored flu regions that are not in the configured list, which the gold model silently drops."""
    inputs = Inputs(spark, data_dir)
    return AcceptedValues("region", listed_regions(inputs["flu_regions"])).violations(
        inputs["flu_raw"]
    )


def dq_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate merge keys in the stored readings."""
    return UniqueCombination(*PM25.key).violations(Inputs(spark, data_dir)["pm25_raw"])


def pm25_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site-days where the daily model must resolve conflicting names or coordinates, or averages mixed units."""
    return quality.find_attribute_conflicts(Inputs(spark, data_dir)["pm25_raw"])


def audit_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed rows that are missing from the raw tables or differ from the stored values."""
    inputs = Inputs(spark, data_dir)
    return audit_feeds(inputs, stored=inputs)


def feed_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return row counts and date coverage for the three raw tables, per entity and in total."""
    return quality.build_freshness_report(Inputs(spark, data_dir), settings.today)


def week_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return the week dimension with weekly row counts for each raw table."""
    models = Models(spark, Inputs(spark, data_dir), settings)
    return quality.count_rows_per_week(models["week_dimension"], models)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw table."""
    inputs = Inputs(spark, data_dir)
    return union_by_name(
        prepend_literal_columns(
            quality.row_count(inputs[spec.name]), table_name=spec.name
        )
        for spec in RAW_TABLES.values()
    )
