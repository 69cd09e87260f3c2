"""Materialize the daily PM2.5 model as a table and refresh it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazeline.functions.times import utc_date
from hazeline.jobs.pm25_loads import upsert_staged_readings
from hazeline.operators.sieve import BloomKeyFilter
from hazeline.plans.models import Models
from hazeline.settings import Settings
from hazeline.sources import staging
from hazeline.sources.layout import TimePartitioning, TableSpec
from hazeline.sources.schemas import DATE, DOUBLE, LONG, STRING, columns
from hazeline.sources.scratch import checkpointed
from hazeline.sources.warehouse import PM25, Warehouse

PM25_DAILY = TableSpec(
    name="pm25_daily",
    schema=columns(
        measurement_date=DATE,
        location_id=LONG,
        location_name=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        pm25_avg=DOUBLE,
        pm25_max=DOUBLE,
        pm25_min=DOUBLE,
        unit=STRING,
        required=("measurement_date",),
    ),
    key=("measurement_date", "location_id"),
    partitioning=TimePartitioning("measurement_date"),
    cluster_by=("location_id", "measurement_date"),
    null_keys_match=True,
)


def rebuild_daily(warehouse: Warehouse, settings: Settings) -> None:
    """Fully rebuild the daily table from all raw readings."""
    warehouse.table(PM25_DAILY).overwrite(
        _build_daily_model(warehouse.table(PM25).read(), settings)
    )


def load_and_refresh(
    staged_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Upsert staged readings, recompute only the affected site-days, and return their keys.

    Aggregates are recomputed from the raw readings because a correction can lower a maximum.
    The affected keys come from the batch rather than from the rows the merge changed, so a rerun
    completes a run that was interrupted between the two steps.

    Raises:
        FileNotFoundError: if the daily table hasn't been built.
    """
    raw_table = warehouse.table(PM25)
    daily_table = warehouse.table(PM25_DAILY)
    if daily_table.stored_schema() is None:
        raise FileNotFoundError(
            f"there is no daily table at {daily_table.path} to refresh; rebuild it first"
        )
    upsert_staged_readings(staged_df, warehouse, settings)

    batch_df = staging.timed_readings(staged_df)
    date_col = utc_date("datetime_utc").alias("measurement_date")
    site_days_df = checkpointed(batch_df.select(date_col, "location_id").distinct())
    affected_partitions_df = raw_table.read_partitions(
        raw_table.partitions_of(batch_df)
    )
    candidates_df = BloomKeyFilter(site_days_df, site_days_df.count()).candidates(
        affected_partitions_df.select(*PM25.schema.names, date_col)
    )
    # Aggregate before joining so that even a heavily skewed site shuffles only one row per task and day.
    recomputed_df = _build_daily_model(candidates_df.drop("measurement_date"), settings)
    daily_table.merge(
        recomputed_df.join(
            site_days_df.hint("merge"), list(PM25_DAILY.key), "left_semi"
        )
    )
    return site_days_df


def _build_daily_model(readings_df: DataFrame, settings: Settings) -> DataFrame:
    return Models(readings_df.sparkSession, {PM25.name: readings_df}, settings)[
        PM25_DAILY.name
    ]
