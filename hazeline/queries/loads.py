"""Queries that run a write job against a scratch warehouse and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hazeline.jobs import daily_model, nightly, pm25_loads, range_loads, repairs, setup
from hazeline.jobs.reporting import Reporter
from hazeline.plans.batches import with_inserted_at
from hazeline.plans.feeds import FluFeed, WeatherFeed
from hazeline.queries.snapshot import (
    SNAPSHOT_SETTINGS,
    trial_schemas,
    create_scratch_warehouse,
)
from hazeline.settings import Settings
from hazeline.sources import staging
from hazeline.sources.inputs import Inputs
from hazeline.sources.warehouse import FLU, PM25, WEATHER


def ingest_weather(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run the nightly job to fill weather gaps from landed responses, and return the raw weather table."""
    inputs = Inputs(spark, data_dir)
    return nightly.ingest_weather(
        inputs, create_scratch_warehouse(inputs, WEATHER), settings
    ).rows


def ingest_flu(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run the nightly job to fill flu gaps from the latest landed releases, and return the raw flu table."""
    inputs = Inputs(spark, data_dir)
    return nightly.ingest_flu(
        inputs, create_scratch_warehouse(inputs, FLU), settings
    ).rows


def ingest_pm25(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run the nightly job to upsert each selected sensor's latest reading, and return the raw PM2.5 table."""
    inputs = Inputs(spark, data_dir)
    return nightly.ingest_pm25(
        inputs, create_scratch_warehouse(inputs, PM25), settings
    ).rows


def nightly_run(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Run the nightly pipeline and report row counts, added rows and failed assertions for the raw tables and models.

    Models are published to temporary schemas to avoid overwriting production models.
    """
    inputs = Inputs(spark, data_dir)
    with trial_schemas(spark, settings) as trial_settings:
        return nightly.run_nightly_pipeline(
            inputs, create_scratch_warehouse(inputs, WEATHER, FLU, PM25), trial_settings
        )


def upsert_weather(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Upsert all landed weather responses, overwriting revised days, and return the raw weather table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, WEATHER)
    return range_loads.upsert_responses(
        WeatherFeed(inputs), inputs["weather_payloads"], warehouse, settings
    ).rows


def upsert_flu(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Upsert all landed flu responses, overwriting revised weeks, and return the raw flu table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, FLU)
    return range_loads.upsert_responses(
        FluFeed(inputs), inputs["flu_payloads"], warehouse, settings
    ).rows


def upsert_pm25(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Cast, deduplicate and upsert the staged readings, and return the raw PM2.5 table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, PM25)
    staged_df = pm25_loads.stage_as_json_lines(inputs["pm25_staging"], warehouse)
    return pm25_loads.upsert_staged_readings(staged_df, warehouse, settings).rows


def backfill_pm25(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Upsert the full landed history of all known sensors, and return the raw PM2.5 table."""
    inputs = Inputs(spark, data_dir)
    return pm25_loads.backfill_history(
        inputs["aq_payloads"], create_scratch_warehouse(inputs, PM25), settings
    ).rows


def run_backfill_requests(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Fill each backfill request's missing days or weeks from landed responses, and return its outcome."""
    inputs = Inputs(spark, data_dir)
    return range_loads.process_backfill_requests(
        inputs, create_scratch_warehouse(inputs, WEATHER, FLU), settings
    )


def refresh_pm25_daily(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Load staged readings and return the updated daily PM2.5 model, with recomputed rows flagged as ``refreshed``."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, PM25)
    daily_model.rebuild_daily(warehouse, settings)
    refreshed_keys = daily_model.load_and_refresh(
        inputs["pm25_staging"], warehouse, settings
    )
    daily_df = warehouse.table(daily_model.PM25_DAILY).read()
    flagged_df = daily_df.join(
        refreshed_keys.withColumn("refreshed", lit(True)),
        refreshed_keys.columns,
        "left",
    )
    return flagged_df.fillna(False, ["refreshed"])


def typed_load(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Load the landed responses into an empty raw flu table using its declared schema, and return the table."""
    inputs = Inputs(spark, data_dir)
    feed = FluFeed(inputs)
    table = create_scratch_warehouse(inputs).table(FLU)
    table.append(
        with_inserted_at(
            feed.batch(feed.decode(inputs["flu_payloads"])), settings.run_time
        )
    )
    return table.read()


def ndjson_load(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Write staged readings as JSON Lines and read them back as typed rows, reporting unparseable timestamps."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    staged_df = pm25_loads.stage_as_json_lines(inputs["pm25_staging"], warehouse)
    Reporter("stage_pm25", warehouse, settings).write(
        "unreadable_times", staging.get_invalid_timestamp_rows(staged_df)
    )
    return staging.timed_readings(staged_df)


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three raw tables with their declared partitioning, and return daily row and entity counts."""
    return setup.compute_raw_table_stats(
        create_scratch_warehouse(Inputs(spark, data_dir), WEATHER, FLU, PM25)
    )


def migrate_legacy_flu(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Migrate the legacy flu history to a new table with the raw schema, deduplicated by region and week."""
    inputs = Inputs(spark, data_dir)
    return repairs.migrate_legacy(
        inputs["flu_legacy"], create_scratch_warehouse(inputs), settings
    ).rows


def dedupe_pm25_raw(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Deduplicate the stored readings by merge key, and return them with each key's original row count."""
    inputs = Inputs(spark, data_dir)
    return repairs.write_deduplicated_readings(
        inputs["pm25_raw"], create_scratch_warehouse(inputs), settings
    )


def screen_pm25_readings(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Return all stored readings in a common unit, with any quarantine reason (incomplete, negative or spike)."""
    inputs = Inputs(spark, data_dir)
    screened_df = repairs.screen_readings(
        inputs["pm25_raw"], create_scratch_warehouse(inputs), settings
    )
    return screened_df.select(
        *PM25.key, "value", "unit", "pm25", "local_median", "status"
    )
