"""Load PM2.5 readings from landed responses or from the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hazeline.jobs.reporting import LoadResult, Reporter
from hazeline.plans import sensors
from hazeline.plans.batches import staging_precedence, deduplicate_by_key
from hazeline.settings import Settings
from hazeline.sources import air_quality, staging
from hazeline.sources.decoded import DecodedResponseStore
from hazeline.sources.responses import bad_responses
from hazeline.sources.warehouse import PM25, Warehouse


def load_latest_readings(
    payloads_df: DataFrame,
    boxes_df: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
) -> LoadResult:
    """Upsert the latest reading of each sensor selected for a bounding box.

    This is the nightly load. Writes the ``bad_responses`` report.
    """
    table = warehouse.table(PM25)
    decoded_df = _decode_responses(payloads_df, warehouse, settings)
    batch_df = sensors.build_nightly_batch(decoded_df, boxes_df, settings)
    reports = {"bad_responses": bad_responses(decoded_df)}
    return Reporter("ingest_pm25", warehouse, settings).load(
        table, lambda: table.merge(batch_df), reports
    )


def backfill_history(
    payloads_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> LoadResult:
    """Upsert all landed readings from known sensors.

    Writes the ``bad_responses`` and ``unknown_sensors`` reports.
    """
    table = warehouse.table(PM25)
    decoded_df = _decode_responses(payloads_df, warehouse, settings)
    batch_df = sensors.build_backfill_batch(decoded_df)
    reports = {
        "bad_responses": bad_responses(decoded_df),
        "unknown_sensors": sensors.find_unknown_sensors(decoded_df),
    }
    return Reporter("backfill_pm25", warehouse, settings).load(
        table, lambda: table.merge(batch_df), reports
    )


def upsert_staged_readings(
    staged_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> LoadResult:
    """Upsert staged readings, keeping the last record for each sensor, site and timestamp.

    Writes the ``unreadable_times`` report.
    """
    table = warehouse.table(PM25)
    batch_df = deduplicate_by_key(
        staging.timed_readings(staged_df), PM25.key, staging_precedence()
    )
    reports = staging.set_aside(staged_df)
    return Reporter("upsert_pm25", warehouse, settings).load(
        table, lambda: table.merge(batch_df), reports
    )


def stage_as_json_lines(staged_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write staged readings as JSON Lines and read them back.

    The files remain under ``staging/pm25`` as a record of the last batch.
    """
    staging_path = warehouse.path("staging", "pm25")
    staging.write_json_lines(staged_df, staging_path)
    return staging.read_json_lines(warehouse.spark, staging_path)


def _decode_responses(
    payloads_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    return DecodedResponseStore(warehouse, "pm25").catch_up(
        payloads_df, air_quality.decode, settings.run_name
    )
