"""Data repair jobs: legacy migration, deduplication and quality screening."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, lit, struct
from pyspark.sql.types import StructType

from hazeline.functions.times import utc_midnight
from hazeline.functions.weeks import week_monday
from hazeline.jobs.reporting import LoadResult, Reporter
from hazeline.operators.ranking import first_row_per_key
from hazeline.plans.screening import SPIKE_LIMIT, screen
from hazeline.session import run_concurrently
from hazeline.settings import Settings
from hazeline.sources.air_quality import PM25_DEFAULT_UNIT
from hazeline.sources.schemas import LONG, columns
from hazeline.sources.scratch import checkpointed
from hazeline.sources.warehouse import FLU, PM25, Warehouse

PM25_REPAIRED = replace(
    PM25,
    name="pm25_repaired",
    schema=StructType([*PM25.schema, *columns(n_copies=LONG)]),
)
PM25_SCREENED = replace(PM25, name="pm25_screened")

# Sort columns used to select the latest release of a legacy week, in order of precedence.
_LEGACY_DEDUP_ORDER = (
    "release_date",
    "inserted_at",
    "issue",
    "wili",
    "ili",
    "num_ili",
    "num_patients",
    "source_url",
)


def migrate_legacy(
    legacy_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> LoadResult:
    """Migrate flu history from the legacy schema, which has one row per release, to the raw flu table.

    Keeps the latest release for each region and week, ranking null above every other value. Weeks already
    in the raw table are unchanged. Rows with an invalid ISO week go to the ``rejected_rows`` report.
    """
    with_week_start_df = legacy_df.withColumn("week_start", week_monday(col("epiweek")))
    latest_releases_df = first_row_per_key(
        with_week_start_df.where(col("week_start").isNotNull()),
        FLU.key,
        [desc_nulls_first(name) for name in _LEGACY_DEDUP_ORDER],
    )
    release_timestamp = utc_midnight("release_date")
    table = warehouse.table(FLU)
    table.ensure()
    batch_df = latest_releases_df.withColumn("release_date", release_timestamp).join(
        table.read(), list(FLU.key), "left_anti"
    )
    reports = {
        "rejected_rows": with_week_start_df.where(col("week_start").isNull()).drop(
            "week_start"
        )
    }
    return Reporter("migrate_legacy_flu", warehouse, settings).load(
        table, lambda: table.merge(batch_df), reports
    )


def deduplicate_readings(readings_df: DataFrame) -> DataFrame:
    """Keep one whole row per merge key, adding the key's original row count as ``n_copies``.

    Rows with a null key column are dropped. The table doesn't record load order, so the duplicate with
    the highest value is kept. This is deterministic and prefers a measurement to a null or a negative
    error code.
    """
    non_key_columns = ("value", "unit", "location_name", "latitude", "longitude")
    return (
        readings_df.dropna(subset=list(PM25.key))
        .groupBy(*PM25.key)
        .agg(
            F.max(struct(*non_key_columns)).alias("kept"), count("*").alias("n_copies")
        )
        .select(
            *(
                name if name in PM25.key else f"kept.{name}"
                for name in PM25.schema.names
            ),
            "n_copies",
        )
    )


def write_deduplicated_readings(
    readings_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Write the output of ``deduplicate_readings`` to the ``pm25_repaired`` table and return it.

    Rows with a null key column go to the ``quarantine`` report. The source is unchanged, so the
    result can be inspected before it is imported to replace the source.
    """
    table = warehouse.table(PM25_REPAIRED)
    null_key_df = readings_df.where(
        reduce(or_, (col(name).isNull() for name in PM25.key))
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.overwrite(deduplicate_readings(readings_df)),
        lambda: Reporter("dedupe_pm25", warehouse, settings).write(
            "quarantine", null_key_df
        ),
    )
    return table.read()


def screen_readings(
    readings_df: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    spike_limit: float = SPIKE_LIMIT,
) -> DataFrame:
    """Write readings that pass ``screen`` to the ``pm25_screened`` table, in micrograms per cubic meter.

    Rejected readings go to the ``quarantine`` report unchanged, along with their ``status``.

    Returns:
        All readings with their screening results.
    """
    screened_df = checkpointed(screen(readings_df, spike_limit))
    valid_df = screened_df.where("status = 'ok'").withColumns(
        {"value": screened_df.pm25, "unit": lit(PM25_DEFAULT_UNIT)}
    )
    rejected_df = screened_df.where("status != 'ok'").select(
        *readings_df.columns, "status"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(PM25_SCREENED).overwrite(valid_df),
        lambda: Reporter("screen_pm25", warehouse, settings).write(
            "quarantine", rejected_df
        ),
    )
    return screened_df
