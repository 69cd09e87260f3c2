"""Shared query helpers: snapshot settings, scratch warehouses and temporary catalog schemas."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

from hazeline.functions.text import quote_sql_identifier
from hazeline.jobs.publish import get_schema_source_folder
from hazeline.jobs.setup import import_tables
from hazeline.settings import Settings
from hazeline.sources.inputs import Inputs
from hazeline.sources.layout import COARSE, TableSpec
from hazeline.sources.scratch import get_checkpoint_root
from hazeline.sources.warehouse import Warehouse

# Exports are point-in-time snapshots, so queries default to a fixed run time.
SNAPSHOT_SETTINGS = Settings(run_time=datetime(2027, 1, 6, 9, tzinfo=timezone.utc))


def create_scratch_warehouse(
    inputs: Inputs, *tables: TableSpec, partition_unit: str = COARSE
) -> Warehouse:
    """Create a warehouse in the shared checkpoint directory and import the given raw tables into it.

    Daily partitions only pay off over many runs. A scratch copy serves one job, so it defaults to monthly or yearly ones.
    """
    warehouse = Warehouse(
        inputs.spark,
        str(get_checkpoint_root(inputs.spark).new_folder("warehouse")),
        partition_unit,
    )
    import_tables(inputs, warehouse, tables)
    return warehouse


@contextmanager
def trial_schemas(spark: SparkSession, settings: Settings) -> Iterator[Settings]:
    """Yield settings that publish to temporary catalog schemas, and drop those schemas on exit."""
    suffix = f"_trial_{uuid4().hex}"
    trial_settings = replace(
        settings,
        silver_schema=settings.silver_schema + suffix,
        gold_schema=settings.gold_schema + suffix,
    )
    try:
        yield trial_settings
    finally:
        for schema in (trial_settings.gold_schema, trial_settings.silver_schema):
            spark.sql(f"DROP SCHEMA IF EXISTS {quote_sql_identifier(schema)} CASCADE")


def schemas_are_in_use(spark: SparkSession, settings: Settings) -> bool:
    """Return whether the silver or gold schema contains anything other than a scratch warehouse's models."""
    source_folders = (
        get_schema_source_folder(spark, schema)
        for schema in (settings.silver_schema, settings.gold_schema)
    )
    return any(
        folder is not None
        and not folder.startswith(f"{get_checkpoint_root(spark)}/warehouse-")
        for folder in source_folders
    )
