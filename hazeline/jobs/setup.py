"""Create the raw tables, reconcile their schemas, and populate them from exports."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, map_from_arrays, struct

from hazeline.operators.frames import prepend_literal_columns, union_by_name
from hazeline.operators.runs import build_date_bitmasks, explode_date_bitmasks
from hazeline.operators.schema import SchemaConflictError, plan_column_actions
from hazeline.plans.quality import row_count
from hazeline.session import run_concurrently
from hazeline.sources.inputs import DataFrameProvider
from hazeline.sources.layout import TableSpec
from hazeline.sources.warehouse import FLU, PM25, RAW_TABLES, WEATHER, Warehouse

log = logging.getLogger(__name__)

_CONTROL_TOTAL_COLUMNS = {
    WEATHER.name: "temp_mean",
    FLU.name: "wili",
    PM25.name: "value",
}


def reconcile_raw_tables(warehouse: Warehouse) -> DataFrame:
    """Reconcile the three raw tables with their declared schemas, creating any that don't exist.

    A table with a type conflict is logged as an error and left unchanged; the others are still processed.

    Returns:
        One row per table and column, with the required ``action``, whether the table's actions were
        ``applied``, and the table's resulting ``row_count``.
    """

    def reconcile_table(name: str, spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        actions = plan_column_actions(table.stored_schema(), spec.schema)
        try:
            table.ensure()
            applied = True
        except SchemaConflictError as error:
            log.error("table %s was left as it is: %s", name, error)
            applied = False
        actions_by_column = map_from_arrays(
            lit(list(actions)), lit(list(actions.values()))
        )
        return row_count(table.read()).select(
            lit(name).alias("table_name"),
            explode(actions_by_column).alias("column_name", "action"),
            lit(applied).alias("applied"),
            "row_count",
        )

    return union_by_name(
        run_concurrently(
            warehouse.spark,
            *(partial(reconcile_table, *table) for table in RAW_TABLES.items()),
        )
    )


def import_tables(
    exports: DataFrameProvider,
    warehouse: Warehouse,
    specs: Iterable[TableSpec] = (WEATHER, FLU, PM25),
) -> None:
    """Overwrite each table with the export of the same name, using the declared layout."""
    write_tasks = (
        partial(warehouse.table(spec).overwrite, exports[spec.name], is_stored=True)
        for spec in specs
    )
    run_concurrently(warehouse.spark, *write_tasks)


def compute_daily_stats(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Compute a raw table's daily row count, distinct entity count (points, regions or sites) and control total."""
    entity = spec.cluster_by[0]
    day = spec.partitioning.day(spec.schema)
    # A struct join key is null-safe. Grouping by it lets Spark eliminate the join when n_entities is unused.
    join_key = struct("day").alias("key")
    aggregations = count("*").alias("row_count"), F.sum(
        _CONTROL_TOTAL_COLUMNS[spec.name]
    ).alias("value_sum")
    totals_df = df.groupBy(day.alias("day")).agg(*aggregations).select("*", join_key)
    # Use date bitmasks because a distinct count would shuffle one row per entity and day.
    entity_counts_df = (
        explode_date_bitmasks(build_date_bitmasks(df, [entity], day), "day")
        .groupBy("day")
        .agg(count(entity).alias("n"))
    )
    stats_df = totals_df.join(
        entity_counts_df.groupBy(join_key).agg(F.sum("n").alias("n_entities")),
        "key",
        "left",
    )
    return prepend_literal_columns(
        stats_df.select("day", "row_count", "n_entities", "value_sum"),
        table_name=spec.name,
    )


def compute_raw_table_stats(warehouse: Warehouse) -> DataFrame:
    """Compute daily row counts and distinct entity counts for each raw table, to verify an import."""
    return union_by_name(
        compute_daily_stats(spec, warehouse.table(spec).read())
        for spec in RAW_TABLES.values()
    ).drop("value_sum")
