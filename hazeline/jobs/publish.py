"""Publish the models to the session catalog so they can be queried by name."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, lit

from hazeline.functions.text import quote_sql_identifier, quote_sql_string
from hazeline.functions.weeks import week_key
from hazeline.operators.frames import prepend_literal_columns, union_by_name
from hazeline.plans.models import (
    GOLD,
    MODELS,
    SILVER,
    TABLE,
    UTC_DATE_SQL,
    Model,
    parameters,
    week_key_sql,
)
from hazeline.plans.quality import row_count
from hazeline.session import run_concurrently
from hazeline.settings import Settings
from hazeline.sources.files import Location
from hazeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Source tables that the models depend on, excluding other models.
MODEL_SOURCES = ("weather_raw", "flu_raw", "pm25_raw", "flu_regions")

_OWNER_COMMENT_PREFIX = "Models published from "
_PARTITION_DATE_SQL = (
    "make_date(int(part_day / 10000), int(part_day / 100) % 100, int(part_day) % 100)"
)
_PARTITION_DATE_SUBQUERIES = {
    "weather_raw": f"(SELECT * EXCEPT (date), {_PARTITION_DATE_SQL} AS date FROM {{}})",
    "flu_raw": f"""(SELECT * EXCEPT (week_start, epiweek),
                           {_PARTITION_DATE_SQL} AS week_start, {week_key_sql(_PARTITION_DATE_SQL)} AS epiweek FROM {{}})""",
}


@dataclass(frozen=True)
class PublishedModels:
    """Access to published models by name. Lookups are lazy because resolving a view triggers a file listing."""

    spark: SparkSession
    settings: Settings

    def name_of(self, model: str) -> str:
        """Return the model's schema-qualified name in the catalog."""
        schema = (
            self.settings.silver_schema
            if MODELS[model].layer == SILVER
            else self.settings.gold_schema
        )
        return f"{quote_sql_identifier(schema)}.{model}"

    def __getitem__(self, model: str) -> DataFrame:
        return self.spark.table(self.name_of(model))

    def all(self) -> dict[str, DataFrame]:
        """Return all models, keyed by name."""
        return dict(
            zip(
                MODELS,
                run_concurrently(
                    self.spark, *(partial(self.__getitem__, model) for model in MODELS)
                ),
            )
        )


def publish(
    source_paths: dict[str, str],
    warehouse: Warehouse,
    settings: Settings,
    day_partitioned_tables: Collection[str] = (),
) -> PublishedModels:
    """Create or replace every model as ``SCHEMA.MODEL``, publishing silver first because gold depends on it.

    Views reference their sources by path, so each query lists the files again and picks up later loads.
    Materialized models are stored in the warehouse under ``models``.

    Args:
        source_paths: The path of each source in ``MODEL_SOURCES``.
        day_partitioned_tables: The raw tables partitioned by day. Views derive their date and week columns from
            the partition column to enable partition pruning. Republish after changing these tables' layout.

    Returns:
        The models, read through their catalog names.
    """
    spark = warehouse.spark
    schemas = {SILVER: settings.silver_schema, GOLD: settings.gold_schema}
    schema_locations = {
        layer: Location(spark, warehouse.path("models", schema))
        for layer, schema in schemas.items()
    }
    for layer, schema in schemas.items():
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_sql_identifier(schema)} LOCATION {quote_sql_string(str(schema_locations[layer]))}"
        )
        spark.sql(
            f"COMMENT ON SCHEMA {quote_sql_identifier(schema)} IS {quote_sql_string(_OWNER_COMMENT_PREFIX + str(schema_locations[layer]))}"
        )

    template_vars = {
        name: quote_sql_string(value)
        for name, value in parameters(spark, settings).items()
    }
    template_vars |= {
        name: "parquet."
        + quote_sql_identifier(str(Location(spark, source_paths[name])))
        for name in MODEL_SOURCES
    }
    template_vars |= {
        name: _PARTITION_DATE_SUBQUERIES[name].format(template_vars[name])
        for name in _PARTITION_DATE_SUBQUERIES
        if name in day_partitioned_tables
    }
    template_vars["reading_date"] = (
        _PARTITION_DATE_SQL
        if "pm25_raw" in day_partitioned_tables
        else UTC_DATE_SQL.format(**template_vars)
    )
    published = PublishedModels(spark, settings)
    template_vars |= {name: published.name_of(name) for name in MODELS}

    def create_model(model: Model) -> None:
        name = template_vars[model.name]
        query = model.sql.format(**template_vars)
        if model.materialization == TABLE:
            spark.sql(query).write.saveAsTable(
                name,
                "parquet",
                "overwrite",
                path=str(schema_locations[model.layer] / model.name),
            )
        else:
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        log.info("published the %s %s", model.materialization, name)

    for layer in (SILVER, GOLD):
        run_concurrently(
            spark,
            *(
                partial(create_model, model)
                for model in MODELS.values()
                if model.layer == layer
            ),
        )
    return published


def get_schema_source_folder(spark: SparkSession, schema: str) -> str | None:
    """Return the warehouse folder that a schema's models were published from.

    Returns None if the schema doesn't exist, or "" if it isn't managed by ``publish``.
    """
    if not spark.catalog.databaseExists(quote_sql_identifier(schema)):
        return None
    return (
        spark.catalog.getDatabase(quote_sql_identifier(schema)).description or ""
    ).partition(_OWNER_COMMENT_PREFIX)[2]


def read_gold_models_between(
    spark: SparkSession, start: date, end: date, settings: Settings
) -> dict[str, DataFrame]:
    """Read the published gold models, filtered to days and week start dates in an inclusive range.

    Weeks are filtered by week key because that predicate is pushed down to the weather side of the join.
    """
    pm25_df, flu_df = (
        PublishedModels(spark, settings)[name]
        for name in ("pm25_weather", "flu_weather")
    )
    week_filter = flu_df.epiweek.between(
        week_key(date_add(lit(start), 6)), week_key(lit(end))
    )
    return {
        "pm25_weather": pm25_df.where(pm25_df.measurement_date.between(start, end)),
        "flu_weather": flu_df.where(week_filter),
    }


def count_model_rows(published: PublishedModels) -> DataFrame:
    """Return one row per published model, with its layer, materialization and row count."""
    return union_by_name(
        prepend_literal_columns(
            row_count(df),
            model=name,
            layer=MODELS[name].layer,
            materialization=MODELS[name].materialization,
        )
        for name, df in published.all().items()
    )
