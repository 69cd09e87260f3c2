"""Next-day PM2.5 forecasts per site, with one model shared across all sites."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    lit,
    log1p,
    unix_date,
    weekday,
)

from hazeline.forecasting import regression
from hazeline.jobs.reporting import Reporter
from hazeline.plans.pm25_analysis import site_day_levels
from hazeline.settings import Settings
from hazeline.sources.files import Location
from hazeline.sources.layout import TimePartitioning, TableSpec
from hazeline.sources.schemas import DATE, DOUBLE, LONG, columns
from hazeline.sources.scratch import checkpointed
from hazeline.sources.warehouse import Warehouse

PM25_FORECASTS = TableSpec(
    name="pm25_forecasts",
    schema=columns(
        location_id=LONG,
        measurement_date=DATE,
        actual=DOUBLE,
        baseline=DOUBLE,
        predicted=DOUBLE,
    ),
    key=("location_id", "measurement_date"),
    partitioning=TimePartitioning("measurement_date", "month"),
    cluster_by=("location_id", "measurement_date"),
)

_TRAILING_DAYS = {
    "above_mean3": -3,
    "above_mean14": -14,
    "above_mean_so_far": Window.unboundedPreceding,
}
_FEATURES = (
    *_TRAILING_DAYS,
    "has_weather",
    "temperature",
    "weekend",
    *regression.SEASONAL_FEATURES,
)


def build_training_examples(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one example per site-day that has a previous-day mean. Features use only data from earlier days."""
    site_window = Window.partitionBy("location_id").orderBy(unix_date("day"))
    prev_day_level = F.max("level").over(site_window.rangeBetween(-1, -1))
    lag_features = {
        name: log1p(prev_day_level)
        - avg("log_level").over(site_window.rangeBetween(start_offset, -1))
        for name, start_offset in _TRAILING_DAYS.items()
    }
    # One row per calendar day regardless of data volume, so it is safe to broadcast.
    prev_day_weather = weather.groupBy(date_add("date", 1).alias("day")).agg(
        avg("temp_mean").alias("temperature")
    )
    exogenous_features = {
        "has_weather": col("temperature").isNotNull().cast("double"),
        "temperature": coalesce("temperature", lit(0.0)),
        "weekend": (weekday("day") >= 5).cast("double"),
        **regression.seasonal_features("day"),
    }
    return (
        site_day_levels(readings)
        .withColumn("log_level", log1p("level"))
        .withColumns({"baseline": prev_day_level, **lag_features})
        .where(col("baseline").isNotNull())
        .join(broadcast(prev_day_weather), "day", "left")
        .withColumns(exogenous_features)
        .withColumnsRenamed({"day": "measurement_date", "level": "actual"})
        .select("location_id", "measurement_date", "actual", "baseline", *_FEATURES)
    )


def train_and_forecast(
    examples: DataFrame,
    cutoff: date,
    model_dir: str,
    warehouse: Warehouse,
    settings: Settings,
) -> DataFrame:
    """Fit and save a model on the days before ``cutoff``, then forecast the remaining held-out days.

    Overwrites the ``pm25_forecasts`` table and returns its contents. Error metrics are written to the
    ``held_out_errors`` report.
    """
    examples = checkpointed(examples)
    is_train = col("measurement_date") < cutoff
    model = regression.fit(examples.where(is_train), _FEATURES)
    regression.save(model, Location(warehouse.spark, model_dir))
    table = warehouse.table(PM25_FORECASTS)
    table.overwrite(regression.predict(model, examples.where(~is_train)))
    Reporter("forecast_pm25", warehouse, settings).write(
        "held_out_errors", regression.compute_error_metrics(table.read())
    )
    return table.read()
