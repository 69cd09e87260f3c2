"""Queries that fit models to the stored tables and return their forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hazeline.forecasting import ili, pm25, smoothing, zones
from hazeline.queries.snapshot import SNAPSHOT_SETTINGS, create_scratch_warehouse
from hazeline.settings import Settings
from hazeline.sources.inputs import Inputs

# Train/test split: the first flu week and the first PM2.5 date in the holdout sets.
FLU_CUTOFF = 202601
PM25_CUTOFF = date(2026, 7, 1)


def flu_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline flu forecast per region using exponential smoothing with the best-fitting smoothing factor."""
    return smoothing.forecast_exponential_smoothing(Inputs(spark, data_dir)["flu_raw"])


def ili_forecast_train(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Train and save the one-week-ahead flu model, and return its forecasts for the holdout weeks."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    holdout_predictions = ili.train(
        _build_forecast_origins(inputs),
        FLU_CUTOFF,
        warehouse.path("ili_model"),
        warehouse,
        settings,
        horizons=[1],
    )
    return holdout_predictions.select(
        "region",
        col("target_epiweek").alias("epiweek"),
        "actual",
        "baseline",
        "predicted",
    )


def ili_batch_predict(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Train, save and reload the flu models, and return the table of forecasts one to four weeks ahead."""
    inputs = Inputs(spark, data_dir)
    origins = _build_forecast_origins(inputs)
    warehouse = create_scratch_warehouse(inputs)
    ili.train(origins, FLU_CUTOFF, warehouse.path("ili_model"), warehouse, settings)
    return ili.score(origins, FLU_CUTOFF, warehouse.path("ili_model"), warehouse).drop(
        "origin_week_start"
    )


def pm25_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = SNAPSHOT_SETTINGS
) -> DataFrame:
    """Train and save the next-day PM2.5 model, and return the forecast table for the holdout days."""
    inputs = Inputs(spark, data_dir)
    examples = pm25.build_training_examples(inputs["pm25_raw"], inputs["weather_raw"])
    warehouse = create_scratch_warehouse(inputs)
    return pm25.train_and_forecast(
        examples, PM25_CUTOFF, warehouse.path("pm25_model"), warehouse, settings
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster weather points into six zones by annual temperature profile."""
    return zones.cluster_climate_zones(Inputs(spark, data_dir)["weather_raw"])


def _build_forecast_origins(inputs: Inputs) -> DataFrame:
    return ili.build_origins(
        inputs["flu_raw"], inputs["flu_regions"], inputs["weather_raw"]
    )
