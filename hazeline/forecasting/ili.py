"""Multi-week flu activity forecasts, with one model per horizon shared across all regions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, date_add, lit, log1p

from hazeline.forecasting import regression
from hazeline.functions.weeks import week_key
from hazeline.jobs.reporting import Reporter
from hazeline.operators.frames import union_by_name
from hazeline.plans.flu_analysis import (
    filter_configured_regions,
    valid_wili,
    compute_weekly_temperatures,
    week_range_window,
)
from hazeline.session import run_concurrently
from hazeline.settings import Settings
from hazeline.sources.files import Location
from hazeline.sources.layout import TimePartitioning, TableSpec
from hazeline.sources.schemas import DATE, DOUBLE, INT, LONG, STRING, columns
from hazeline.sources.scratch import checkpointed
from hazeline.sources.warehouse import Warehouse

HORIZONS = (1, 2, 3, 4)

ILI_FORECASTS = TableSpec(
    name="ili_forecasts",
    schema=columns(
        region=STRING,
        origin_epiweek=LONG,
        horizon=INT,
        target_epiweek=LONG,
        baseline=DOUBLE,
        actual=DOUBLE,
        predicted=DOUBLE,
        origin_week_start=DATE,
    ),
    key=("region", "origin_epiweek", "horizon"),
    partitioning=TimePartitioning("origin_week_start", "year", "year"),
    cluster_by=("region", "origin_epiweek", "horizon"),
)

_TRAILING_WEEKS = (2, 4, 8, 52)
_FEATURES = (
    "level",
    *(f"above_mean{weeks}" for weeks in _TRAILING_WEEKS),
    "change_last_year",
    "warming",
    *regression.SEASONAL_FEATURES,
)


def build_origins(flu: DataFrame, regions: DataFrame, weather: DataFrame) -> DataFrame:
    """Build one forecast origin per configured region and week with a valid wILI value.

    Features use no data after the origin week, to avoid leakage. ``outcomes`` holds the target for each horizon.
    """
    level = col("level")
    # Change in activity over the weeks that followed the same week last year.
    change_last_year = avg(level).over(week_range_window(-51, -47)) - avg(level).over(
        week_range_window(-56, -52)
    )
    features = {
        **{
            f"above_mean{weeks}": level
            - avg(level).over(week_range_window(1 - weeks, 0))
            for weeks in _TRAILING_WEEKS
        },
        "change_last_year": change_last_year,
        # Use the deviation from the rolling mean, because raw temperature is mostly a proxy for region.
        "warming": col("temperature")
        - avg("temperature").over(week_range_window(-3, 0)),
        **regression.seasonal_features("week_start"),
    }
    targets = array(
        *(
            F.max("wili").over(week_range_window(horizon, horizon))
            for horizon in HORIZONS
        )
    )
    return checkpointed(
        filter_configured_regions(flu.where(valid_wili().isNotNull()), regions)
        .join(compute_weekly_temperatures(weather), ["region", "week_start"], "left")
        .withColumn("level", log1p("wili"))
        .withColumns(features | {"outcomes": targets})
        .select("region", "epiweek", "week_start", "wili", "outcomes", *_FEATURES)
        .withColumnsRenamed(
            {
                "epiweek": "origin_epiweek",
                "week_start": "origin_week_start",
                "wili": "baseline",
            }
        )
        .fillna(0.0, list(features))
    )


def train(
    origins: DataFrame,
    cutoff_week: int,
    model_dir: str,
    warehouse: Warehouse,
    settings: Settings,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Fit and save one model per horizon on the target weeks before ``cutoff_week``.

    Returns the forecasts for the remaining held-out weeks and writes their error metrics to ``held_out_errors``.
    """

    def fit_and_predict(horizon: int) -> DataFrame:
        examples = _build_examples(origins, horizon).where(col("actual").isNotNull())
        is_train = col("target_epiweek") < cutoff_week
        model = regression.fit(examples.where(is_train), _FEATURES)
        regression.save(model, _model_location(warehouse, model_dir, horizon))
        return regression.predict(model, examples.where(~is_train))

    forecasts = run_concurrently(
        warehouse.spark, *(partial(fit_and_predict, horizon) for horizon in horizons)
    )
    metrics = (
        regression.compute_error_metrics(df).withColumn("horizon", lit(h))
        for h, df in zip(horizons, forecasts)
    )
    Reporter("train_ili", warehouse, settings).write(
        "held_out_errors", union_by_name(metrics)
    )
    return union_by_name(forecasts).select(*ILI_FORECASTS.schema.names)


def score(
    origins: DataFrame,
    first_week: int,
    model_dir: str,
    warehouse: Warehouse,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Score every origin on or after ``first_week`` with the saved models.

    Overwrites the ``ili_forecasts`` table and returns its contents.
    """
    recent_origins = origins.where(col("origin_epiweek") >= first_week)

    def score_horizon(horizon: int) -> DataFrame:
        model = regression.load(_model_location(warehouse, model_dir, horizon))
        return regression.predict(model, _build_examples(recent_origins, horizon))

    table = warehouse.table(ILI_FORECASTS)
    table.overwrite(
        union_by_name(
            run_concurrently(
                warehouse.spark,
                *(partial(score_horizon, horizon) for horizon in horizons),
            )
        )
    )
    return table.read()


def _build_examples(origins: DataFrame, horizon: int) -> DataFrame:
    return origins.withColumns(
        {
            "horizon": lit(horizon),
            "target_epiweek": week_key(date_add("origin_week_start", 7 * horizon)),
            "actual": col("outcomes")[HORIZONS.index(horizon)],
        }
    )


def _model_location(warehouse: Warehouse, model_dir: str, horizon: int) -> Location:
    return Location(warehouse.spark, model_dir) / f"weeks_ahead_{horizon}"
