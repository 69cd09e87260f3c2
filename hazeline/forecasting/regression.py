"""Ridge regression on the log change from the last observed value, shared by the flu and PM2.5 forecasts.

Each example has the last observed value as ``baseline``, the target as ``actual``, and numeric features.
The log transform lets one model handle series of very different scales and keeps spikes from
dominating the fit.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    dayofyear,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sin,
    sqrt,
)

from hazeline.sources.files import Location

log = logging.getLogger(__name__)

_RIDGE_PENALTY = 1e-3
_MAX_LOG_PREDICTION = 700.0

SEASONAL_FEATURES = ("sin1", "cos1", "sin2", "cos2", "sin3", "cos3")


def seasonal_features(date_col: str) -> dict[str, Column]:
    """Encode the day of year as three Fourier harmonics, keyed by the names in ``SEASONAL_FEATURES``."""
    angle = dayofyear(date_col) * (2 * math.pi / 365.25)
    return dict(
        zip(
            SEASONAL_FEATURES,
            (
                trig_func(angle * harmonic)
                for harmonic in (1, 2, 3)
                for trig_func in (sin, cos)
            ),
        )
    )


def fit(examples: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit the regression pipeline. If there are no examples, the model predicts the baseline."""
    train_df = examples.select(
        *feature_cols, (log1p("actual") - log1p("baseline")).alias("label")
    )
    if train_df.isEmpty():
        log.warning(
            "there is no history to fit on; the model will repeat the last known value"
        )
        train_df = examples.sparkSession.range(1).select(
            *(lit(0.0).alias(name) for name in train_df.columns)
        )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY, predictionCol="change"
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def save(model: PipelineModel, folder: Location) -> None:
    """Save a new model version in ``folder``, updating the ``CURRENT`` pointer only after the write completes."""
    version_dir = folder.new_folder("version")
    model.save(str(version_dir))
    (folder / "CURRENT").write_bytes(version_dir.name.encode())


def load(folder: Location) -> PipelineModel:
    """Load the current model version from ``folder``."""
    if not (folder / "CURRENT").exists():
        raise FileNotFoundError(f"there is no saved model in {folder}")
    return PipelineModel.load(str(folder / (folder / "CURRENT").read_bytes().decode()))


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add a ``predicted`` column, clipped to be finite and non-negative."""
    prediction = expm1(
        least(log1p("baseline") + col("change"), lit(_MAX_LOG_PREDICTION))
    )
    return model.transform(examples).select(
        *examples.columns, greatest(prediction, lit(0.0)).alias("predicted")
    )


def compute_error_metrics(forecasts: DataFrame) -> DataFrame:
    """Return one row with the example count and the RMSE and MAE of both the forecast and the baseline."""
    errors = {name: col(name) - col("actual") for name in ("predicted", "baseline")}
    return forecasts.agg(
        count("actual").alias("n_examples"),
        *(
            sqrt(avg(error * error)).alias(f"{name}_rmse")
            for name, error in errors.items()
        ),
        *(avg(F.abs(error)).alias(f"{name}_mae") for name, error in errors.items()),
    )
