"""Expose every job and analysis as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is an input directory that also contains exports of the three raw tables. It is never modified:
jobs that write data run on a scratch copy under ``spark.checkpoint.dir``. These functions are therefore
suitable for analysis and for dry-running a job before it runs against the production warehouse.

The ``sql`` directory contains independent DuckDB queries that define the expected results for most of them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hazeline.queries import (
    analyses,
    forecasts,
    loads,
    models,
    planning,
    quality,
    responses,
    sensors,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            responses,
            sensors,
            planning,
            loads,
            models,
            quality,
            analyses,
            streams,
            forecasts,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
