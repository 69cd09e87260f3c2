"""The end-to-end nightly pipeline, from landed responses to validated gold models."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from hazeline.jobs.pm25_loads import load_latest_readings
from hazeline.jobs.publish import PublishedModels, publish
from hazeline.jobs.range_loads import load_missing_periods
from hazeline.jobs.reporting import LoadResult, Reporter
from hazeline.operators.frames import prepend_literal_columns, union_by_name
from hazeline.plans.feeds import FluFeed, WeatherFeed
from hazeline.plans.models import MODELS
from hazeline.plans.quality import (
    build_assertion_report,
    build_model_assertions,
    row_count,
)
from hazeline.session import run_concurrently
from hazeline.settings import Settings
from hazeline.sources.decoded import DecodedResponseStore
from hazeline.sources.inputs import Inputs, DataFrameProvider
from hazeline.sources.warehouse import RAW_TABLES, Warehouse


def ingest_weather(
    inputs: DataFrameProvider, warehouse: Warehouse, settings: Settings
) -> LoadResult:
    """Load missing days of weather data for the configured points."""
    return load_missing_periods(
        WeatherFeed(inputs), inputs["weather_payloads"], warehouse, settings
    )


def ingest_flu(
    inputs: DataFrameProvider, warehouse: Warehouse, settings: Settings
) -> LoadResult:
    """Load missing weeks of flu data for the configured regions."""
    return load_missing_periods(
        FluFeed(inputs), inputs["flu_payloads"], warehouse, settings
    )


def ingest_pm25(
    inputs: DataFrameProvider, warehouse: Warehouse, settings: Settings
) -> LoadResult:
    """Load the latest readings from sensors in the configured bounding boxes."""
    return load_latest_readings(
        inputs["aq_payloads"], inputs["aq_boxes"], warehouse, settings
    )


def publish_warehouse(
    inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> PublishedModels:
    """Publish the models built on the warehouse's raw tables.

    Raises:
        TableNotReady: if a raw table has an incomplete write, which would leave rows missing from the views.
    """
    tables = {spec.name: warehouse.table(spec) for spec in RAW_TABLES.values()}
    for table in tables.values():
        table.check_ready()
    paths = {name: table.path for name, table in tables.items()} | {
        "flu_regions": inputs.path("flu_regions")
    }
    day_partitioned_tables = [
        name
        for name, table in tables.items()
        if table.partitioning.unit == "day" and table.partitions()
    ]
    return publish(paths, warehouse, settings, day_partitioned_tables)


def run_nightly_load(
    inputs: DataFrameProvider, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Load the three feeds concurrently, parsing only responses that earlier runs haven't parsed.

    Returns:
        The ``loads`` report: for each ``feed``, the ``responses_read``, the ``rows_added`` to its raw table
        (``relation``), and that table's ``row_count``. The metrics cover all attempts of this run.
    """
    # Fail fast on a reversed date range, before any feed writes data.
    settings.days()
    spark = warehouse.spark
    reporter = Reporter("nightly", warehouse, settings)

    def load_feed(
        feed: str, job: Callable[[DataFrameProvider, Warehouse, Settings], LoadResult]
    ) -> DataFrame:
        table = warehouse.table(RAW_TABLES[feed])
        table.ensure()
        rows_before = reporter.first_figure(f"{feed}_rows", table.count)
        rows_after = lit(job(inputs, warehouse, settings).row_count).cast("long")
        payload_ids_df = DecodedResponseStore(warehouse, feed).payload_ids(
            settings.run_name
        )
        metrics_df = payload_ids_df.agg(
            count("*"), rows_after, rows_after - rows_before
        )
        return prepend_literal_columns(
            metrics_df.toDF("responses_read", "row_count", "rows_added"),
            feed=feed,
            relation=table.spec.name,
        )

    jobs = {"weather": ingest_weather, "flu": ingest_flu, "pm25": ingest_pm25}
    return reporter.write(
        "loads",
        union_by_name(
            run_concurrently(spark, *(partial(load_feed, *job) for job in jobs.items()))
        ),
    )


def run_nightly_pipeline(
    inputs: Inputs, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Load the three feeds, then publish and validate the models.

    Every step is idempotent, so an interrupted run can be resumed by rerunning it with the same run time.
    Failed assertions are written to the ``assertions`` report and don't stop the run.

    Returns:
        One row per raw table and model, with its ``layer`` and ``row_count``, the ``rows_added`` by this
        run for raw tables, and the ``failures`` for models that have assertions.
    """
    loads_df = run_nightly_load(inputs, warehouse, settings)
    published = publish_warehouse(inputs, warehouse, settings)
    model_stats_df = _validate_and_count_models(
        published.all(), inputs["flu_regions"], Reporter("nightly", warehouse, settings)
    )
    return union_by_name(
        [
            loads_df.select(
                "relation", lit("raw").alias("layer"), "row_count", "rows_added"
            ),
            model_stats_df,
        ]
    )


def _validate_and_count_models(
    models: dict[str, DataFrame], regions_df: DataFrame, reporter: Reporter
) -> DataFrame:
    """Report each model's row and failure counts, reusing the assertions' row counts to avoid a second scan."""
    assertions_df = reporter.write(
        "assertions", build_assertion_report(models, regions_df)
    )
    assertions_by_model = build_model_assertions(regions_df)
    checked_stats_df = assertions_df.groupBy(col("model").alias("relation")).agg(
        F.max("rows_checked").alias("row_count"), F.sum("failures").alias("failures")
    )
    unchecked_counts = (
        prepend_literal_columns(row_count(df), relation=name)
        for name, df in models.items()
        if name not in assertions_by_model
    )
    layer = coalesce(
        *(when(col("relation") == name, MODELS[name].layer) for name in models)
    ).alias("layer")
    return reporter.write(
        "models",
        union_by_name([checked_stats_df, *unchecked_counts]).select(
            "relation", layer, "row_count", "failures"
        ),
    )
