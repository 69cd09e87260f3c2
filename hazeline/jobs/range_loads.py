"""Load the weather and flu feeds from landed responses. Each response body is parsed only once across loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hazeline.jobs.reporting import LoadResult, Reporter
from hazeline.operators.frames import union_by_name
from hazeline.plans import requests
from hazeline.plans.batches import with_inserted_at
from hazeline.plans.feeds import FluFeed, RangeFeed, WeatherFeed
from hazeline.session import run_concurrently
from hazeline.settings import Settings
from hazeline.sources.decoded import DecodedResponseStore
from hazeline.sources.inputs import DataFrameProvider
from hazeline.sources.responses import get_response_statuses
from hazeline.sources.scratch import ScratchFolder
from hazeline.sources.table import MergeCounts, Table
from hazeline.sources.warehouse import Warehouse


def load_missing_periods(
    feed: RangeFeed, payloads_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> LoadResult:
    """Insert missing days or weeks for the configured entities, leaving existing rows unchanged.

    This is the nightly load. New rows never match an existing key, so the write is append-only. After an
    interruption, the next run picks up whatever is still missing.

    Writes the ``failed_ranges`` report, a per-entity ``summary``, and the feed's rejected-record reports.

    Raises:
        ValueError: if the configured date range is reversed.
    """
    period = feed.period(settings)
    table = warehouse.table(feed.spec)
    table.ensure()
    with ScratchFolder(warehouse.spark) as scratch:
        gap_ranges_df, decoded_df = run_concurrently(
            warehouse.spark,
            lambda: scratch.keep(
                feed.gap_ranges(table.read(period.start, period.end), settings)
            ),
            lambda: _decode_responses(feed, payloads_df, warehouse, settings),
        )
        new_rows = scratch.keep(
            with_inserted_at(
                feed.gap_fills(decoded_df, gap_ranges_df), settings.run_time
            )
        )
        reports = {
            "failed_ranges": feed.failed_ranges(
                gap_ranges_df, get_response_statuses(decoded_df)
            ),
            "summary": feed.summary(gap_ranges_df, new_rows),
            **feed.set_aside(decoded_df),
        }
        reporter = Reporter(f"ingest_{feed.name}", warehouse, settings)
        return reporter.load(table, partial(_append, table, new_rows), reports)


def upsert_responses(
    feed: RangeFeed, payloads_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> LoadResult:
    """Upsert all landed responses so that revisions replace existing rows, and report rejected records.

    Every landed key gets this run's ``inserted_at``, so all partitions containing those keys are rewritten.
    To apply revisions incrementally, run the feed's stream, which merges only newly landed files.
    """
    table = warehouse.table(feed.spec)
    decoded_df = _decode_responses(feed, payloads_df, warehouse, settings)
    batch_df = with_inserted_at(feed.batch(decoded_df), settings.run_time)
    reporter = Reporter(f"upsert_{feed.name}", warehouse, settings)
    return reporter.load(
        table, lambda: table.merge(batch_df), feed.set_aside(decoded_df)
    )


def process_backfill_requests(
    inputs: DataFrameProvider, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Process ``backfill_requests`` by inserting requested days and weeks that have landed but aren't loaded.

    Existing rows are unchanged, so a rerun loads nothing.

    Returns:
        The ``outcomes`` report: for each request, either its ``error`` or the number of days or weeks
        already stored, newly loaded and still missing. A row counts toward every request that covers it.
    """
    spark = warehouse.spark
    feeds = (WeatherFeed(inputs), FluFeed(inputs))

    def backfill_feed(feed: RangeFeed) -> DataFrame:
        table = warehouse.table(feed.spec)
        valid_requests_df = requests.filter_valid_requests(resolved_df, feed.name)
        table.ensure()
        decoded_df = _decode_responses(
            feed, inputs[f"{feed.name}_payloads"], warehouse, settings
        )
        ranges_df = valid_requests_df.select(
            "entity",
            feed.step_of(valid_requests_df.start_date),
            feed.step_of(valid_requests_df.end_date),
        ).distinct()
        landed_df = feed.gap_fills(
            decoded_df, ranges_df.toDF(feed.entity, "chunk_start", "chunk_end")
        )
        new_rows = scratch.keep(
            with_inserted_at(landed_df, settings.run_time).join(
                table.read(), list(feed.spec.key), "left_anti"
            )
        )

        def compute_request_coverage(df: DataFrame) -> DataFrame:
            return requests.compute_coverage(
                valid_requests_df,
                df,
                feed.entity,
                table.partitioning.column,
                feed.step_days,
            )

        initial_coverage_df = scratch.keep(
            compute_request_coverage(table.read()).select(
                "request_id", "n_expected", "n_stored"
            )
        )
        reporter = Reporter(f"backfill_{feed.name}", warehouse, settings)
        reporter.load(
            table, partial(_append, table, new_rows), feed.set_aside(decoded_df)
        )
        return initial_coverage_df.join(
            compute_request_coverage(new_rows).select(
                "request_id", col("n_stored").alias("n_loaded")
            ),
            "request_id",
        )

    with ScratchFolder(spark) as scratch:
        feed_requests_df = inputs["backfill_requests"].where(
            col("feed").isin([feed.name for feed in feeds])
        )
        resolved_df = scratch.keep(
            requests.resolve_requests(feed_requests_df, settings.today)
        )
        coverage_df = union_by_name(
            run_concurrently(spark, *(partial(backfill_feed, feed) for feed in feeds))
        )
        outcomes_df = resolved_df.select("request_id", "feed", "entity", "error").join(
            coverage_df, "request_id", "left"
        )
        outcomes_df = outcomes_df.withColumn(
            "still_missing", expr("n_expected - n_stored - n_loaded")
        )
        return Reporter("backfill_requests", warehouse, settings).write(
            "outcomes", outcomes_df
        )


def _decode_responses(
    feed: RangeFeed, payloads_df: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    return DecodedResponseStore(warehouse, feed.name).catch_up(
        payloads_df, feed.decode, settings.run_name
    )


def _append(table: Table, new_rows: DataFrame) -> MergeCounts:
    inserted_count = new_rows.count()
    if inserted_count:
        table.append(new_rows)
    return MergeCounts(inserted=inserted_count)
