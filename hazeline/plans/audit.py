"""Reconcile the raw tables against the landed data, key by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, struct, when, zeroifnull

from hazeline.functions.times import utc_midnight
from hazeline.operators.frames import prepend_literal_columns, union_by_name
from hazeline.operators.sieve import BloomKeyFilter
from hazeline.plans.batches import staging_precedence, deduplicate_by_key
from hazeline.plans.feeds import FluFeed, WeatherFeed
from hazeline.sources import staging
from hazeline.sources.inputs import DataFrameProvider
from hazeline.sources.scratch import checkpointed
from hazeline.sources.warehouse import PM25

_DISCREPANCY_COLUMNS = ("status", "n_stored", "changed")


def audit_feeds(inputs: DataFrameProvider, stored: DataFrameProvider) -> DataFrame:
    """Return the discrepancies in all three feeds, identified by ``entity``, ``location_id`` and ``observed_at``."""
    feed_reports = []
    for feed in (WeatherFeed(inputs), FluFeed(inputs)):
        landed = feed.batch(feed.decode(inputs[f"{feed.name}_payloads"]))
        landed = landed.select(
            *dict.fromkeys([*feed.spec.key, feed.spec.partitioning.column]),
            *feed.measures,
        )
        discrepancies = find_discrepancies(
            landed, stored[feed.spec.name], feed.spec.key, feed.measures
        )
        id_cols = {
            "entity": col(feed.entity),
            "observed_at": utc_midnight(feed.spec.partitioning.column),
        }
        feed_reports.append(
            prepend_literal_columns(
                discrepancies.withColumns(id_cols).select(
                    *id_cols, *_DISCREPANCY_COLUMNS
                ),
                feed=feed.name,
            )
        )

    staged = deduplicate_by_key(
        staging.timed_readings(inputs["pm25_staging"]), PM25.key, staging_precedence()
    )
    discrepancies = find_discrepancies(
        staged.select(*PM25.key, "value"), stored[PM25.name], PM25.key, ["value"]
    )
    pm25_report = discrepancies.selectExpr(
        "string(sensor_id) AS entity",
        "location_id",
        "datetime_utc AS observed_at",
        *_DISCREPANCY_COLUMNS,
    )
    return union_by_name(
        [prepend_literal_columns(pm25_report, feed="pm25"), *feed_reports]
    )


def find_discrepancies(
    landed: DataFrame, stored: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the ``landed`` rows that are missing from ``stored`` or differ from a stored row.

    ``landed`` must have one row per key, with the same key types as ``stored``. The result adds ``status``
    ("absent" or "differs"), ``n_stored`` (the key's stored row count) and ``changed`` (the differing measures).
    Stored rows are pre-filtered with a Bloom filter on the landed keys, and duplicates of a key are
    aggregated to the min and max of each measure before the shuffle.
    """

    def wrap_in_struct(measure: str) -> Column:
        """Wrap the measure in a struct so that null is ordered like any other value."""
        return struct(measure)

    min_max_aggs = (
        array(F.min(wrap_in_struct(name)), F.max(wrap_in_struct(name))).alias(
            f"stored_{name}"
        )
        for name in measures
    )
    landed = checkpointed(landed)
    candidates = BloomKeyFilter(landed.select(*key), landed.count()).candidates(stored)
    stored_stats = candidates.groupBy(*key).agg(
        count("*").alias("n_stored"), *min_max_aggs
    )
    changed_measures = (
        when(
            col(f"stored_{name}") != array(wrap_in_struct(name), wrap_in_struct(name)),
            name,
        )
        for name in measures
    )
    is_absent = col("n_stored").isNull()
    discrepancy_cols = {
        "status": when(is_absent, "absent").otherwise("differs"),
        "n_stored": zeroifnull("n_stored"),
        "changed": when(~is_absent, concat_ws(",", *changed_measures)),
    }
    # Force a sort-merge join: both sides grow with the data and far exceed the file sizes Spark uses to pick a broadcast.
    compared = landed.join(stored_stats.hint("merge"), list(key), "left").withColumns(
        discrepancy_cols
    )
    return compared.where(~col("changed").eqNullSafe("")).select(
        *landed.columns, *discrepancy_cols
    )
