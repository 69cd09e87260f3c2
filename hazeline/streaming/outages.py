"""Detect sensor outages from gaps in their readings.

The table stores each sensor's *gaps*: the intervals between consecutive readings that exceed the threshold,
plus the unbounded intervals before its first reading and after its last. The gaps of the union of two sets of
readings are the intersections of each set's gaps, an operation that is order-independent and idempotent. The
gaps are therefore the only state needed: a late reading shortens, splits or removes one, and a replay is a no-op.

Gaps are partitioned by end date, with open gaps in the null partition. A batch can only affect gaps
that end after its earliest reading, so older partitions are neither read nor written.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    lag,
    lead,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hazeline.functions.times import utc_date
from hazeline.operators.frames import union_by_name
from hazeline.operators.ranking import first_row_per_key
from hazeline.sources.layout import TimePartitioning, TableSpec
from hazeline.sources.schemas import LONG, TIMESTAMP, columns
from hazeline.sources.scratch import ScratchFolder
from hazeline.streaming.runner import StreamRunner

OUTAGE_THRESHOLD = timedelta(hours=48)

SENSOR_OUTAGES = TableSpec(
    name="sensor_outages",
    schema=columns(sensor_id=LONG, last_seen=TIMESTAMP, next_seen=TIMESTAMP),
    key=("sensor_id", "next_seen"),
    partitioning=TimePartitioning("next_seen", coarse_unit="year"),
    cluster_by=("sensor_id", "next_seen"),
    null_keys_match=True,
)


def track_outages(
    readings_df: DataFrame,
    runner: StreamRunner,
    threshold: timedelta = OUTAGE_THRESHOLD,
) -> StreamingQuery:
    """Maintain the table of gaps from a stream of readings, using every reading with a sensor ID and a timestamp."""
    table = runner.warehouse.table(SENSOR_OUTAGES)
    table.ensure()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with ScratchFolder(table.spark) as scratch:
            batch_gaps = scratch.keep(_find_reading_gaps(batch_df, threshold))
            min_date = batch_gaps.agg(utc_date(F.min("next_seen"))).first()[0]
            if min_date is None:
                return
            stored_gaps = table.read_partitions(
                table.partitions(start=min_date) | {None}
            )
            updates_df = scratch.keep(
                _compute_gap_updates(stored_gaps, batch_gaps, threshold)
            )
            if partitions := table.partitions_of(updates_df):
                existing_df = table.read_partitions(partitions)
                join_condition = [
                    existing_df[name].eqNullSafe(updates_df[name])
                    for name in SENSOR_OUTAGES.key
                ]
                # Overwrite all partitions in one write, so that a crash can't persist only half of a split gap.
                table.replace_partitions(
                    existing_df.join(
                        updates_df, join_condition, "left_anti"
                    ).unionByName(updates_df)
                )

    return runner.start(
        SENSOR_OUTAGES.name,
        readings_df.select("sensor_id", "datetime_utc").dropna(),
        process_batch,
    )


def get_outages_as_of(
    gaps_df: DataFrame, as_of: datetime, threshold: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Return the outages and their ``silent_hours``, ignoring any readings after ``as_of``.

    An outage that is still ongoing at ``as_of`` has a null ``next_seen``.
    """
    end_time = when(col("next_seen") <= as_of, col("next_seen"))
    duration_micros = _micros_between("last_seen", coalesce(end_time, lit(as_of)))
    duration_hours = (duration_micros / _to_micros(timedelta(hours=1))).alias(
        "silent_hours"
    )
    return gaps_df.where(duration_micros > _to_micros(threshold)).select(
        "sensor_id", "last_seen", end_time.alias("next_seen"), duration_hours
    )


def _find_reading_gaps(readings_df: DataFrame, threshold: timedelta) -> DataFrame:
    """Find each sensor's gaps from the first and last reading of each time bucket of length ``threshold``.

    No gap fits inside a bucket. By default this leaves at most one row per sensor every two days, however often it reports.
    """
    bucket_start = expr(
        f"unix_micros(datetime_utc) - pmod(unix_micros(datetime_utc), {_to_micros(threshold)})"
    )
    bounds = F.min("datetime_utc").alias("first"), F.max("datetime_utc").alias("last")
    sensor_window = Window.partitionBy("sensor_id").orderBy("slot")
    buckets_df = readings_df.groupBy("sensor_id", bucket_start.alias("slot")).agg(
        *bounds
    )
    buckets_df = buckets_df.withColumns(
        {
            "before": lag("last").over(sensor_window),
            "is_last": lead("slot").over(sensor_window).isNull(),
        }
    )
    preceding_gap = expr("struct(before AS last_seen, first AS next_seen)")
    open_gap = when(
        col("is_last"), expr("struct(last AS last_seen, timestamp(NULL) AS next_seen)")
    )
    return buckets_df.select(
        "sensor_id", inline(array_compact(array(preceding_gap, open_gap)))
    ).where(_exceeds_threshold(threshold))


def _compute_gap_updates(
    stored_gaps: DataFrame, batch_gaps: DataFrame, threshold: timedelta
) -> DataFrame:
    """Return the rows that ``batch_gaps`` inserts or updates. A removed gap is kept as a zero-length tombstone."""
    batch_sensors = batch_gaps.where("next_seen IS NULL").select("sensor_id")
    existing_gaps = stored_gaps.join(batch_sensors, "sensor_id", "left_semi")
    new_sensors = batch_sensors.join(
        stored_gaps.where("next_seen IS NULL"), "sensor_id", "left_anti"
    )
    intersections = (
        union_by_name([existing_gaps, new_sensors])
        .join(batch_gaps.toDF("sensor_id", "since", "until"), "sensor_id")
        .selectExpr(
            "sensor_id",
            "greatest(last_seen, since) AS last_seen",
            "least(next_seen, until) AS next_seen",
        )
        .where(_exceeds_threshold(threshold))
    )
    tombstones = existing_gaps.dropna(subset="next_seen").withColumn(
        "last_seen", col("next_seen")
    )
    return first_row_per_key(
        union_by_name([intersections, tombstones]), SENSOR_OUTAGES.key, ["last_seen"]
    ).subtract(existing_gaps)


def _exceeds_threshold(threshold: timedelta) -> Column:
    return coalesce(
        _micros_between("last_seen", "next_seen") > _to_micros(threshold), lit(True)
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)
