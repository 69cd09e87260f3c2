"""Test that streams produce the same final table regardless of input order, batching, failures or replays."""

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hazeline.jobs.setup import import_tables
from hazeline.queries.expected import load_expected_sql
from hazeline.queries.snapshot import SNAPSHOT_SETTINGS
from hazeline.sources.warehouse import FLU, PM25, RAW_TABLES, WEATHER, Warehouse
from hazeline.streaming.aggregates import (
    CURRENT_CONDITIONS,
    FETCH_HEALTH,
    PM25_WEATHER,
    select_daily_metrics,
)
from hazeline.streaming.catalogue import STREAMS, run_streams
from hazeline.streaming.outages import SENSOR_OUTAGES, get_outages_as_of
from hazeline.streaming.runner import StreamRunner
from hazeline.streaming.upserts import compact_ledger
from tests.builders import (
    RUN_TIME,
    SETTINGS,
    get_data_file_mtimes,
    land,
    to_local_path,
    reading,
    staged,
    collect_sorted_tuples,
)
from tests.comparison import assert_matches_sql
from tests.faults import fail_on_write_to

STREAMING_QUERIES = {
    "stream_upsert_weather": (WEATHER, ["weather_payloads"]),
    "stream_upsert_flu": (FLU, ["flu_payloads"]),
    "stream_upsert_pm25": (PM25, ["pm25_staging"]),
    "stream_pm25_weather": (PM25_WEATHER, ["pm25_raw"]),
    "stream_latest_per_sensor": (CURRENT_CONDITIONS, ["pm25_raw"]),
    "stream_sensor_outages": (SENSOR_OUTAGES, ["pm25_raw"]),
    "stream_fetch_health": (
        FETCH_HEALTH,
        ["weather_payloads", "flu_payloads", "aq_payloads"],
    ),
}


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_stream_matches_batch_result_with_out_of_order_input_and_restart(
    spark, data_root, tmp_path, name
):
    spec, streamed_tables = STREAMING_QUERIES[name]
    source_dir = data_root / "sf0.001"
    rows_by_table = {
        table: pq.read_table(source_dir / f"{table}.parquet").to_pylist()
        for table in (
            "weather_points",
            "weather_raw",
            "flu_raw",
            "pm25_raw",
            *streamed_tables,
        )
    }
    for table in streamed_tables:
        random.Random(7).shuffle(rows_by_table[table])
    inputs = land(
        tmp_path / "inputs",
        **{
            table: rows_by_table[table]
            for table in rows_by_table
            if table not in streamed_tables
        },
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), partition_unit="year")
    import_tables(inputs, warehouse, [spec] if spec in RAW_TABLES.values() else [])

    for batch_index in range(3):
        # Backdate each file to a year before the previously landed one.
        land(
            tmp_path / "inputs",
            days_old=366 * batch_index,
            **{
                table: rows_by_table[table][batch_index::3] for table in streamed_tables
            },
        )
        if batch_index == 1:
            with fail_on_write_to(f"{spec.name}.parquet"), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                run_streams(
                    [spec.name], inputs, StreamRunner(warehouse), SNAPSHOT_SETTINGS
                )
        else:
            run_streams([spec.name], inputs, StreamRunner(warehouse), SNAPSHOT_SETTINGS)

    result_df = warehouse.table(spec).read()
    result_df = (
        get_outages_as_of(result_df, SNAPSHOT_SETTINGS.run_time)
        if spec is SENSOR_OUTAGES
        else result_df
    )
    result_df = select_daily_metrics(result_df) if spec is PM25_WEATHER else result_df
    assert_matches_sql(result_df, load_expected_sql(name), str(source_dir))


def test_replayed_or_stale_batch_does_not_rewrite_table(tmp_path, warehouse):
    runner = StreamRunner(warehouse)
    inputs = land(
        tmp_path,
        pm25_staging=[staged(5, 1, 1, "2024-01-01", 5.0), staged(6, 1, 1, "unknown")],
    )
    run_streams([PM25.name], inputs, runner, SETTINGS)
    mtimes_before = get_data_file_mtimes(warehouse.table(PM25).path)

    # Delete the checkpoint's commit log so that Spark replays the batch.
    for commit_file in to_local_path(
        runner.path(PM25.name, "checkpoint", "commits")
    ).iterdir():
        commit_file.unlink()
    land(tmp_path, pm25_staging=[staged(4, 1, 1, "2024-01-01", 4.0)])
    run_streams([PM25.name], inputs, runner, SETTINGS)

    assert get_data_file_mtimes(warehouse.table(PM25).path) == mtimes_before
    assert collect_sorted_tuples(warehouse.table(PM25).read(), "value") == [(5.0,)]
    assert collect_sorted_tuples(
        warehouse.spark.read.parquet(runner.path(PM25.name, "unreadable_times")),
        "row_id",
    ) == [(6,)]


@pytest.mark.parametrize("stopped", ["pm25_raw.parquet", "ledger"])
def test_highest_precedence_rows_are_kept_after_table_or_ledger_write_failure(
    tmp_path, warehouse, stopped
):
    runner = StreamRunner(warehouse)
    month_starts = ["2024-01-01", "2024-02-01"]
    inputs = land(
        tmp_path,
        pm25_staging=[
            staged(10 + n, 1, 1, timestamp, 5.0)
            for n, timestamp in enumerate(month_starts)
        ],
    )
    with fail_on_write_to(stopped), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_streams([PM25.name], inputs, runner, SETTINGS)
    land(
        tmp_path,
        pm25_staging=[
            staged(n, 1, 1, timestamp, 4.0) for n, timestamp in enumerate(month_starts)
        ],
    )
    run_streams([PM25.name], inputs, runner, SETTINGS)
    assert collect_sorted_tuples(warehouse.table(PM25).read(), "value") == [
        (5.0,),
        (5.0,),
    ]


def test_late_readings_split_then_remove_outage(tmp_path, warehouse):
    def ingest_and_get_outages(*hours_ago):
        inputs = land(
            tmp_path,
            pm25_raw=[
                reading(1, 1, RUN_TIME - timedelta(hours=hours)) for hours in hours_ago
            ],
        )
        run_streams([SENSOR_OUTAGES.name], inputs, StreamRunner(warehouse), SETTINGS)
        outages_df = get_outages_as_of(warehouse.table(SENSOR_OUTAGES).read(), RUN_TIME)
        return [
            (hours, next_seen is not None)
            for hours, next_seen in collect_sorted_tuples(
                outages_df, "silent_hours", "next_seen"
            )
        ]

    assert ingest_and_get_outages(200, 49, -1) == [(49.0, False), (151.0, True)]
    assert ingest_and_get_outages(120, 48) == [(71.0, True), (80.0, True)]
    assert ingest_and_get_outages(152, 97) == []


def test_future_dated_reading_is_counted_in_next_run(tmp_path, warehouse):
    def ingest_and_get_outages(run_offset_hours, *reading_offset_hours):
        now = RUN_TIME + timedelta(hours=run_offset_hours)
        inputs = land(
            tmp_path,
            pm25_raw=[
                reading(1, 1, RUN_TIME + timedelta(hours=hours))
                for hours in reading_offset_hours
            ],
        )
        run_streams(
            [SENSOR_OUTAGES.name],
            inputs,
            StreamRunner(warehouse),
            replace(SETTINGS, run_time=now),
        )
        return collect_sorted_tuples(
            get_outages_as_of(warehouse.table(SENSOR_OUTAGES).read(), now),
            "silent_hours",
        )

    assert ingest_and_get_outages(0, -90, -30, 1) == [(60.0,)]
    assert ingest_and_get_outages(24, 23) == [(60.0,)]


@pytest.mark.parametrize(
    ("spec", "n_rewritten"),
    [(SENSOR_OUTAGES, 1), (PM25_WEATHER, 1), (CURRENT_CONDITIONS, 2)],
)
def test_small_recent_batch_rewrites_only_affected_partitions(
    tmp_path, warehouse, spec, n_rewritten
):
    history = [
        reading(n, n, RUN_TIME - timedelta(days=days))
        for n in range(30)
        for days in (0, 5, 10, 15)
    ]
    run_streams(
        [spec.name], land(tmp_path, pm25_raw=history), StreamRunner(warehouse), SETTINGS
    )
    mtimes_before = get_data_file_mtimes(warehouse.table(spec).path)
    recent_readings = [reading(n, n, RUN_TIME + timedelta(hours=1)) for n in (1, 2)]
    run_streams(
        [spec.name],
        land(tmp_path, pm25_raw=recent_readings),
        StreamRunner(warehouse),
        SETTINGS,
    )
    changed_partitions = {
        Path(name).parent
        for name, _ in mtimes_before.items()
        ^ get_data_file_mtimes(warehouse.table(spec).path).items()
    }
    assert len(changed_partitions) == n_rewritten < len(mtimes_before) - 2


def test_changing_bucket_count_keeps_one_row_per_sensor(tmp_path, warehouse):
    for n_buckets in (2, 5):
        inputs = land(
            tmp_path,
            pm25_raw=[
                reading(n, n, f"2024-01-0{n_buckets}", float(n_buckets))
                for n in range(20)
            ],
        )
        settings = replace(SETTINGS, sensor_buckets=n_buckets)
        run_streams(
            [CURRENT_CONDITIONS.name], inputs, StreamRunner(warehouse), settings
        )
    assert (
        collect_sorted_tuples(warehouse.table(CURRENT_CONDITIONS).read(), "value")
        == [(5.0,)] * 20
    )


def test_compacted_ledger_has_one_entry_per_key_and_still_rejects_stale_rows(
    spark, tmp_path, warehouse
):
    runner = StreamRunner(warehouse)
    for row_id in (1, 9, 5):
        compact_ledger(runner, warehouse.table(PM25))
        inputs = land(
            tmp_path, pm25_staging=[staged(row_id, 1, 1, "2024-01-01", float(row_id))]
        )
        run_streams([PM25.name], inputs, runner, SETTINGS)
    assert collect_sorted_tuples(
        spark.read.parquet(runner.path(PM25.name, "ledger")), "precedence.row_id"
    ) == [(9,)]
    assert collect_sorted_tuples(warehouse.table(PM25).read(), "value") == [(9.0,)]


def test_running_stream_ingests_new_files_and_keeps_latest_reading(tmp_path, warehouse):
    inputs = land(tmp_path, pm25_raw=[reading(1, 1, "2024-01-02", None)])
    stream = STREAMS[CURRENT_CONDITIONS.name](
        inputs, StreamRunner(warehouse, interval="1 second"), SETTINGS
    )
    try:
        stream.processAllAvailable()
        land(
            tmp_path,
            pm25_raw=[
                reading(1, 1, "2024-01-01", 9.0),
                reading(2, None, "2024-01-01", -1.0),
            ],
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_sorted_tuples(
        warehouse.table(CURRENT_CONDITIONS).read(), "sensor_id", "value"
    ) == [(1, None), (2, -1.0)]
