"""Tests that jobs updating a small part of a large table do not shuffle the unchanged rows."""

import random
from dataclasses import replace

from hazeline.jobs import daily_model
from hazeline.jobs.nightly import ingest_pm25
from hazeline.sources.warehouse import PM25, WEATHER
from hazeline.streaming.catalogue import run_streams
from hazeline.streaming.runner import StreamRunner
from tests.builders import (
    SETTINGS,
    land,
    generate_readings,
    make_weather_body,
    make_point,
    capture_shuffled_bytes,
    capture_shuffled_rows,
    make_nightly_inputs,
    staged,
    table,
    collect_sorted_tuples,
    weather_payload,
    weather_row,
    capture_written_rows,
)


def test_incremental_refresh_aggregates_only_site_days_in_batch(warehouse):
    warehouse = replace(warehouse, partition_unit="month")
    warehouse.table(PM25).append(generate_readings(20_000, "2024-01-01", n_days=10))
    daily_model.rebuild_daily(warehouse, SETTINGS)
    batch_df = table(
        "pm25_staging",
        staged(1, 0, 0, "2024-01-01"),
        staged(2, 0, 0, "2024-01-02", 7.0),
    )
    with capture_shuffled_rows() as shuffled_rows:
        daily_model.load_and_refresh(batch_df, warehouse, SETTINGS)
    daily_df = warehouse.table(daily_model.PM25_DAILY).read()
    assert collect_sorted_tuples(daily_df.groupBy("pm25_avg").count()) == [
        (5.0, 20_000),
        (7.0, 1),
    ]
    assert sum(shuffled_rows) < 1000


def test_nightly_upsert_does_not_shuffle_large_partition(tmp_path, warehouse):
    inputs = make_nightly_inputs(tmp_path / "inputs")
    existing_df = generate_readings(120_000, "2023-12-20").unionByName(
        inputs[PM25.name].where("sensor_id = 2")
    )
    existing_df.write.parquet(f"{warehouse.table(PM25).path}/part_day=20231220")
    with capture_shuffled_rows() as shuffled_rows:
        result = ingest_pm25(inputs, warehouse, SETTINGS)
    assert collect_sorted_tuples(result.rows.groupBy("value").count()) == [
        (5.0, 120_000),
        (6.0, 1),
        (8.0, 1),
    ]
    assert sum(shuffled_rows) < 1000


def test_nightly_upsert_writes_unchanged_rows_of_updated_partition_once(
    tmp_path, warehouse
):
    inputs = make_nightly_inputs(tmp_path / "inputs")
    existing_df = generate_readings(120_000, "2023-12-20").unionByName(
        inputs[PM25.name].where("sensor_id = 2")
    )
    warehouse.table(PM25).append(existing_df)
    with capture_written_rows() as written_rows:
        result = ingest_pm25(inputs, warehouse, SETTINGS)
    assert collect_sorted_tuples(result.rows.groupBy("value").count()) == [
        (5.0, 120_000),
        (6.0, 1),
        (8.0, 1),
    ]
    assert sum(written_rows) < 121_000


def test_large_micro_batch_does_not_shuffle_unchanged_rows(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("hazeline.sources.table.BROADCAST_BYTES", 0)
    existing_df = table("weather_raw", weather_row("", "2024-01-01")).drop("point_id")
    existing_df = existing_df.crossJoin(
        spark.range(120_000, numPartitions=1).selectExpr("string(id) AS point_id")
    )
    existing_df.write.parquet(f"{warehouse.table(WEATHER).path}/part_day=20240101")
    revision = weather_payload(1, "7", make_weather_body({"2024-01-01": 1.0}))
    inputs = land(
        tmp_path / "inputs",
        weather_points=[make_point(1, "7")],
        weather_payloads=[revision],
    )
    with capture_shuffled_rows() as shuffled_rows:
        run_streams([WEATHER.name], inputs, StreamRunner(warehouse), SETTINGS)
    assert collect_sorted_tuples(
        warehouse.table(WEATHER).read().groupBy("temp_mean").count()
    ) == [(1.0, 1), (10.0, 119_999)]
    assert sum(shuffled_rows) < 1000


def test_streamed_rows_with_unique_keys_are_shuffled_in_full_only_on_write(
    tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("hazeline.sources.table.BROADCAST_BYTES", 0)
    warehouse.table(WEATHER).append(
        table("weather_raw", weather_row("1", "2024-01-01"))
    )
    # Use long, random dummy URLs so that they dominate the shuffle size.
    urls = [random.Random(n).randbytes(1000).hex() for n in range(1000)]
    body = make_weather_body({"2024-01-01": 1.0})
    payloads = [
        weather_payload(n, str(n), body, source_url=url) for n, url in enumerate(urls)
    ]
    revision = weather_payload(1000, "7", make_weather_body({"2024-01-01": 2.0}))
    points = [make_point(n, str(n)) for n in range(1000)]
    inputs = land(
        tmp_path / "inputs",
        weather_points=points,
        weather_payloads=[revision, *payloads],
    )
    with capture_shuffled_bytes() as shuffled_bytes:
        run_streams([WEATHER.name], inputs, StreamRunner(warehouse), SETTINGS)
    assert collect_sorted_tuples(
        warehouse.table(WEATHER).read().groupBy("temp_mean").count()
    ) == [(1.0, 999), (2.0, 1)]
    assert sum(shuffled_bytes) < 1.5 * sum(map(len, urls))
