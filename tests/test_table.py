"""Tests for table creation, schema evolution and merges, including recovery from interrupted writes."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from hazeline.jobs.setup import compute_daily_stats, import_tables
from hazeline.operators.schema import SchemaConflictError
from hazeline.sources.scratch import get_checkpoint_root
from hazeline.sources.table import BROADCAST_BYTES, MergeCounts, Table, TableNotReady
from hazeline.sources.warehouse import FLU, PM25, WEATHER, Warehouse
from tests.builders import (
    collect_multiset,
    get_data_file_mtimes,
    day,
    get_executed_plan,
    flu_row,
    to_local_path,
    generate_readings,
    reading,
    capture_scanned_rows,
    capture_shuffled_rows,
    table,
    collect_sorted_tuples,
    weather_row,
)
from tests.faults import Stopped, stop_before_move, fail_on_overwrite

JANUARY = "2024-01-31T23:30"
FEBRUARY = "2024-02-01T00:30"
MARCH = "2024-03-15"


@pytest.fixture
def readings(warehouse):
    target = warehouse.table(PM25)
    rows = [
        reading(1, 1, JANUARY, 1.0, unit="a"),
        reading(1, 1, JANUARY, 2.0),
        reading(None, 1, JANUARY, 3.0),
    ]
    target.append(
        table("pm25_raw", *rows, reading(1, 1, FEBRUARY, 4.0), reading(1, 1, None, 5.0))
    )
    return target


def values(target):
    return [value for (value,) in collect_sorted_tuples(target.read(), "value")]


def test_new_table_is_empty_and_exposes_schema_to_parquet_readers(spark, warehouse):
    target = warehouse.table(WEATHER)
    assert target.stored_schema() is None
    target.ensure()
    assert target.read().count() == 0
    assert spark.read.parquet(target.path).schema == WEATHER.schema.toNullable()


@pytest.mark.parametrize(
    "broadcast_bytes", [0, BROADCAST_BYTES], ids=["large batch", "small batch"]
)
def test_merge_updates_all_matching_rows_and_rewrites_only_affected_files(
    readings, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("hazeline.sources.table.BROADCAST_BYTES", broadcast_bytes)
    mtimes_before = get_data_file_mtimes(readings.path)
    batch_rows = [
        reading(1, 1, JANUARY, 9.0),
        reading(1, 1, FEBRUARY, 4.0),
        reading(2, 1, FEBRUARY, 7.0),
        reading(1, 1, MARCH, 8.0),
    ]
    assert readings.merge(table("pm25_raw", *batch_rows)) == MergeCounts(
        inserted=2, updated=1, unchanged=1
    )
    assert collect_sorted_tuples(readings.read(), "value", "unit") == [
        (value, None) for value in (3.0, 4.0, 5.0, 7.0, 8.0, 9.0, 9.0)
    ]
    rewritten_files = (
        mtimes_before.items() - get_data_file_mtimes(readings.path).items()
    )
    assert {Path(name).parent.name for name, _ in rewritten_files} == {
        "part_day=20240131"
    }


def test_repeated_merge_and_empty_batches_write_no_files(readings):
    batch_df = table(
        "pm25_raw", reading(1, 1, JANUARY, None), reading(1, 1, MARCH, 8.0)
    )
    readings.merge(batch_df)
    mtimes = get_data_file_mtimes(readings.path)
    assert readings.merge(batch_df) == MergeCounts(unchanged=2)
    assert readings.merge(table("pm25_raw")) == MergeCounts()
    readings.append(table("pm25_raw"))
    assert get_data_file_mtimes(readings.path) == mtimes


def test_merge_inserts_rows_with_null_keys(readings):
    batch_df = table(
        "pm25_raw", reading(None, 1, JANUARY, 6.0), reading(1, 1, None, 7.0)
    )
    assert readings.merge(batch_df) == MergeCounts(inserted=2)
    assert values(readings) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]


def test_merge_rejects_batch_with_duplicate_keys(readings):
    with pytest.raises(ValueError, match="repeats a key"):
        readings.merge(
            table("pm25_raw", reading(1, 1, MARCH, 1.0), reading(1, 1, MARCH, 2.0))
        )
    assert values(readings) == [1.0, 2.0, 3.0, 4.0, 5.0]


@pytest.mark.parametrize("write", [Table.append, Table.overwrite, Table.merge])
def test_null_in_required_column_raises_without_writing(warehouse, write):
    target = warehouse.table(WEATHER)
    target.append(table("weather_raw", weather_row("a", "2024-01-01")))
    mtimes = get_data_file_mtimes(target.path)
    with pytest.raises(PySparkException, match="null in required column lat"):
        write(
            target,
            table(
                "weather_raw",
                weather_row("b", "2024-01-01"),
                weather_row("c", "2024-01-01", lat=None),
            ),
        )
    assert get_data_file_mtimes(target.path) == mtimes


def test_overwrite_replaces_all_rows_even_when_reading_from_same_table(readings):
    readings.overwrite(readings.read().where("value >= 4"))
    assert values(readings) == [4.0, 5.0]
    readings.overwrite(table("pm25_raw"))
    assert values(readings) == []


def test_date_range_read_prunes_partitions(readings):
    df = readings.read(day("2024-02-01"), day("2024-02-01"))
    assert collect_sorted_tuples(df, "value") == [(4.0,)]
    assert {Path(name).parent.name for name in df.inputFiles()} == {"part_day=20240201"}
    assert readings.read(start=day("2024-02-02")).count() == 0


def test_count_includes_null_and_duplicate_rows_without_full_scan(warehouse):
    target = warehouse.table(PM25)
    target.ensure()
    assert target.count() == 0
    target.append(table("pm25_raw", *[reading(None, None, None, None)] * 3))
    assert target.count() == 3
    target.append(generate_readings(1000, MARCH, n_days=2))
    with capture_scanned_rows() as scan_counts:
        assert target.count() == 1003
    assert sum(scan_counts) == len(get_data_file_mtimes(target.path))
    with fail_on_overwrite(), pytest.raises(Stopped):
        target.merge(table("pm25_raw", reading(0, 0, MARCH, 9.0)))
    with pytest.raises(TableNotReady, match="unfinished"):
        target.count()


def test_files_are_sorted_by_entity(warehouse):
    target = replace(warehouse, partition_unit="month").table(WEATHER)
    target.append(
        table(
            "weather_raw",
            *(weather_row(p, f"2024-01-0{n}") for n in (1, 2) for p in "cab"),
        )
    )
    (file,) = get_data_file_mtimes(target.path)
    assert pq.read_table(to_local_path(target.path) / file)[
        "point_id"
    ].to_pylist() == list("aabbcc")


def test_merges_rewrite_only_updated_partition_without_increasing_file_count(warehouse):
    target = warehouse.table(PM25)
    target.append(
        table("pm25_raw", *(reading(n, n, f"2024-01-0{1 + n % 3}") for n in range(300)))
    )
    mtimes_before = get_data_file_mtimes(target.path)
    for run in (1, 2):
        inserts = (reading(1000 * run + n, n, "2024-01-02") for n in range(100))
        target.merge(
            table(
                "pm25_raw", reading(1, 1, "2024-01-02", float(run)), *inserts
            ).repartition(4)
        )
    mtimes_after = get_data_file_mtimes(target.path)
    assert {
        Path(name).parent.name
        for name, _ in mtimes_before.items() ^ mtimes_after.items()
    } == {"part_day=20240102"}
    assert len(mtimes_after) == len(mtimes_before) == 3


def test_compact_combines_files_in_range_and_skips_compacted_partitions(readings):
    def count_files_per_partition():
        return {
            partition: size.n_files for partition, size in readings.file_sizes().items()
        }

    readings.append(
        table("pm25_raw", reading(2, 2, FEBRUARY, 6.0), reading(2, 2, None, 7.0))
    )
    january_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(readings.path).items()
        if "=20240131" in name
    }
    readings.compact(day("2024-01-01"), day("2024-02-10"))
    assert count_files_per_partition() == {20240131: 1, 20240201: 1, None: 2}
    with fail_on_overwrite(), pytest.raises(Stopped):
        readings.compact()
    readings.compact()
    assert count_files_per_partition() == {20240131: 1, 20240201: 1, None: 1}
    assert january_mtimes.items() < get_data_file_mtimes(readings.path).items()
    assert values(readings) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]


def test_compacting_large_partition_writes_multiple_files_and_is_idempotent(warehouse):
    target = warehouse.table(PM25)
    for offset in range(8):
        target.append(
            table(
                "pm25_raw",
                *(reading(n, n, MARCH, n / 7) for n in range(offset, 16_000, 8)),
            )
        )
    file_bytes = target.file_sizes()[20240315].n_bytes // 4
    target.compact(file_bytes=file_bytes)
    mtimes = get_data_file_mtimes(target.path)
    target.compact(file_bytes=file_bytes)
    assert 1 < len(mtimes) <= 5 and get_data_file_mtimes(target.path) == mtimes
    assert target.read().count() == 16_000


def test_ensure_migrates_schema_and_partitioning_and_preserves_extra_columns(warehouse):
    target = warehouse.table(FLU)
    legacy_df = (
        table("flu_raw", flu_row("ca", 202401), flu_row("ca", 202401))
        .drop("ili")
        .selectExpr("*", "'kept' AS note")
    )
    legacy_df.write.parquet(target.path)
    target.ensure()
    mtimes = get_data_file_mtimes(target.path)
    assert {Path(name).parent.name for name in mtimes} == {"part_day=20240101"}
    assert target.ensure().names == [*legacy_df.columns, "ili"]
    assert get_data_file_mtimes(target.path) == mtimes

    target.merge(
        table("flu_raw", flu_row("ca", 202401, ili=2.0), flu_row("ca", 202402, ili=3.0))
    )
    assert collect_sorted_tuples(target.read(), "ili", "note") == [
        (2.0, "kept"),
        (2.0, "kept"),
        (3.0, None),
    ]


def test_adding_column_does_not_rewrite_data(spark, warehouse):
    old_spec = replace(
        FLU, schema=StructType([field for field in FLU.schema if field.name != "ili"])
    )
    warehouse.table(old_spec).append(table("flu_raw", flu_row("ca", 202401)))
    target = warehouse.table(FLU)
    mtimes = get_data_file_mtimes(target.path)
    target.ensure()
    assert get_data_file_mtimes(target.path) == mtimes
    assert collect_sorted_tuples(spark.read.parquet(target.path), "epiweek", "ili") == [
        (202401, None)
    ]


def test_type_conflict_reports_column_and_leaves_table_unchanged(warehouse):
    target = warehouse.table(FLU)
    table(
        "flu_legacy", {"region": "ca", "release_date": day("2024-01-01")}
    ).write.parquet(target.path)
    mtimes = get_data_file_mtimes(target.path)
    with pytest.raises(SchemaConflictError, match="release_date is stored as date"):
        target.append(table("flu_raw", flu_row("ca", 202401)))
    assert get_data_file_mtimes(target.path) == mtimes


def test_ensure_rejects_unexpected_subdirectory_without_deleting_files(warehouse):
    target = warehouse.table(FLU)
    df = table("flu_raw", flu_row("ca", 202401))
    df.write.parquet(target.path)
    df.write.parquet(f"{target.path}/archive")
    mtimes = get_data_file_mtimes(target.path)
    with pytest.raises(ValueError, match="also holds archive"):
        target.ensure()
    assert get_data_file_mtimes(target.path) == mtimes


def test_partition_unit_override_is_applied_once_and_persists(
    spark, warehouse, readings
):
    Warehouse(spark, warehouse.root, partition_unit="month").table(PM25).ensure()
    mtimes = get_data_file_mtimes(readings.path)
    assert {"part_month=202401", "part_month=202402"} < {
        Path(name).parent.name for name in mtimes
    }
    reopened = warehouse.table(PM25)
    reopened.ensure()
    assert get_data_file_mtimes(readings.path) == mtimes
    assert (reopened.read().columns, values(reopened)) == (
        PM25.schema.names,
        [1.0, 2.0, 3.0, 4.0, 5.0],
    )


def test_merge_interrupted_during_partition_overwrite_recovers_without_data_loss(
    warehouse, readings
):
    batch_df = table("pm25_raw", reading(1, 1, JANUARY, 9.0), reading(1, 1, MARCH, 8.0))
    with fail_on_overwrite(), pytest.raises(Stopped):
        readings.merge(batch_df)
    assert (3.0,) not in collect_sorted_tuples(
        warehouse.spark.read.parquet(readings.path), "value"
    )
    with pytest.raises(TableNotReady, match="unfinished"):
        readings.read()

    reopened = warehouse.table(PM25)
    reopened.merge(batch_df)
    assert values(reopened) == [3.0, 4.0, 5.0, 8.0, 9.0, 9.0]
    # The recovered write must not be replayed over later changes.
    reopened.merge(table("pm25_raw", reading(1, 1, JANUARY, 10.0)))
    reopened.ensure()
    assert values(reopened) == [3.0, 4.0, 5.0, 8.0, 10.0, 10.0]


@pytest.mark.parametrize(
    "move", [None, 1, 2], ids=["in the overwrite", "after it", "between two files"]
)
def test_merge_interrupted_while_reusing_files_recovers_without_loss_or_duplicates(
    warehouse, readings, monkeypatch, move
):
    monkeypatch.setattr("hazeline.sources.table.MIN_CARRIED_BYTES", 0)
    readings.append(
        table("pm25_raw", reading(2, 2, JANUARY, 6.0), reading(2, 2, FEBRUARY, 7.0))
    )
    batch_df = table(
        "pm25_raw", reading(1, 1, JANUARY, 9.0), reading(1, 1, FEBRUARY, 8.0)
    )
    with stop_before_move(move) if move else fail_on_overwrite(), pytest.raises(
        Stopped
    ):
        readings.merge(batch_df)
    with pytest.raises(TableNotReady, match="unfinished"):
        readings.read()
    reopened = warehouse.table(PM25)
    assert reopened.merge(batch_df) == MergeCounts(unchanged=2)
    assert values(reopened) == [3.0, 5.0, 6.0, 7.0, 8.0, 9.0, 9.0]


@pytest.mark.parametrize(
    "broadcast_bytes", [0, BROADCAST_BYTES], ids=["large batch", "small batch"]
)
def test_reused_files_stay_intact_and_sorted_with_bounded_file_count(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("hazeline.sources.table.BROADCAST_BYTES", broadcast_bytes)
    target = Warehouse(
        spark, str(tmp_path / "a warehouse"), partition_unit="month"
    ).table(PM25)
    df = generate_readings(60_000, MARCH, n_days=2)
    for predicate in ("sensor_id % 3 = 0", "sensor_id % 3 > 0"):
        target.append(df.where(predicate))
    for value in (6.0, 7.0):
        batch_df = table(
            "pm25_raw", *(reading(n, n, MARCH, value) for n in range(0, 1000, 2))
        )
        assert target.merge(batch_df) == MergeCounts(updated=500)
    assert collect_sorted_tuples(target.read().groupBy("value").count()) == [
        (5.0, 59_500),
        (7.0, 500),
    ]
    assert collect_multiset(target.read().select("sensor_id")) == collect_multiset(
        df.select("sensor_id")
    )
    assert len(get_data_file_mtimes(target.path)) == 3 and not get_data_file_mtimes(
        target.path + ".pending"
    )
    for file in get_data_file_mtimes(target.path):
        location_ids = pq.read_table(to_local_path(target.path) / file)[
            "location_id"
        ].to_pylist()
        assert location_ids == sorted(location_ids)


def test_interrupted_repartitioning_recovers_without_data_loss(
    spark, warehouse, readings
):
    with fail_on_overwrite(), pytest.raises(Stopped):
        Warehouse(spark, warehouse.root, partition_unit="year").table(PM25).ensure()
    reopened = warehouse.table(PM25)
    reopened.ensure()
    assert (reopened.partitioning.unit, values(reopened)) == (
        "year",
        [1.0, 2.0, 3.0, 4.0, 5.0],
    )


def test_merge_cleans_up_checkpoint_and_staging_files(spark, readings):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    mtimes_before = get_data_file_mtimes(checkpoint_dir)
    readings.merge(table("pm25_raw", reading(1, 1, JANUARY, 9.0)))
    assert (
        get_data_file_mtimes(checkpoint_dir),
        get_data_file_mtimes(readings.path + ".pending"),
    ) == (mtimes_before, {})


def test_uncommitted_files_from_killed_append_are_never_committed(readings):
    # Hadoop's output committer keeps a completed task's files here until the job commits.
    task_output_dir = (
        to_local_path(readings.path)
        / "_temporary"
        / "0"
        / "task_202401010000_0001_m_000000"
        / "part_day=20240315"
    )
    batch_df = table("pm25_raw", reading(1, 1, MARCH, 8.0))
    batch_df.write.parquet(str(task_output_dir))
    readings.merge(batch_df)
    assert values(readings) == [1.0, 2.0, 3.0, 4.0, 5.0, 8.0]


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, BROADCAST_BYTES], ids=["large batch", "small batch"]
)
def test_merge_rewrites_large_partition_without_shuffling_it(
    warehouse, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("hazeline.sources.table.BROADCAST_BYTES", broadcast_bytes)
    target = warehouse.table(PM25)
    generate_readings(300_000, MARCH).write.parquet(f"{target.path}/part_day=20240315")
    with capture_shuffled_rows() as shuffle_counts:
        merge_counts = target.merge(
            table("pm25_raw", reading(1, 1, MARCH, 9.0), reading(1, 2, MARCH, 8.0))
        )
    assert (
        merge_counts == MergeCounts(inserted=1, updated=1)
        and sum(shuffle_counts) < 1000
    )
    assert collect_sorted_tuples(target.read().groupBy("value").count()) == [
        (5.0, 299_999),
        (8.0, 1),
        (9.0, 1),
    ]
    for file in get_data_file_mtimes(target.path):
        location_ids = pq.read_table(to_local_path(target.path) / file)[
            "location_id"
        ].to_pylist()
        assert location_ids == sorted(location_ids)


@pytest.mark.parametrize(
    "n_days, max_rows, n_moved",
    [(1, 200_000, 500), (10, 200_000, 100_500), (1, 99_999, 100_500)],
    ids=["in order", "scattered", "too many for a task"],
)
def test_import_shuffles_only_rows_that_need_repartitioning(
    spark, warehouse, monkeypatch, n_days, max_rows, n_moved
):
    monkeypatch.setattr("hazeline.sources.table.MAX_ROWS_PER_SORT", max_rows)
    source_df = generate_readings(100_000, MARCH, n_days).unionByName(
        generate_readings(500, "2023-01-01", n_days=2)
    )
    source_df.coalesce(1).write.parquet(warehouse.path("export"))
    with capture_shuffled_rows() as shuffle_counts:
        import_tables(
            {PM25.name: spark.read.parquet(warehouse.path("export"))}, warehouse, [PM25]
        )
    assert max(shuffle_counts) == n_moved
    assert collect_multiset(warehouse.table(PM25).read()) == collect_multiset(source_df)


@pytest.mark.parametrize("unit", ["day", "month"])
def test_import_scans_source_once_to_count_and_once_to_write(spark, warehouse, unit):
    rows_with_nulls = [
        reading(1, 1, None),
        reading(1, 1, None),
        reading(None, None, JANUARY, None),
        reading(None, None, None),
    ]
    source_df = generate_readings(10_000, MARCH, n_days=90).unionByName(
        table("pm25_raw", *rows_with_nulls)
    )
    source_df.write.parquet(warehouse.path("export"))
    target = replace(warehouse, partition_unit=unit).table(PM25)
    with capture_scanned_rows() as scan_counts:
        target.overwrite(spark.read.parquet(warehouse.path("export")), is_stored=True)
    assert collect_multiset(target.read()) == collect_multiset(source_df)
    assert sum(scan_counts) == 2 * 10_004
    assert len(get_data_file_mtimes(target.path)) == len(target.partitions())


def test_import_distributes_duplicate_rows_across_tasks(spark, warehouse):
    duplicates_df = (
        table("pm25_raw", reading(1, 1, JANUARY))
        .crossJoin(spark.range(500, numPartitions=1))
        .drop("id")
    )
    for _ in range(8):
        duplicates_df.coalesce(1).write.parquet(warehouse.path("export"), mode="append")
    target = warehouse.table(PM25)
    target.overwrite(spark.read.parquet(warehouse.path("export")), is_stored=True)
    row_counts = [
        pq.read_metadata(to_local_path(target.path) / file).num_rows
        for file in get_data_file_mtimes(target.path)
    ]
    assert sum(row_counts) == 4000 and max(row_counts) <= 1000


def test_importing_empty_export_creates_empty_table(spark, warehouse):
    table("pm25_raw").write.parquet(warehouse.path("export"))
    target = warehouse.table(PM25)
    target.overwrite(spark.read.parquet(warehouse.path("export")), is_stored=True)
    assert target.is_empty() and values(target) == []


def test_merge_does_not_sample_rewritten_rows(warehouse):
    target = warehouse.table(PM25)
    target.append(generate_readings(4000, MARCH, n_days=2))
    batch_df = table(
        "pm25_raw", reading(0, 0, MARCH, 9.0), reading(1, 1, "2024-03-16", 9.0)
    )
    with capture_scanned_rows() as scan_counts:
        assert target.merge(batch_df) == MergeCounts(updated=2)
    assert collect_sorted_tuples(target.read().groupBy("value").count()) == [
        (5.0, 3998),
        (9.0, 2),
    ]
    assert sum(scan_counts) < 4.1 * 4000


def test_daily_stats_count_entities_without_shuffling_every_entity_day_pair():
    dated_df = generate_readings(101 * 90, "1969-12-01", n_days=90)
    undated_df = table(
        "pm25_raw", reading(1, 1, None), reading(2, 1, None), reading(3, None, None)
    )
    df = dated_df.withColumn("location_id", dated_df.location_id % 101).unionByName(
        undated_df
    )
    with capture_shuffled_rows() as shuffle_counts:
        daily_stats = collect_sorted_tuples(
            compute_daily_stats(PM25, df), "day", "row_count", "n_entities", "value_sum"
        )
    assert daily_stats[:2] == [(None, 3, 1, 15.0), (day("1969-12-01"), 101, 101, 505.0)]
    assert [metrics for _, *metrics in daily_stats[1:]] == [[101, 101, 505.0]] * 90
    assert sum(shuffle_counts) < 1000


def test_salt_is_not_included_in_shuffled_rows(warehouse):
    plan = get_executed_plan(
        warehouse.table(PM25)._clustered(generate_readings(10, MARCH))
    )
    exchange, _, child_plan = plan.partition("Exchange")[2].partition("\n")
    assert " hash(" in exchange and "hash(" not in child_plan
