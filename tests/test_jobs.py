"""End-to-end tests for the batch jobs, using a small set of landed API responses."""

import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hazeline.jobs import daily_model, nightly, pm25_loads, range_loads, repairs, setup
from hazeline.jobs.publish import read_gold_models_between
from hazeline.plans.feeds import WeatherFeed
from hazeline.plans.models import MODELS, Models
from hazeline.queries.models import publish_models
from hazeline.sources import weather
from hazeline.sources.inputs import Inputs
from hazeline.sources.table import MergeCounts, TableNotReady
from hazeline.sources.warehouse import FLU, PM25, RAW_TABLES, WEATHER, Warehouse
from tests.builders import (
    EARLIER_TIME,
    RUN_TIME,
    SETTINGS,
    collect_multiset,
    get_data_file_mtimes,
    day,
    get_executed_plan,
    flu_row,
    land,
    to_local_path,
    generate_readings,
    make_weather_body,
    reading,
    capture_scanned_rows,
    make_nightly_inputs,
    staged,
    table,
    collect_sorted_tuples,
    utc,
    weather_payload,
    weather_row,
)
from tests.faults import Stopped, fail_on_overwrite, fail_on_nth_write


@pytest.fixture
def inputs(tmp_path):
    return make_nightly_inputs(tmp_path / "inputs")


@pytest.fixture
def filled(inputs, warehouse):
    setup.import_tables(inputs, warehouse)
    return warehouse


def read_raw_tables(warehouse):
    return [
        collect_multiset(warehouse.table(spec).read()) for spec in RAW_TABLES.values()
    ]


def test_ingest_weather_inserts_only_missing_days_and_reports_failures(inputs, filled):
    result = nightly.ingest_weather(inputs, filled, SETTINGS)
    assert collect_sorted_tuples(
        filled.table(WEATHER).read(), "date", "temp_mean", "inserted_at"
    ) == [
        (day("2024-01-01"), 10.0, EARLIER_TIME),
        (day("2024-01-02"), None, RUN_TIME),
        (day("2024-01-03"), 3.0, RUN_TIME),
    ]
    assert (result.counts, result.row_count) == (MergeCounts(inserted=2), 3)
    assert collect_sorted_tuples(
        result.reports["bad_responses"], "payload_id", "status"
    ) == [(3, "failed")]
    assert collect_sorted_tuples(
        result.reports["failed_ranges"], "entity", "attempts"
    ) == [("b", 1)]
    assert collect_sorted_tuples(result.reports["summary"].drop("feed")) == [
        (None, 2, 19, 2, 17),
        ("a", 1, 9, 2, 7),
        ("b", 1, 10, 0, 10),
    ]

    mtimes_before = get_data_file_mtimes(filled.table(WEATHER).path)
    assert nightly.ingest_weather(inputs, filled, SETTINGS).counts == MergeCounts()
    assert get_data_file_mtimes(filled.table(WEATHER).path) == mtimes_before


def test_ingest_flu_creates_table_and_reports_rejected_records(inputs, warehouse):
    result = nightly.ingest_flu(inputs, warehouse, SETTINGS)
    assert collect_sorted_tuples(warehouse.table(FLU).read(), "epiweek", "wili") == [
        (202401, 5.0),
        (202402, -1.0),
    ]
    assert collect_sorted_tuples(result.reports["rejected_records"], "reason") == [
        ("no_week",)
    ]


def test_reversed_date_range_is_rejected_before_any_write(inputs, warehouse):
    with pytest.raises(ValueError, match="before its start"):
        nightly.run_nightly_pipeline(
            inputs, warehouse, replace(SETTINGS, end=day("2023-01-01"))
        )
    assert not Path(warehouse.root).exists()


def test_upsert_responses_updates_existing_days_with_revisions(inputs, filled):
    feed = WeatherFeed(inputs)
    result = range_loads.upsert_responses(
        feed, inputs["weather_payloads"], filled, SETTINGS
    )
    assert result.counts == MergeCounts(inserted=3, updated=1)
    first_day_df = filled.table(WEATHER).read(day("2024-01-01"), day("2024-01-01"))
    assert collect_sorted_tuples(first_day_df, "temp_mean", "inserted_at") == [
        (1.0, RUN_TIME)
    ]


def test_nightly_retry_after_any_failed_table_write_matches_uninterrupted_run(
    spark, inputs, filled, tmp_path
):
    report = nightly.run_nightly_pipeline(inputs, filled, SETTINGS)
    assert collect_sorted_tuples(
        report.where("layer != 'silver'"),
        "relation",
        "row_count",
        "rows_added",
        "failures",
    ) == [
        ("flu_raw", 2, 1, None),
        ("flu_weather", 2, None, 1),
        ("pm25_raw", 3, 1, None),
        ("pm25_weather", 3, None, 0),
        ("weather_raw", 3, 2, None),
    ]
    for write_number in (1, 2, 3, 4):
        retry_warehouse = Warehouse(spark, str(tmp_path / f"broken{write_number}"))
        setup.import_tables(inputs, retry_warehouse)
        with fail_on_nth_write(write_number), pytest.raises(Stopped):
            nightly.run_nightly_pipeline(inputs, retry_warehouse, SETTINGS)
        assert collect_multiset(
            nightly.run_nightly_pipeline(inputs, retry_warehouse, SETTINGS)
        ) == collect_multiset(report)
        assert read_raw_tables(retry_warehouse) == read_raw_tables(filled)


def test_incremental_run_parses_only_new_payloads_loads_late_data_and_keeps_counts_on_rerun(
    spark, inputs, filled
):
    def run_load(settings):
        return collect_sorted_tuples(
            nightly.run_nightly_load(inputs, filled, settings),
            "feed",
            "responses_read",
            "rows_added",
        )

    assert run_load(SETTINGS) == [("flu", 1, 1), ("pm25", 5, 1), ("weather", 3, 2)]
    # Drop the bodies of processed payloads, so a run that re-parsed them would miss 31 December.
    for file in Path(inputs.path("weather_payloads")).iterdir():
        pq.write_table(pq.read_table(file).drop_columns("body"), file)
    bodies = {
        0: make_weather_body({"2024-01-01": 9.0}),
        4: make_weather_body({"2024-01-05": 9.0}),
    }
    late_payloads = [
        weather_payload(n, "b", body, fetched_at=utc("2020-01-01"))
        for n, body in bodies.items()
    ]
    land(Path(inputs.folder), weather_payloads=late_payloads)

    next_run_settings = replace(
        SETTINGS, run_time=RUN_TIME + timedelta(days=1), start=day("2023-12-31")
    )
    assert (
        run_load(next_run_settings)
        == run_load(next_run_settings)
        == [("flu", 0, 0), ("pm25", 0, 0), ("weather", 2, 3)]
    )
    summaries_df = spark.read.parquet(
        filled.path(
            "reports", "ingest_weather", "summary", f"run={next_run_settings.run_name}"
        )
    )
    assert collect_sorted_tuples(
        summaries_df.where("entity IS NULL"), "attempt", "rows_loaded"
    ) == [(1, 3), (2, 0)]


def test_nightly_run_scans_unchanged_readings_only_for_assertions(inputs, filled):
    edge_cases_df = table(
        "pm25_raw",
        reading(1, 1, None),
        reading(1, 1, None),
        reading(None, None, "2020-01-01", None),
    )
    filled.table(PM25).append(
        generate_readings(10_000, "2020-01-01").unionByName(edge_cases_df)
    )
    with capture_scanned_rows() as scanned_rows:
        report = nightly.run_nightly_pipeline(inputs, filled, SETTINGS)
    assert collect_sorted_tuples(report.where("relation LIKE 'pm25%'")) == [
        ("pm25_daily", "silver", 10_004, None, 2),
        ("pm25_measurements", "silver", 10_004, None, 2),
        ("pm25_raw", "raw", 10_006, 1, None),
        ("pm25_weather", "gold", 10_004, None, 1),
    ]
    assert sum(scanned_rows) < 2.1 * 10_000


def test_responses_are_decoded_again_after_interrupted_decode(inputs, filled):
    decoded_df = weather.decode(inputs["weather_payloads"])
    partial_output_dir = to_local_path(
        filled.path("decoded", "weather", f"{SETTINGS.run_name}-stopped")
    )
    decoded_df.where("pos = 0").write.parquet(str(partial_output_dir))
    (partial_output_dir / "_SUCCESS").unlink()
    assert nightly.ingest_weather(inputs, filled, SETTINGS).counts == MergeCounts(
        inserted=2
    )


def test_backfill_loads_overlapping_day_once_and_is_idempotent(inputs, filled):
    weather_requests = [
        (1, "weather", "a", "2023-12-30", "2024-01-02"),
        (2, "weather", "a", "2024-01-02", "2024-01-02"),
    ]
    land(
        Path(inputs.folder),
        backfill_requests=[
            *weather_requests,
            (3, "flu", "ca", "2024-01-03", ""),
            (4, "flu", "ca", "soon"),
        ],
    )
    report_columns = "request_id", "error", "n_stored", "n_loaded", "still_missing"
    assert collect_sorted_tuples(
        range_loads.process_backfill_requests(inputs, filled, SETTINGS), *report_columns
    ) == [
        (1, None, 1, 2, 1),
        (2, None, 0, 1, 0),
        (3, None, 1, 1, 0),
        (4, "bad_start", None, None, None),
    ]
    mtimes_before = get_data_file_mtimes(filled.table(WEATHER).path)
    assert (
        range_loads.process_backfill_requests(inputs, filled, SETTINGS)
        .where("n_loaded > 0")
        .isEmpty()
    )
    assert (
        get_data_file_mtimes(filled.table(WEATHER).path) == mtimes_before
        and filled.table(WEATHER).read().count() == 3
    )


def test_published_views_match_models_and_reflect_later_loads(spark, inputs, filled):
    settings = replace(
        SETTINGS,
        silver_schema="clean",
        gold_schema="joined",
        region_label="it's \\ {x}",
    )
    nightly.publish_warehouse(inputs, filled, settings)
    published = nightly.publish_warehouse(inputs, filled, settings)
    models = Models(spark, inputs, settings)
    assert {name: collect_multiset(published[name]) for name in MODELS} == {
        name: collect_multiset(models[name]) for name in MODELS
    }
    assert {
        t.name for t in spark.catalog.listTables("clean") if t.tableType != "VIEW"
    } == {"week_dimension"}

    filled.table(WEATHER).append(
        table(
            "weather_raw",
            weather_row("z", "2023-12-20", 7.0, region_label="IT'S \\ {X}"),
        )
    )
    filled.table(PM25).merge(table("pm25_raw", reading(2, 10, "2023-12-20", 99.0)))
    assert (99.0, 7.0) in collect_sorted_tuples(
        spark.sql("SELECT pm25_avg, temp_mean FROM joined.pm25_weather")
    )


def test_gold_read_of_one_day_or_week_prunes_partitions(spark, inputs, filled):
    extra_weather_df = table(
        "weather_raw",
        weather_row("a", "2023-12-21"),
        weather_row("a", "2024-01-07", 0.0),
    )
    filled.table(WEATHER).append(extra_weather_df)
    filled.table(FLU).append(table("flu_raw", flu_row("ca", 202351)))
    nightly.publish_warehouse(inputs, filled, SETTINGS)

    one_day_df = read_gold_models_between(
        spark, day("2023-12-21"), day("2023-12-21"), SETTINGS
    )["pm25_weather"]
    one_week_df = read_gold_models_between(
        spark, day("2023-12-19"), day("2024-01-01"), SETTINGS
    )["flu_weather"]
    for df in (one_day_df, one_week_df):
        raw_scans = re.findall(
            r"FileScan parquet \[[^]]*part_day.*", get_executed_plan(df)
        )
        assert len(raw_scans) >= 2 and all(
            re.search(r"PartitionFilters: \[[^]]*make_date", scan) for scan in raw_scans
        )
    assert collect_sorted_tuples(one_day_df, "measurement_date", "temp_mean") == [
        (day("2023-12-21"), 10.0)
    ]
    assert collect_sorted_tuples(
        one_week_df, "epiweek", "week_start", "temp_mean_epiwk"
    ) == [(202401, day("2024-01-01"), 5.0)]


def test_gold_read_of_one_week_scans_only_seven_days_of_weather(spark, inputs, filled):
    monday = day("2020-12-28")
    weather_rows = [
        weather_row("a", monday + timedelta(n), float(n)) for n in range(-10, 20)
    ]
    filled.table(WEATHER).append(
        table("weather_raw", *weather_rows, weather_row("b", monday, None))
    )
    flu_rows = [
        flu_row("ca", 202053),
        flu_row("ca", 202053),
        flu_row("ca", 202053, None),
        flu_row("ca", 202101),
    ]
    filled.table(FLU).append(table("flu_raw", *flu_rows))
    nightly.publish_warehouse(inputs, filled, SETTINGS)

    with capture_scanned_rows() as scanned_rows:
        rows = collect_multiset(
            read_gold_models_between(spark, monday, monday, SETTINGS)["flu_weather"][
                "epiweek", "wili", "temp_mean_epiwk"
            ]
        )
    assert rows == {(202053, 1.0, 3.0): 2, (202053, None, 3.0): 1}
    assert max(scanned_rows) == 8


def test_publish_fails_while_a_write_is_incomplete(inputs, filled):
    with fail_on_overwrite(), pytest.raises(Stopped):
        pm25_loads.upsert_staged_readings(inputs["pm25_staging"], filled, SETTINGS)
    with pytest.raises(TableNotReady, match="unfinished"):
        nightly.publish_warehouse(inputs, filled, SETTINGS)


def test_trial_publish_preserves_existing_views_and_drops_temporary_schemas(
    spark, inputs, filled, tmp_path
):
    settings = replace(SETTINGS, silver_schema="real_silver", gold_schema="real_gold")
    empty_dir = land(tmp_path / "empty").folder
    publish_models(spark, empty_dir, settings)
    nightly.publish_warehouse(inputs, filled, settings)
    assert collect_sorted_tuples(
        publish_models(spark, empty_dir, settings).where("layer = 'gold'"), "row_count"
    ) == [(0,), (0,)]
    assert spark.table("real_gold.flu_weather").count() == 1
    assert [schema.name for schema in spark.catalog.listDatabases("real_*")] == [
        "real_gold",
        "real_silver",
    ]


def test_month_partitioned_views_push_down_date_filters_and_keep_utc_dates_in_any_timezone(
    spark, inputs, warehouse, set_conf
):
    monthly_warehouse = replace(warehouse, partition_unit="month")
    setup.import_tables(inputs, monthly_warehouse)
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    set_conf("spark.sql.session.timeZone", "UTC")
    nightly.publish_warehouse(inputs, monthly_warehouse, SETTINGS)
    set_conf("spark.sql.session.timeZone", "America/Los_Angeles")
    one_day_df = spark.sql(
        "SELECT sensor_id FROM silver.pm25_measurements WHERE measurement_date = '2023-12-20'"
    )
    assert collect_sorted_tuples(one_day_df) == [(2,)]
    gold_df = spark.sql(
        "SELECT * FROM gold.pm25_weather WHERE measurement_date >= '2023-12-21'"
    )
    assert "GreaterThanOrEqual(datetime_utc," in get_executed_plan(gold_df)
    assert collect_sorted_tuples(gold_df, "measurement_date") == [(day("2023-12-21"),)]


def test_setup_continues_after_schema_conflict_and_is_idempotent(warehouse):
    table("weather_raw", weather_row("a", "2024-01-01")).drop(
        "source_url"
    ).write.parquet(warehouse.table(WEATHER).path)
    table("flu_legacy", {"region": "ca"}).write.parquet(warehouse.table(FLU).path)
    report = setup.reconcile_raw_tables(warehouse)
    outcomes_df = report.select("table_name", "applied", "row_count").distinct()
    assert collect_sorted_tuples(outcomes_df) == [
        ("flu", False, 1),
        ("pm25", True, 0),
        ("weather", True, 1),
    ]
    assert collect_sorted_tuples(
        report.where("action = 'conflict'"), "column_name"
    ) == [("release_date",)]
    assert collect_sorted_tuples(
        report.where("action = 'add' AND applied"), "column_name"
    ) == [("source_url",)]

    mtimes_before = get_data_file_mtimes(warehouse.root)
    assert collect_sorted_tuples(
        setup.reconcile_raw_tables(warehouse)
        .where("applied")
        .select("action")
        .distinct()
    ) == [("keep",)]
    assert get_data_file_mtimes(warehouse.root) == mtimes_before


def test_reimport_does_not_duplicate_rows(inputs, filled):
    setup.import_tables(inputs, filled)
    assert read_raw_tables(filled) == [
        collect_multiset(inputs[spec.name]) for spec in RAW_TABLES.values()
    ]


def test_warehouse_can_be_read_as_input_folder(spark, filled):
    assert [
        collect_multiset(Inputs(spark, filled.root)[spec.name])
        for spec in RAW_TABLES.values()
    ] == read_raw_tables(filled)


def test_upsert_keeps_last_staged_row_per_parsed_timestamp_and_reports_invalid_timestamps(
    warehouse,
):
    rows = [
        staged(2, 1, 1, "2024-01-01T05:30:00+05:30", 2.0),
        staged(1, 1, 1, "2024-01-01T00:00:00Z", 1.0),
    ]
    batch_df = table(
        "pm25_staging", *rows, staged(3, 1, 1, "unknown"), staged(4, 1, 1, None)
    )
    result = pm25_loads.upsert_staged_readings(
        pm25_loads.stage_as_json_lines(batch_df, warehouse), warehouse, SETTINGS
    )
    assert collect_sorted_tuples(
        warehouse.table(PM25).read(), "value", "datetime_utc"
    ) == [(2.0, utc("2024-01-01"))]
    assert collect_sorted_tuples(result.reports["unreadable_times"], "row_id") == [
        (3,),
        (4,),
    ]


def test_refresh_matches_full_rebuild_after_retry_and_preserves_other_months(
    spark, warehouse
):
    rows = [
        reading(1, 1, "2024-01-05T01:00", 90.0),
        reading(1, 1, "2024-01-05T02:00", 10.0),
    ]
    warehouse.table(PM25).append(
        table(
            "pm25_raw",
            *rows,
            reading(1, None, "2024-01-05"),
            reading(1, 1, "2023-06-01"),
        )
    )
    daily_model.rebuild_daily(warehouse, SETTINGS)
    daily_table = warehouse.table(daily_model.PM25_DAILY)
    june_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(daily_table.path).items()
        if "=202306" in name
    }

    updates_df = table(
        "pm25_staging",
        staged(1, 1, 1, "2024-01-05T01:00:00Z", 20.0),
        staged(2, 1, 2, "2024-02-01", 1.0),
    )
    with fail_on_nth_write(3), pytest.raises(Stopped):
        daily_model.load_and_refresh(updates_df, warehouse, SETTINGS)
    daily_model.load_and_refresh(updates_df, warehouse, SETTINGS)

    assert collect_multiset(daily_table.read()) == collect_multiset(
        Models(spark, {"pm25_raw": warehouse.table(PM25).read()}, SETTINGS)[
            "pm25_daily"
        ]
    )
    assert (15.0, 20.0) in collect_sorted_tuples(
        daily_table.read(), "pm25_avg", "pm25_max"
    )
    assert (
        june_mtimes
        and june_mtimes.items() <= get_data_file_mtimes(daily_table.path).items()
    )


def test_refresh_requires_existing_daily_table(warehouse):
    with pytest.raises(FileNotFoundError, match="rebuild it first"):
        daily_model.load_and_refresh(table("pm25_staging"), warehouse, SETTINGS)


def test_migration_keeps_latest_release_and_does_not_overwrite_existing_weeks(
    warehouse,
):
    warehouse.table(FLU).append(table("flu_raw", flu_row("ca", 202401, 7.0)))
    releases = [
        (202401, None, 1.0),
        (202402, day("2024-02-01"), 2.0),
        (202402, day("2024-01-20"), 3.0),
        (202553, None, 4.0),
    ]
    common_fields = {"region": "ca", "inserted_at": EARLIER_TIME}
    legacy_df = table(
        "flu_legacy",
        *(
            common_fields | dict(zip(("epiweek", "release_date", "wili"), row))
            for row in releases
        ),
    )
    for _ in range(2):
        result = repairs.migrate_legacy(legacy_df, warehouse, SETTINGS)
    assert collect_sorted_tuples(
        warehouse.table(FLU).read(), "week_start", "wili", "release_date"
    ) == [
        (day("2024-01-01"), 7.0, None),
        (day("2024-01-08"), 2.0, utc("2024-02-01")),
    ]
    assert collect_sorted_tuples(result.reports["rejected_rows"], "epiweek") == [
        (202553,)
    ]


def test_deduplication_keeps_one_intact_row_per_key_and_quarantines_null_keys(
    spark, warehouse
):
    duplicates = [
        reading(1, 1, "2024-01-01", value, unit=unit)
        for value, unit in ((None, "z"), (5.0, None), (-999.0, "y"))
    ]
    readings_df = table(
        "pm25_raw", *duplicates, reading(None, 1, "2024-01-01"), reading(1, 1, None)
    )
    assert collect_sorted_tuples(
        repairs.write_deduplicated_readings(readings_df, warehouse, SETTINGS),
        "value",
        "unit",
        "n_copies",
    ) == [(5.0, None, 3)]
    assert (
        spark.read.parquet(
            warehouse.path("reports", "dedupe_pm25", "quarantine")
        ).count()
        == 2
    )


def test_screening_normalizes_units_of_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, warehouse
):
    series = [
        (10.0, None),
        (0.02, "mg/m³"),
        (225.0, "ug/m3"),
        (225.5, "µg/m³"),
        (25.0, None),
    ]
    series += [(-999.0, None), (1.0, "ppm")]
    rows = [
        reading(1, 1, utc("2024-01-01") + timedelta(hours=n), v, unit=unit)
        for n, (v, unit) in enumerate(series)
    ]
    repairs.screen_readings(
        table("pm25_raw", *rows, reading(None, 1, "2024-01-01")), warehouse, SETTINGS
    )
    valid_rows = collect_sorted_tuples(
        warehouse.table(repairs.PM25_SCREENED).read(), "value", "unit"
    )
    assert valid_rows == [(value, "µg/m³") for value in (10.0, 20.0, 25.0, 225.0)]
    assert collect_sorted_tuples(
        spark.read.parquet(warehouse.path("reports", "screen_pm25", "quarantine")),
        "value",
        "status",
    ) == [
        (-999.0, "negative"),
        (1.0, "unknown_unit"),
        (5.0, "incomplete"),
        (225.5, "spike"),
    ]
