"""Tests for the silver and gold models and their data quality checks."""

from hazeline.operators import assertions
from hazeline.plans import quality
from hazeline.plans.models import Models
from tests.builders import (
    SETTINGS,
    day,
    flu_row,
    make_df,
    reading,
    table,
    collect_sorted_tuples,
    weather_row,
)


def test_week_dimension_is_clipped_to_date_range(spark):
    weeks = collect_sorted_tuples(Models(spark, {}, SETTINGS)["week_dimension"])
    assert len(weeks) == 313
    assert weeks[0] == (201803, day("2018-01-17"), day("2018-01-21"))
    assert weeks[-1] == (202402, day("2024-01-08"), day("2024-01-10"))


def test_flu_weather_joins_mean_temperature_over_point_days_by_region(spark):
    monday_rows = [
        weather_row("a", "2024-01-01", 10.0),
        weather_row("b", "2024-01-01", 20.0, region_label="ca"),
    ]
    tuesday_rows = [
        weather_row("a", "2024-01-02", 30.0),
        weather_row("c", "2024-01-02", 99.0, region_label="CA "),
    ]
    raw_tables = {
        "weather_raw": table(
            "weather_raw",
            *monday_rows,
            *tuesday_rows,
            weather_row("b", "2024-01-02", None)
        ),
        "flu_raw": table(
            "flu_raw",
            *(flu_row(region, 202401) for region in ("ca", "CA", "state:ca", "tx"))
        ),
        "flu_regions": table("flu_regions", ("ca",), (" CA",), ("State:CA",)),
    }
    models = Models(spark, raw_tables, SETTINGS)
    assert collect_sorted_tuples(models["weather_daily"], "region", "temp_mean") == [
        ("ca", 15.0),
        ("ca", 30.0),
    ]
    assert collect_sorted_tuples(models["flu_region_semi"], "region") == [
        ("CA",),
        ("ca",),
        ("state:ca",),
    ]
    assert collect_sorted_tuples(
        models["flu_weather"], "region", "temp_mean_epiwk"
    ) == [("ca", 20.0), ("state:ca", None)]


def test_daily_pm25_aggregates_all_timestamped_readings_and_keeps_days_without_weather(
    spark,
):
    readings = [
        reading(1, 1, "2024-01-01T00:00", -2.0, location_name="old-MILL"),
        reading(None, 1, "2024-01-01T23:59", 8.0),
        reading(2, None, "2024-01-02T00:00", None),
        reading(1, 1, None, 99.0),
    ]
    raw_tables = {
        "pm25_raw": table("pm25_raw", *readings),
        "weather_raw": table("weather_raw", weather_row("a", "2024-01-01")),
    }
    gold_df = Models(spark, raw_tables, SETTINGS)["pm25_weather"]
    assert collect_sorted_tuples(
        gold_df,
        "measurement_date",
        "location_id",
        "location_name",
        "pm25_avg",
        "pm25_min",
        "temp_mean",
    ) == [
        (day("2024-01-01"), 1, "Old-Mill", 3.0, -2.0, 10.0),
        (day("2024-01-02"), None, None, None, None, None),
    ]


def test_counts_failures_for_each_assertion_type():
    df = make_df(
        "code string, amount double",
        ("a", -1.0),
        ("x", 0.0),
        ("x", None),
        (None, -1.0),
        (None, -1.0),
    )
    checks = [
        assertions.not_null("code"),
        assertions.non_negative("amount"),
        assertions.AcceptedValues("code", ["a", "b"]),
        assertions.UniqueCombination("code", "amount"),
    ]
    assert collect_sorted_tuples(assertions.count_failures(df, checks)) == [
        ("amount", "non_negative", 3, 5),
        ("code", "accepted_values", 1, None),
        ("code", "not_null", 2, 5),
        ("code,amount", "unique_combination", 1, 5),
    ]
    assert collect_sorted_tuples(checks[2].violations(df)) == [("x", 2)]
    assert collect_sorted_tuples(checks[3].violations(df)) == [(None, -1.0, 2)]
    assert (
        collect_sorted_tuples(
            assertions.find_row_violations(df, checks[:2]), "column_name"
        )
        == [("amount",)] * 3 + [("code",)] * 2
    )
    assert (
        collect_sorted_tuples(
            assertions.count_failures(df.limit(0), checks), "failures"
        )
        == [(0,)] * 4
    )
    assert collect_sorted_tuples(
        assertions.count_failures(df, [checks[2]]), "failures"
    ) == [(1,)]


def test_attribute_conflicts_compare_strings_exactly_and_ignore_partial_coordinates():
    variants = [
        (1, {"location_name": "Mill", "unit": "µg", "latitude": 1.0, "longitude": 2.0}),
        (1, {"location_name": "", "unit": "μg", "latitude": 9.0}),
        (2, {"location_name": "Mill", "latitude": 0.0, "longitude": 2.0}),
        (2, {"unit": "ppm", "latitude": -0.0, "longitude": 2.0}),
    ]
    readings_df = table(
        "pm25_raw",
        *(
            reading(1, location_id, "2024-01-01", **attributes)
            for location_id, attributes in variants
        )
    )
    assert collect_sorted_tuples(quality.find_attribute_conflicts(readings_df)) == [
        (day("2024-01-01"), 1, 2, 1, 2)
    ]


def test_freshness_report_distinguishes_total_row_from_null_sensor_group():
    readings_df = table(
        "pm25_raw", reading(None, 1, None), reading(7, 1, "2024-01-12T23:00")
    )
    raw_tables = {
        "weather_raw": table("weather_raw"),
        "flu_raw": table("flu_raw"),
        "pm25_raw": readings_df,
    }
    assert collect_sorted_tuples(
        quality.build_freshness_report(raw_tables, SETTINGS.today),
        "feed",
        "is_total",
        "entity",
        "row_count",
        "days_behind",
    ) == [
        ("flu", True, None, 0, None),
        ("pm25", False, None, 1, None),
        ("pm25", False, "7", 1, -2),
        ("pm25", True, None, 2, -2),
        ("weather", True, None, 0, None),
    ]
