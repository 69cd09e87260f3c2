"""Tests for analysis edge cases and the accuracy of approximate aggregates."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, when

from hazeline.operators.fixed_effects import fit_two_way_fixed_effects
from hazeline.operators.numbering import add_row_numbers
from hazeline.plans import flu_analysis, places, pm25_analysis, weather_analysis
from tests.builders import (
    day,
    flu_row,
    make_df,
    make_point,
    reading,
    table,
    collect_sorted_tuples,
    utc,
    weather_row,
)


def test_row_numbering_spreads_skewed_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(20_000, numPartitions=8).select(
        when(col("id") % 10 == 0, col("id")).otherwise(7).alias("key")
    )
    numbered_df = add_row_numbers(df, ["key"], "n")
    assert collect_sorted_tuples(numbered_df) == list(
        enumerate(sorted(key for (key,) in collect_sorted_tuples(df)), start=1)
    )
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(
                numbered_df.groupBy(spark_partition_id()).count()
            )
        )
        < 9_000
    )


def test_exceedance_episode_ends_on_day_at_threshold_or_without_data():
    levels = {1: [40.0, -999.0], 2: [50.0], 3: [34.9, 35.1, 35.0], 4: [36.0], 6: [37.0]}
    df = table(
        "pm25_raw",
        *(
            reading(1, 1, f"2024-01-0{n}", v)
            for n, values in levels.items()
            for v in values
        ),
    )
    episodes = collect_sorted_tuples(
        pm25_analysis.find_exceedance_episodes(df),
        F.day("start_date"),
        "n_days",
        "peak_level",
        "mean_level",
    )
    assert episodes == [(1, 2, 50.0, 45.0), (4, 1, 36.0, 36.0), (6, 1, 37.0, 37.0)]


def test_rolling_mean_spans_24_clock_hours_weighted_equally():
    values_by_time = {
        "2024-01-01T00:10": 1.0,
        "2024-01-01T00:50": 3.0,
        "2024-01-01T23:59": 8.0,
        "2024-01-02T00:00": 10.0,
    }
    df = table(
        "pm25_raw",
        *(
            reading(1, 1, timestamp, value)
            for timestamp, value in values_by_time.items()
        ),
    )
    assert collect_sorted_tuples(
        pm25_analysis.compute_rolling_24h_mean(df), "pm25_hour", "n_hours", "pm25_24h"
    ) == [
        (2.0, 1, 2.0),
        (8.0, 2, 5.0),
        (10.0, 2, 9.0),
    ]


def test_sensor_bias_uses_only_days_with_colocated_sensors():
    rows = [
        reading(sensor, 1, "2024-01-01", value)
        for sensor, value in ((1, 10.0), (2, 20.0), (3, 60.0))
    ]
    bias_df = pm25_analysis.compute_sensor_bias(
        table(
            "pm25_raw", *rows, reading(1, 1, "2024-01-02"), reading(4, 2, "2024-01-01")
        )
    )
    assert collect_sorted_tuples(bias_df, "sensor_id", "n_days", "bias") == [
        (1, 1, -30.0),
        (2, 1, -15.0),
        (3, 1, 45.0),
    ]


def test_quantile_estimates_are_within_one_percent_rank_error():
    rng = random.Random(1)
    sizes = {1: 40_000, 2: 5_000, 3: 2, 4: 1}
    values = {
        site: [rng.lognormvariate(site, 1) for _ in range(size)]
        for site, size in sizes.items()
    }
    rows = [
        reading(1, site, "2024-12-31T23:00", value)
        for site in values
        for value in values[site]
    ]
    invalid_rows = [
        reading(1, 1, None),
        reading(1, None, "2024-01-01"),
        reading(1, 5, "2024-01-01", -1.0),
    ]
    values[None] = [row["value"] for row in rows]

    estimates = collect_sorted_tuples(
        pm25_analysis.estimate_yearly_quantiles(table("pm25_raw", *rows, *invalid_rows))
    )
    assert [row[:3] for row in estimates] == [
        (2024, site, len(values[site])) for site in (None, *sizes)
    ]
    for _, site, n, *quantiles in estimates:
        sorted_values = sorted(values[site])
        for probability, estimate in zip((0.5, 0.9, 0.98), quantiles):
            min_rank = max(math.floor((probability - 0.01) * n), 1)
            max_rank = min(math.ceil((probability + 0.01) * n + 1), n)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_distinct_count_estimates_are_within_five_percent():
    rng = random.Random(2)
    offsets = [0, 1, 29, 30, 31, 100]
    rows = [
        reading(
            rng.randrange(60_000),
            rng.randrange(300),
            utc("2024-01-01") + timedelta(offset),
        )
        for offset in offsets
        for _ in range(8_000)
    ]
    rows += [reading(None, None, "2025-01-01"), reading(1, 1, None)]
    rows_by_day = defaultdict(list)
    for row in rows[:-1]:
        rows_by_day[row["datetime_utc"].date()].append(row)

    estimates = collect_sorted_tuples(
        pm25_analysis.estimate_active_sensors(table("pm25_raw", *rows))
    )
    assert [row[:2] for row in estimates] == [
        (date, len(day_rows)) for date, day_rows in rows_by_day.items()
    ]
    for date, _, *approx_counts in estimates:
        trailing_30d_rows = [
            row
            for other_date, day_rows in rows_by_day.items()
            if 0 <= (date - other_date).days < 30
            for row in day_rows
        ]
        exact_counts = [
            len({row[id_col] for row in window_rows} - {None})
            for window_rows in (rows_by_day[date], trailing_30d_rows)
            for id_col in ("sensor_id", "location_id")
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_site_location_uses_latest_valid_coordinates():
    positions = [
        ("2024-01-01", 10.0, 10.0),
        ("2024-01-02", 37.0, -122.1),
        ("2024-01-03", -122.1, 37.0),
        (None, 5.0, 5.0),
    ]
    rows = [
        reading(1, 1, timestamp, latitude=lat, longitude=lon)
        for timestamp, lat, lon in positions
    ]
    rows += [
        reading(2, 2, "2024-01-01", latitude=0.0, longitude=0.0),
        reading(3, 3, "2024-01-01"),
    ]
    nearest_df = places.find_nearest_points(
        table("pm25_raw", *rows), table("weather_points", make_point(1, "p"))
    )
    assert collect_sorted_tuples(nearest_df) == [
        (1, 37.0, -122.1, "p", "ca", pytest.approx(8.880, abs=1e-3)),
        (2, 0.0, 0.0, None, None, None),
    ]


def test_regression_skips_constant_temperature_and_has_null_r2_for_constant_pm25():
    series = {
        1: [(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)],
        2: [(1.0, 0.1), (2.0, 0.1), (3.0, 0.3 / 3)],
        3: [(1.0, 1.0)] * 3,
    }
    daily_df = make_df(
        "location_id long, temp_mean double, pm25_avg double",
        *((site, *xy) for site in series for xy in series[site]),
    )
    assert collect_sorted_tuples(places.fit_temperature_regressions(daily_df)) == [
        pytest.approx((1, 3, 2.0, 1.0, 1.0)),
        pytest.approx((2, 3, 0.0, 0.1, None)),
    ]


def test_z_score_is_null_for_constant_or_single_temperature():
    temps_by_date = {
        "2023-01-01": 0.1,
        "2024-01-01": 0.1,
        "2024-01-02": 0.1,
        "2024-02-01": 5.0,
    }
    df = table(
        "weather_raw",
        *(weather_row("p", date, value) for date, value in temps_by_date.items()),
    )
    assert (
        collect_sorted_tuples(
            weather_analysis.compute_temperature_anomalies(df), "z_score"
        )
        == [(None,)] * 4
    )


def test_interpolation_fills_null_and_missing_days_without_extrapolating():
    temps_by_date = {
        "2024-02-27": None,
        "2024-02-28": 1.0,
        "2024-02-29": None,
        "2024-03-02": 7.0,
        "2024-03-03": None,
    }
    df = table(
        "weather_raw",
        *(weather_row("p", date, value) for date, value in temps_by_date.items()),
    )
    filled = collect_sorted_tuples(
        weather_analysis.interpolate_missing_days(df), "temp_mean", "filled", "gap_days"
    )
    assert filled == [(1.0, False, 0), (3.0, True, 2), (5.0, True, 2), (7.0, False, 0)]


def test_lags_use_calendar_weeks_instead_of_row_offsets():
    flu_df = table(
        "flu_raw",
        flu_row("ca", 202052, 1.0),
        flu_row("ca", 202101, 3.0),
        flu_row("ca", 202102, -1.0),
    )
    features_df = flu_analysis.build_forecast_features(
        flu_df, table("weather_raw", weather_row("p", "2021-01-03", 4.0))
    )
    assert collect_sorted_tuples(features_df.where("epiweek = 202101")) == [
        ("ca", 202101, 3.0, None, 1.0, None, 2.0, 4.0, 202102, None)
    ]


def test_correlation_is_null_for_constant_series():
    flu_df = table(
        "flu_raw", *(flu_row("ca", 202400 + week, 0.1) for week in (1, 2, 3))
    )
    weather_df = table(
        "weather_raw",
        *(
            weather_row("p", day("2024-01-01") + timedelta(weeks=n), float(n))
            for n in range(3)
        ),
    )
    assert collect_sorted_tuples(
        flu_analysis.compute_lag_correlations(flu_df, weather_df)
    ) == [("ca", 0, 3, None)]


def test_seasons_start_at_week_40_and_peak_at_earliest_maximum():
    counts = {"num_ili": 1, "num_patients": 50}
    rows = [
        flu_row("ca", 202339, -1.0),
        flu_row("ca", 202340, 2.0, **counts),
        flu_row("ca", 202439, 2.0, num_ili=9),
    ]
    assert collect_sorted_tuples(
        flu_analysis.summarize_seasons(table("flu_raw", *rows))
    ) == [
        ("ca", 2022, 1, None, None, None),
        ("ca", 2023, 2, 202340, 2.0, 2.0),
    ]


def test_exposure_model_matches_ols_with_region_and_week_dummies():
    rng = random.Random(1)
    # Build a disconnected panel: two groups of regions with no weeks in common.
    panel = {
        (f"r{region}", week): (
            rng.choice([0.0, *[rng.uniform(1, 9)] * 9]),
            rng.uniform(0, 30),
            rng.uniform(2, 40),
        )
        for region in range(12)
        for week in range(30 * (region % 2), 30 * (region % 2) + 20)
        if rng.random() < 0.8
    }
    rows = [
        (region, week, day("2024-01-01") + timedelta(weeks=week), *panel[region, week])
        for region, week in panel
    ]
    schema = "region string, epiweek long, week_start date, wili double, temp_mean_epiwk double, pm25_avg double"

    observed_keys = [
        (region, week)
        for region, week in panel
        if panel[region, week][0] and (region, week - 1) in panel
    ]
    regions, weeks = ({key[i] for key in observed_keys} for i in (0, 1))
    design_matrix = [
        [*panel[r, w - 1][1:], *(level in (r, w) for level in regions | weeks)]
        for r, w in observed_keys
    ]
    coefficients = np.linalg.lstsq(
        np.array(design_matrix, float), np.log([panel[key][0] for key in observed_keys])
    )[0]
    expected_counts = (len(observed_keys), len(regions), len(weeks))
    assert collect_sorted_tuples(
        flu_analysis.fit_exposure_model(make_df(schema, *rows))
    ) == [
        ("pm25_lag1", pytest.approx(coefficients[1], abs=1e-10), *expected_counts),
        ("temp_lag1", pytest.approx(coefficients[0], abs=1e-10), *expected_counts),
    ]


@pytest.mark.parametrize(
    "second_term", ["0.1 * x + 7", "0.3 * e + p / 7", "0.1D", "0D"]
)
def test_fixed_effects_fit_returns_none_for_collinear_regressor(spark, second_term):
    panel_df = spark.range(60).selectExpr(
        "id % 6 AS e", "id div 6 AS p", "sin(id * id) AS x", "cos(id) AS y"
    )
    assert (
        fit_two_way_fixed_effects(
            panel_df.withColumn("z", expr(second_term)), "e", "p", "y", ["x", "z"]
        )
        is None
    )


def test_site_version_spans_reporting_gaps_and_reverted_state_starts_new_version():
    names_by_date = {
        "2024-01-05": None,
        "2024-03-05": None,
        "2024-03-06": "b",
        "2024-04-01": "b",
        "2024-04-02": None,
    }
    rows = [
        reading(1, 1, date, location_name=name)
        for date, name in [*names_by_date.items(), ("2024-04-01", "a")]
    ]
    assert collect_sorted_tuples(
        places.build_site_history(table("pm25_raw", *rows)).drop(
            "location_id", "latitude", "longitude"
        )
    ) == [
        (1, None, utc("2024-01-05"), utc("2024-03-06")),
        (2, "b", utc("2024-03-06"), utc("2024-04-02")),
        (3, None, utc("2024-04-02"), None),
    ]
