"""Tests for forecast accuracy on held-out data, leakage of future data and climate zone clustering."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from hazeline.forecasting import ili, pm25, regression, smoothing, zones
from hazeline.queries import forecasts
from hazeline.queries.expected import load_expected_sql
from hazeline.sources.inputs import Inputs
from tests.builders import (
    SETTINGS,
    day,
    collect_dicts,
    flu_row,
    table,
    collect_sorted_tuples,
    weather_row,
)
from tests.comparison import assert_matches_sql

VALID_FLU_CTE = f"WITH flu AS (SELECT * FROM flu_raw WHERE wili >= 0 AND region IN ({load_expected_sql('listed_regions')}))"


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.01")


def get_error_metrics(predictions_df):
    assert predictions_df.where(
        "predicted IS NULL OR NOT predicted BETWEEN 0 AND 1e6"
    ).isEmpty()
    return collect_dicts(regression.compute_error_metrics(predictions_df))[0]


def make_yearly_weather(profiles):
    rows = (
        weather_row(f"p{i}", f"2024-{month + 1:02d}-01", float(temp))
        for i, profile in enumerate(profiles)
        for month, temp in enumerate(profile)
    )
    return table("weather_raw", *rows)


def test_next_week_flu_forecast_beats_persistence_baseline(spark, data_dir):
    result = forecasts.ili_forecast_train(spark, data_dir)
    expected_sql = f"""{VALID_FLU_CTE} SELECT a.region, a.epiweek, a.wili AS actual, b.wili AS baseline
        FROM flu a JOIN flu b ON a.region = b.region AND a.week_start = b.week_start + 7 WHERE a.epiweek >= 202601"""
    assert_matches_sql(result.drop("predicted"), expected_sql, data_dir)
    metrics = get_error_metrics(result)
    assert metrics["predicted_rmse"] < metrics["baseline_rmse"]


def test_batch_flu_predictions_cover_every_origin_and_beat_persistence_baseline(
    spark, data_dir
):
    result = forecasts.ili_batch_predict(spark, data_dir)
    expected_sql = f"""{VALID_FLU_CTE} SELECT o.region, o.epiweek AS origin_epiweek, horizon,
            yearweek(o.week_start + 7 * horizon) AS target_epiweek, o.wili AS baseline, t.wili AS actual
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS horizon FROM flu WHERE epiweek >= 202601) o
        LEFT JOIN flu t ON t.region = o.region AND t.week_start = o.week_start + 7 * horizon"""
    assert_matches_sql(result.drop("predicted"), expected_sql, data_dir)
    metrics = get_error_metrics(result)
    assert metrics["predicted_rmse"] < metrics["baseline_rmse"]


def test_next_day_pm25_forecast_beats_persistence_baseline(spark, data_dir):
    result = forecasts.pm25_forecast(spark, data_dir)
    expected_sql = f"""WITH levels AS ({load_expected_sql("site_day_levels")})
        SELECT a.location_id, a.day AS measurement_date, a.level AS actual, b.level AS baseline
        FROM levels a JOIN levels b ON a.location_id = b.location_id AND a.day = b.day + 1
        WHERE a.day >= '2026-07-01'"""
    assert_matches_sql(result.drop("predicted"), expected_sql, data_dir)
    metrics = get_error_metrics(result)
    assert metrics["predicted_mae"] < metrics["baseline_mae"]


def test_flu_forecasts_do_not_leak_future_data_and_rescoring_overwrites_them(
    spark, data_root, warehouse
):
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    model_path = warehouse.path("model")

    def train_and_score(scale_factor):
        flu_df = inputs["flu_raw"].withColumn(
            "wili", expr(f"wili * if(epiweek > 202603, {scale_factor}, 1)")
        )
        weather_df = inputs["weather_raw"].withColumn(
            "temp_mean", expr(f"temp_mean * if(date > '2026-01-18', {scale_factor}, 1)")
        )
        origins_df = ili.build_origins(flu_df, inputs["flu_regions"], weather_df)
        ili.train(origins_df, 202601, model_path, warehouse, SETTINGS, horizons=[4])
        return collect_sorted_tuples(
            ili.score(origins_df, 202601, model_path, warehouse, [4]).where(
                "origin_epiweek <= 202603"
            ),
            "predicted",
        )

    expected = train_and_score(1)
    assert expected and train_and_score(3) == [pytest.approx(row) for row in expected]


def test_pm25_forecasts_do_not_leak_same_day_or_future_data(
    spark, data_root, warehouse
):
    inputs = Inputs(spark, str(data_root / "sf0.001"))

    def run_forecast(scale_factor):
        multiplier_sql = (
            f"if(datetime_utc >= '2026-07-01T00:00:00Z', {scale_factor}, 1)"
        )
        readings_df = inputs["pm25_raw"].withColumn(
            "value", expr(f"value * {multiplier_sql}")
        )
        weather_df = inputs["weather_raw"].withColumn(
            "temp_mean",
            expr(f"temp_mean * if(date >= '2026-07-01', {scale_factor}, 1)"),
        )
        examples_df = pm25.build_training_examples(readings_df, weather_df)
        result = pm25.train_and_forecast(
            examples_df, day("2026-07-01"), warehouse.path("model"), warehouse, SETTINGS
        )
        return collect_sorted_tuples(
            result.where("measurement_date = '2026-07-01'"), "predicted"
        )

    expected = run_forecast(1)
    assert expected and run_forecast(3) == [pytest.approx(row) for row in expected]


def test_forecast_falls_back_to_last_value_without_history(warehouse):
    flu_df = table("flu_raw", flu_row("ca", 202601, 2.0), flu_row("ca", 202602, 3.0))
    origins_df = ili.build_origins(
        flu_df, table("flu_regions", ("ca",)), table("weather_raw")
    )
    holdout_df = ili.train(
        origins_df, 202601, warehouse.path("model"), warehouse, SETTINGS, horizons=[1]
    )
    assert collect_sorted_tuples(holdout_df, "actual", "predicted") == [
        (3.0, pytest.approx(2.0))
    ]


def test_exponential_smoothing_tracks_trend_and_breaks_ties_by_lowest_alpha():
    series = {
        "flat": [2.0, 2.0, 2.0],
        "rising": [1.0, None, 2.0, -1.0, 3.0],
        "short": [1.0, 2.0],
    }
    flu_df = table(
        "flu_raw",
        *(
            flu_row(region, 202401 + n, wili)
            for region in series
            for n, wili in enumerate(series[region])
        ),
    )
    assert collect_sorted_tuples(smoothing.forecast_exponential_smoothing(flu_df)) == [
        ("flat", 3, 202403, 0.1, 0.0, 2.0),
        ("rising", 3, 202405, 1.0, 1.0, 3.0),
    ]


def test_zone_clustering_converges_and_beats_binning_by_annual_mean():
    rng = np.random.default_rng(1)
    seasonality = np.cos(np.arange(12) * np.pi / 6)
    profiles = (
        rng.uniform(5, 20, (200, 1)) + rng.uniform(-12, 12, (200, 1)) * seasonality
    )
    weather_df = make_yearly_weather(profiles).unionByName(
        table("weather_raw", weather_row("incomplete", "2024-01-01"))
    )
    result = {
        row["point_id"]: row
        for row in collect_dicts(zones.cluster_climate_zones(weather_df))
    }
    assert len(result) == 200
    labels, distances, annual_means = (
        np.array([result[f"p{n}"][c] for n in range(200)])
        for c in ("zone", "distance", "annual_mean")
    )

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(6)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(annual_means, profiles.mean(axis=1))
    np.testing.assert_allclose(distances, centroid_distances[np.arange(200), labels])
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.98
    buckets = np.array_split(profiles[np.argsort(annual_means)], 6)
    assert (distances**2).sum() <= sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum() for bucket in buckets
    )


@pytest.mark.parametrize("n_distinct", [1, 6])
def test_zones_fit_exactly_when_most_points_are_identical(n_distinct):
    profiles = [[0.1] * 12] * 40 + [[n] * 12 for n in range(1, n_distinct)]
    result = collect_sorted_tuples(
        zones.cluster_climate_zones(make_yearly_weather(profiles)), "zone", "distance"
    )
    assert len({zone for zone, _ in result}) >= n_distinct
    assert max(distance for _, distance in result) < 1e-9
