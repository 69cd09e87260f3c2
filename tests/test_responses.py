"""Tests for classifying and decoding landed API responses. The malformed bodies are synthetic."""

import pytest

from hazeline.plans.flu_analysis import get_latest_releases
from hazeline.sources import air_quality, flu, responses, staging, weather
from tests.builders import (
    aq_payload,
    day,
    collect_dicts,
    flu_payload,
    make_weather_body,
    make_point,
    staged,
    table,
    collect_sorted_tuples,
    utc,
    weather_payload,
)

TWO_DAYS = ["2024-01-01", "2024-01-02"]


def collect_statuses(classified_df):
    return [
        (status, n_records)
        for _, status, n_records in collect_sorted_tuples(
            classified_df, "payload_id", "status", "n_records"
        )
    ]


def decode_air_quality(kind, results):
    return air_quality.decode(table("aq_payloads", aq_payload(1, kind, 7, results)))


def test_body_must_be_single_valid_json_object():
    cases = {
        None: ("failed", 0),
        "": ("malformed", 0),
        "<html>busy</html>": ("malformed", 0),
        "[]": ("malformed", 0),
        "null": ("malformed", 0),
        '{"results": [1': ("malformed", 0),
        '{"results": [1]} trailing': ("malformed", 0),
        '{"results": [1]}]': ("malformed", 0),
        '{"results": [1]}, {"results": [2]}': ("malformed", 0),
        "{'results': [1]}": ("malformed", 0),
        '{"results": [NaN]}': ("malformed", 0),
        '{"results": {"detail": "busy"}}': ("malformed", 0),
        '{"results": "[1]"}': ("malformed", 0),
        '{"results": ' + "[" * 5000 + "]" * 5000 + "}": ("malformed", 0),
        "{}": ("empty", 0),
        '{"Results": [1]}': ("empty", 0),
        '{"results": null}': ("empty", 0),
        '{"results": []}': ("empty", 0),
        '\n {"results": [1, null, {}]}\r\n': ("ok", 3),
        '{"meta": 1, "meta": 2, "results": [1]}': ("ok", 1),
    }
    payloads_df = table(
        "aq_payloads",
        *(aq_payload(n, "sensors", 1, body) for n, body in enumerate(cases)),
    )
    assert collect_statuses(air_quality.classify(payloads_df)) == list(cases.values())
    assert collect_statuses(
        responses.get_response_statuses(air_quality.decode(payloads_df))
    ) == list(cases.values())


def test_reports_only_bodies_exceeding_parser_limits():
    meta_values = [
        "[" * 990 + "]" * 990,
        "[" * 1001 + "]" * 1001,
        f'"{"x" * 15_000_000}"',
        f'"{"x" * 20_000_001}"',
    ]
    bodies = (f'{{"meta": {meta}, "results": [1]}}' for meta in meta_values)
    payloads_df = table(
        "aq_payloads",
        *(aq_payload(n, "sensors", 1, body) for n, body in enumerate(bodies)),
    )
    assert collect_sorted_tuples(
        responses.bad_responses(air_quality.decode(payloads_df)), "payload_id"
    ) == [(1,), (3,)]


def test_weather_arrays_require_valid_dates_and_equal_lengths():
    cases = [
        (
            {
                "time": TWO_DAYS,
                "temperature_2m_max": [1, "n/a"],
                "temperature_2m_min": None,
            },
            ("ok", 2),
        ),
        ({"time": TWO_DAYS, "temperature_2m_max": [1]}, ("malformed", 0)),
        ({"time": TWO_DAYS, "temperature_2m_min": []}, ("malformed", 0)),
        ({"time": TWO_DAYS, "temperature_2m_mean": "ab"}, ("malformed", 0)),
        ({"time": ["2024-01-01", "2024-02-30"]}, ("malformed", 0)),
        ({"time": ["2024-01-01", None]}, ("malformed", 0)),
        ({"time": [], "temperature_2m_max": [1]}, ("empty", 0)),
        (None, ("empty", 0)),
    ]
    payloads = (
        weather_payload(n, "p", {"daily": daily}) for n, (daily, _) in enumerate(cases)
    )
    assert collect_statuses(weather.classify(table("weather_payloads", *payloads))) == [
        status for _, status in cases
    ]


def test_flu_response_fails_unless_result_code_is_numeric_one():
    result_codes = [1, 1.0, "1", True, -2, None]
    payloads = (
        flu_payload(n, "ca", {"result": code, "epidata": [{}]})
        for n, code in enumerate(result_codes)
    )
    assert (
        collect_statuses(flu.classify(table("flu_payloads", *payloads)))
        == [("ok", 1)] * 2 + [("failed", 0)] * 4
    )


def test_weather_days_use_attributes_of_first_matching_point():
    daily = {
        "time": TWO_DAYS,
        "temperature_2m_max": [12, 14],
        "temperature_2m_min": [5, 7],
        "temperature_2m_mean": [8, 10],
    }
    payloads_df = table(
        "weather_payloads",
        *(weather_payload(n, p, {"daily": daily}) for n, p in enumerate(["ap", "AP"])),
    )
    points_df = table(
        "weather_points", make_point(2, "ap", 1.0, 1.0, "NV"), make_point(1, "ap")
    )
    days_df = weather.extract_point_days(weather.decode(payloads_df), points_df)
    assert collect_sorted_tuples(
        days_df,
        "date",
        "point_id",
        "region_label",
        "lat",
        "lon",
        "temp_max",
        "temp_min",
        "temp_mean",
    ) == [
        (day("2024-01-01"), "ap", "CA", 37.0, -122.0, 12.0, 5.0, 8.0),
        (day("2024-01-02"), "ap", "CA", 37.0, -122.0, 14.0, 7.0, 10.0),
    ]


def test_non_numeric_temperature_decodes_to_null():
    body = make_weather_body(
        {"2024-01-01": "12.5", "2024-01-02": True, "2024-01-03": 0}
    )
    decoded_df = weather.decode(
        table("weather_payloads", weather_payload(1, "p", body))
    )
    assert collect_sorted_tuples(decoded_df, "pos", "temp_mean", "temp_max") == [
        (0, None, None),
        (1, None, None),
        (2, 0.0, None),
    ]


def test_flu_records_are_cast_and_use_requested_region():
    record = {
        "region": "tx",
        "epiweek": 202401,
        "wili": "1.2",
        "ili": "0.9",
        "num_ili": "5",
        "num_patients": "200",
    }
    decoded_df = flu.decode(
        table(
            "flu_payloads",
            flu_payload(1, "ca", [record | {"release_date": "2024-01-15"}]),
        )
    )
    columns = (
        "region",
        "epiweek",
        "week_start",
        "wili",
        "ili",
        "num_ili",
        "num_patients",
        "release_date",
    )
    expected = ("ca", 202401, day("2024-01-01"), 1.2, 0.9, 5, 200, utc("2024-01-15"))
    assert collect_sorted_tuples(flu.valid_records(decoded_df), *columns) == [expected]


def test_every_flu_record_is_either_valid_or_rejected():
    records = [
        {"epiweek": week} for week in ("202552.0", 202553, 202701, "week?", 202552.5)
    ] + [None, 7]
    decoded_df = flu.decode(
        table(
            "flu_payloads",
            flu_payload(1, "ca", records, chunk_start=202540, chunk_end=202610),
        )
    )
    assert collect_sorted_tuples(flu.valid_records(decoded_df), "pos", "epiweek") == [
        (0, 202552)
    ]
    expected_reasons = [
        (1, "not_iso_week"),
        (2, "outside_chunk"),
        *((pos, "no_week") for pos in (3, 4, 5, 6)),
    ]
    assert (
        collect_sorted_tuples(flu.rejected_records(decoded_df), "pos", "reason")
        == expected_reasons
    )


@pytest.mark.parametrize(("undated_wins", "wili"), [(True, 1.0), (False, 2.0)])
def test_null_release_date_precedence_is_configurable(undated_wins, wili):
    releases = enumerate([None, "2024-02-01", "2024-01-15"], start=1)
    records = [
        {"epiweek": 202401, "wili": n, "release_date": release_date}
        for n, release_date in releases
    ]
    valid_df = flu.valid_records(
        flu.decode(table("flu_payloads", flu_payload(1, "ca", records)))
    )
    assert collect_sorted_tuples(
        get_latest_releases(valid_df, undated_wins), "wili", "n_records"
    ) == [(wili, 3)]


def test_extract_sites_distinguishes_missing_name_from_null():
    sites = [
        {"id": 1, "name": "A", "coordinates": {"latitude": 1, "longitude": "2"}},
        {"id": "2", "name": None},
        {"id": 3.0},
        4,
    ]
    rows = collect_sorted_tuples(
        air_quality.extract_sites(decode_air_quality("locations", sites)),
        "pos",
        "location_id",
        "location_name",
        "latitude",
        "longitude",
    )
    assert rows == [
        (0, 1, "A", 1.0, None),
        (1, None, None, None, None),
        (2, None, "", None, None),
        (3, None, "", None, None),
    ]


def test_detects_pm25_sensors_and_units_across_field_aliases():
    cases = [
        ({"parameter_id": 2}, (True, "µg/m³")),
        ({"parameter_id": 0, "parameter": {"id": 2}}, (True, None)),
        (
            {
                "parameterId": 2,
                "unit": "",
                "parameter": {"preferredUnit": "a", "unit": "b"},
            },
            (True, "a"),
        ),
        ({"parameter_id": 1, "parameter": {"id": 2}, "unit": "ppm"}, (False, "ppm")),
        ({"parameter": {"code": ""}, "parameterCode": "PM2_5"}, (True, None)),
        ({"parameter": {"code": " pm25"}, "parameter_id": "2"}, (False, None)),
    ]
    rows = collect_sorted_tuples(
        air_quality.extract_sensors(
            decode_air_quality("sensors", [sensor for sensor, _ in cases])
        ),
        "pos",
        "is_pm25",
        "unit_hint",
    )
    assert [row[1:] for row in rows] == [expected for _, expected in cases]


def test_reading_uses_first_timestamp_string_even_if_unparseable():
    valid_timestamp = "2024-01-05T10:00:00Z"
    cases = [
        (
            {
                "datetime": {"local": "2020-01-01T00:00:00"},
                "period": {"datetimeTo": {"UTC": valid_timestamp}},
            },
            utc(valid_timestamp[:-1]),
        ),
        (
            {
                "datetime": {"utc": "", "UTC": valid_timestamp},
                "time": "2020-01-01T00:00:00Z",
            },
            utc(valid_timestamp[:-1]),
        ),
        ({"time": 1704448800}, None),
        ({"datetime": "unknown", "time": valid_timestamp}, None),
    ]
    readings_df = air_quality.extract_readings(
        decode_air_quality("measurements", [record for record, _ in cases])
    )
    assert [
        timestamp
        for _, timestamp in collect_sorted_tuples(readings_df, "pos", "datetime_utc")
    ] == [timestamp for _, timestamp in cases]


def test_json_lines_round_trip_preserves_special_characters_and_overwrites_previous_batch(
    spark, tmp_path
):
    names = ['say "hi" \\ \t\n\r \x00 風 🌫', "", None, "2024-01-01", "NaN"]
    staged_df = table(
        "pm25_staging",
        *(
            staged(n, 2**63 - 1, 1, None, 0.1, locationname=name)
            for n, name in enumerate(names)
        ),
    )
    staging.write_json_lines(
        table("pm25_staging", staged(99, 1, 1, "2024-01-01")), str(tmp_path)
    )
    staging.write_json_lines(staged_df, str(tmp_path))
    loaded_df = staging.read_json_lines(spark, str(tmp_path))
    assert (loaded_df.dtypes, collect_sorted_tuples(loaded_df)) == (
        staged_df.dtypes,
        collect_sorted_tuples(staged_df),
    )


def test_json_lines_round_trip_handles_empty_batch(spark, tmp_path):
    staging.write_json_lines(table("pm25_staging"), str(tmp_path))
    assert (
        collect_dicts(
            staging.timed_readings(staging.read_json_lines(spark, str(tmp_path)))
        )
        == []
    )
