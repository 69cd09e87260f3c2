"""Tests for column expression helpers and run settings."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, parse_json

from hazeline.functions import json_values, numbers, text, times, weeks
from hazeline.settings import Period, Settings
from tests.builders import RUN_TIME, day, collect_dicts, make_df, utc


def evaluate_function(function, data_type, inputs):
    df = make_df(f"given {data_type}", *((value,) for value in inputs)).select(
        "given", function(col("given")).alias("got")
    )
    return {row["given"]: row["got"] for row in collect_dicts(df)}


def assert_function_outputs(function, data_type, cases):
    assert evaluate_function(function, data_type, cases) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_sql_mode(request, set_conf):
    set_conf("spark.sql.ansi.enabled", request.param)


def test_week_key_matches_iso_calendar_for_fifty_years():
    days = [date(1990, 1, 1) + timedelta(n) for n in range(18_628)]
    assert_function_outputs(
        weeks.week_key,
        "date",
        {d: d.isocalendar().year * 100 + d.isocalendar().week for d in days},
    )


def test_week_monday_returns_null_for_invalid_iso_weeks(either_sql_mode):
    def get_expected_monday(key):
        try:
            return date.fromisocalendar(*divmod(key, 100), 1)
        except (ValueError, OverflowError):
            return None

    keys = [*range(201900, 202800), 0, -202401, 100, 2**62, -(2**63), 1_000_001]
    assert_function_outputs(
        weeks.week_monday, "long", {key: get_expected_monday(key) for key in keys}
    )


def test_week_sunday_53_week_years_differ_from_iso():
    cases = {
        202601: day("2026-01-04"),
        202553: day("2025-12-28"),
        202653: None,
        202401: day("2023-12-31"),
        202400: None,
    }
    assert_function_outputs(weeks.week_sunday, "long", cases)


def test_shift_weeks_rolls_over_52_and_53_week_years():
    assert_function_outputs(
        lambda key: weeks.shift_weeks(key, 1),
        "long",
        {202052: 202053, 202053: 202101, 202152: 202201, 202553: None},
    )


def test_strict_date_returns_null_for_invalid_dates(either_sql_mode):
    invalid = [
        "2023-02-29",
        "2024-3-5",
        "2024",
        " 2024-01-01",
        "2024-01-01T00:00",
        "2024-01-01\n",
        "0000-01-01",
        "",
    ]
    assert_function_outputs(
        times.strict_date,
        "string",
        {"2024-02-29": day("2024-02-29")} | dict.fromkeys(invalid),
    )


def test_iso_timestamp_defaults_to_utc_without_offset(either_sql_mode):
    ten_am_inputs = [
        "2024-01-05T10:00:00Z",
        "2024-01-05T10:00:00",
        "2024-01-05 10:00:00.000",
        "2024-01-05T10:00",
    ]
    ten_am_inputs += [
        "2024-01-05T10:00Z",
        "2024-01-05T15:30:00+05:30",
        "2024-01-05T15:30+0530",
        "2024-01-05T02:00:00-08",
    ]
    invalid = [
        "",
        "unknown",
        "2024",
        "10:00:00",
        "now",
        "1704448800",
        "2024-02-30T10:00:00Z",
        "2024-01-05T25:00:00",
    ]
    other_cases = {
        "2024-01-05": utc("2024-01-05"),
        "2024-01-05T10:00:00.25Z": utc("2024-01-05T10:00:00.25"),
    }
    assert_function_outputs(
        times.iso_timestamp,
        "string",
        dict.fromkeys(ten_am_inputs, utc("2024-01-05T10:00"))
        | dict.fromkeys(invalid)
        | other_cases,
    )


def test_iso_timestamp_parses_basic_format_hour_precision_and_comma_fractions(
    either_sql_mode,
):
    noon_inputs = [
        "20240115T120000Z",
        "20240115T1200",
        "20240115T173000+0530",
        "2024-01-15T12Z",
        "2024-01-15T04-08:00",
    ]
    other_cases = {
        "20240115": utc("2024-01-15"),
        "2024-01-15T12:00:00,5Z": utc("2024-01-15T12:00:00.5"),
    }
    other_cases["20240115T120000,123456789"] = utc("2024-01-15T12:00:00.123456")
    invalid = [
        "202401",
        "2024-0115",
        "20240115T12:0000",
        "20241315",
        "20240115Z",
        "2024-01-15T",
        "2024-01-15T1",
    ]
    cases = (
        dict.fromkeys(noon_inputs, utc("2024-01-15T12:00"))
        | other_cases
        | dict.fromkeys(invalid)
    )
    assert_function_outputs(times.iso_timestamp, "string", cases)


def test_iso_timestamp_parses_week_dates_and_ordinal_dates(either_sql_mode):
    noon_inputs = [
        "2024-W03-1T12:00:00Z",
        "2024W031T1730+0530",
        "2024-W03-1 04-08:00",
        "2024-015T12:00",
        "2024015T120000,0Z",
    ]
    date_cases = {
        "2020-W53-7": "2021-01-03",
        "2025W011": "2024-12-30",
        "2024-366": "2024-12-31",
        "2023060": "2023-03-01",
    }
    invalid = [
        "2025-W53-1",
        "2024-W00-1",
        "2024-W03-8",
        "2024-W03",
        "2024-W031",
        "2023-366",
        "2024-000",
        "1704448",
    ]
    cases = dict.fromkeys(noon_inputs, utc("2024-01-15T12:00")) | {
        value: utc(expected) for value, expected in date_cases.items()
    }
    assert_function_outputs(
        times.iso_timestamp, "string", cases | dict.fromkeys(invalid)
    )


def test_truncates_timestamps_to_date_and_hour_before_and_after_epoch():
    post_epoch = utc("2024-03-10T23:59:59.999999")
    pre_epoch = utc("1969-12-31T23:59:59.5")
    assert_function_outputs(
        times.utc_date,
        "timestamp",
        {post_epoch: day("2024-03-10"), pre_epoch: day("1969-12-31")},
    )
    assert_function_outputs(
        times.hour_start,
        "timestamp",
        {post_epoch: utc("2024-03-10T23:00"), pre_epoch: utc("1969-12-31T23:00")},
    )


def test_local_date_respects_daylight_saving():
    cases = {
        utc("2024-01-15T07:30"): day("2024-01-14"),
        utc("2024-07-15T07:30"): day("2024-07-15"),
    }
    assert_function_outputs(
        lambda timestamp: times.local_date(timestamp, "America/Los_Angeles"),
        "timestamp",
        cases,
    )


def test_lenient_double_parses_only_finite_decimal_numbers(either_sql_mode):
    invalid = ["x", "NaN", "Infinity", "1e999", "1,5", "", "1f", "0x1p3", "<5"]
    assert_function_outputs(
        numbers.lenient_double,
        "string",
        {" 1.2 ": 1.2, "-.5": -0.5, "+1.5E2": 150.0} | dict.fromkeys(invalid),
    )


def test_lenient_long_requires_integers_and_preserves_precision(either_sql_mode):
    valid_cases = {
        "5.0": 5,
        " -7 ": -7,
        "2.02401e5": 202401,
        "9007199254740993": 9007199254740993,
    }
    assert_function_outputs(
        numbers.lenient_long,
        "string",
        valid_cases
        | dict.fromkeys(["5.5", "1e-30", "1e19", "9223372036854775808", "n/a"]),
    )


@pytest.mark.parametrize(
    ("reader", "readable"),
    [
        (json_values.json_string, {'"5"': "5"}),
        (
            json_values.json_number,
            {"5": 5.0, "5.0": 5.0, "-2.5e1": -25.0, "99999999999999999999": 1e20},
        ),
        (json_values.json_integer, {"5": 5}),
    ],
)
def test_json_readers_return_null_on_type_mismatch(reader, readable, either_sql_mode):
    values = [
        '"5"',
        "5",
        "5.0",
        "-2.5e1",
        "99999999999999999999",
        "1e999",
        "true",
        "null",
        "[5]",
        '{"a": 5}',
    ]
    assert_function_outputs(
        lambda column: reader(parse_json(column)),
        "string",
        dict.fromkeys(values) | readable,
    )


def test_title_case_splits_words_on_punctuation_and_preserves_whitespace():
    cases = {
        "o'ny-VEL 3RD": "O'ny-Vel 3rd",
        " two  spaces\tand a - dash. ": " Two  Spaces\tAnd A - Dash. ",
        "éCOLE/велМОР 風丘": "École/Велмор 風丘",
        "".join(f"ab{delimiter}" for delimiter in text.WORD_DELIMITERS): "".join(
            f"Ab{delimiter}" for delimiter in text.WORD_DELIMITERS
        ),
        "a=b`c": "A=b`c",
        "Already Fine": "Already Fine",
        "": "",
        None: None,
    }
    assert_function_outputs(
        lambda _: expr(text.title_case_sql("given")), "string", cases
    )


def test_contains_any_matches_literal_substrings():
    cases = {"Community Center": True, "A.B": True, "AxB": False, None: False}
    assert_function_outputs(
        lambda name: text.contains_any(name, ["UNIT", "a.b"]), "string", cases
    )


def test_period_end_defaults_to_today_and_weeks_align_to_monday():
    settings = Settings(run_time=utc("2024-01-11T09:00"), start=day("2024-01-03"))
    assert settings.days() == Period(day("2024-01-03"), day("2024-01-11"))
    assert settings.weeks() == Period(day("2024-01-01"), day("2024-01-08"), step_days=7)


def test_reversed_range_within_one_week_is_valid_only_for_weekly_periods():
    settings = Settings(
        run_time=RUN_TIME, start=day("2024-02-01"), end=day("2024-01-31")
    )
    assert settings.weeks().start == settings.weeks().end
    with pytest.raises(ValueError, match="before its start"):
        settings.days()


@pytest.mark.parametrize(
    "bad",
    [
        {"weeks_per_chunk": 0},
        {"lookback_hours": -1},
        {"run_time": RUN_TIME.replace(tzinfo=None)},
    ],
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        Settings(**bad)
