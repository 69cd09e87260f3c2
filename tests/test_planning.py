"""Tests for date gaps and islands, and for backfill request planning."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from hazeline.operators.runs import find_date_gaps, find_date_islands
from hazeline.plans import gaps, requests
from hazeline.plans.feeds import WeatherFeed
from hazeline.settings import Period
from tests.builders import (
    day,
    flu_row,
    make_df,
    make_point,
    table,
    collect_sorted_tuples,
    weather_payload,
    weather_row,
)


def january_date(day_of_month):
    return day(f"2024-01-{day_of_month:02d}")


def resolved(*rows):
    rows_with_ids = [(request_id, *row) for request_id, row in enumerate(rows)]
    return requests.resolve_requests(
        table("backfill_requests", *rows_with_ids), today=january_date(11)
    )


def reference_date_islands(entity, dates, step_days):
    for _, island in groupby(
        enumerate(sorted(dates)),
        key=lambda pair: pair[1] - timedelta(pair[0] * step_days),
    ):
        island_dates = [date for _, date in island]
        yield entity, island_dates[0], island_dates[-1]


def test_groups_consecutive_dates_into_islands():
    df = make_df(
        "id int, day date", *((1, january_date(n)) for n in (1, 2, 2, 4, 5, 7))
    )
    expected = [
        (1, january_date(start), january_date(end))
        for start, end in ((1, 2), (4, 5), (7, 7))
    ]
    assert collect_sorted_tuples(find_date_islands(df, "id", "day")) == expected


@pytest.mark.parametrize("step_days", [1, 7])
def test_islands_and_gaps_match_reference_across_unix_epoch(step_days):
    rng = random.Random(step_days)
    calendar = [day("1969-06-02") + timedelta(n * step_days) for n in range(400)]
    fill_rates = [0.0, 0.05, 0.5, 0.95, 0.995, 1.0]
    dates_by_entity = {
        entity: {d for d in calendar if rng.random() < fill_rate}
        for entity, fill_rate in enumerate(fill_rates * 2)
    }
    df = make_df(
        "id int, day date",
        *((entity, d) for entity, dates in dates_by_entity.items() for d in dates),
    )
    assert collect_sorted_tuples(find_date_islands(df, "id", "day", step_days)) == [
        island
        for entity, dates in dates_by_entity.items()
        for island in reference_date_islands(entity, dates, step_days)
    ]

    entity_ids = range(len(fill_rates) + 2)
    entities_df = make_df("id int", *((entity,) for entity in [*entity_ids, 0, 3]))
    assert collect_sorted_tuples(
        find_date_gaps(
            entities_df, df, "id", "day", Period(calendar[10], calendar[-10], step_days)
        )
    ) == [
        gap
        for entity in entity_ids
        for gap in reference_date_islands(
            entity, set(calendar[10:-9]) - dates_by_entity[entity], step_days
        )
    ]


def test_stored_day_with_null_temperatures_is_not_a_gap():
    stored_df = table(
        "weather_raw", *(weather_row("p", january_date(n), None) for n in (1, 2, 4))
    )
    ranges_df = gaps.weather_gap_ranges(
        table("weather_points", make_point(1, "p")),
        stored_df,
        Period(january_date(1), january_date(6)),
    )
    assert collect_sorted_tuples(ranges_df) == [
        ("p", january_date(3), january_date(3), 1),
        ("p", january_date(5), january_date(6), 2),
    ]


def test_weather_gaps_are_split_at_month_boundaries():
    period = Period(january_date(30), day("2024-02-02"))
    ranges_df = gaps.weather_gap_ranges(
        table("weather_points", make_point(1, "p")), table("weather_raw"), period
    )
    assert collect_sorted_tuples(ranges_df) == [
        ("p", january_date(30), january_date(31), 2),
        ("p", day("2024-02-01"), day("2024-02-02"), 2),
    ]


def test_flu_gaps_are_chunked_from_gap_start_across_53_week_year():
    stored_df = table("flu_raw", flu_row("ca", 202102), flu_row("CA", 202052))
    period = Period.of_weeks(day("2020-12-16"), day("2021-02-03"))
    ranges_df = gaps.plan_flu_gap_requests(
        table("flu_regions", (" CA ",), ("ca",), ("",)),
        stored_df,
        period,
        weeks_per_chunk=3,
    )
    assert collect_sorted_tuples(ranges_df) == [
        ("ca", 202051, 202053, 3),
        ("ca", 202101, 202101, 1),
        ("ca", 202103, 202105, 3),
    ]


def test_range_is_failed_unless_covered_by_successful_response():
    planned_df = make_df(
        "point_id string, chunk_start date, chunk_end date",
        *((p, january_date(5), january_date(9)) for p in "abcd"),
    )
    payloads_df = table(
        "weather_payloads",
        weather_payload(1, "a", None),
        # Synthetic error page.
        weather_payload(2, "a", "<html>"),
        weather_payload(3, "b", None),
        weather_payload(4, "b", {}),
        weather_payload(5, "c", {}, chunk_end=january_date(8)),
    )
    feed = WeatherFeed({})
    assert collect_sorted_tuples(
        feed.failed_ranges(planned_df, feed.classify(payloads_df)), "entity", "attempts"
    ) == [
        ("a", 2),
        ("c", 0),
        ("d", 0),
    ]


def test_resolve_requests_returns_date_range_or_first_error():
    cases = [
        (
            ("weather", "p", " 2024-01-01", "  "),
            (january_date(1), january_date(11), None),
        ),
        (("flu", "ca", "2024-01-03", None), (january_date(1), january_date(8), None)),
        (
            ("flu", "ca", "2024-01-05", "2024-01-02"),
            (january_date(1), january_date(1), None),
        ),
        (("weather", "p", "2024-02-01", "2024-01-31"), (None, None, "reversed")),
        (("weather", "p", " ", "soon"), (None, None, "missing_start")),
        (("weather", "p", "2024-3-5", "soon"), (None, None, "bad_start")),
        (("weather", "p", "2024-01-01", "2024-02-30"), (None, None, "bad_end")),
    ]
    rows = collect_sorted_tuples(
        resolved(*(request for request, _ in cases)),
        "request_id",
        "start_date",
        "end_date",
        "error",
    )
    assert [row[1:] for row in rows] == [expected for _, expected in cases]


def test_month_windows_include_leap_day():
    windows_df = requests.split_into_month_windows(
        resolved(("weather", None, "2024-01-15", "2024-03-10"))
    )
    expected = [
        ("2024-01-15", "2024-01-31"),
        ("2024-02-01", "2024-02-29"),
        ("2024-03-01", "2024-03-10"),
    ]
    assert collect_sorted_tuples(windows_df, "window_start", "window_end") == [
        (day(start), day(end)) for start, end in expected
    ]


def test_week_chunks_cover_request_and_invalid_sizes_are_rejected():
    requests_df = resolved(
        *(
            ("flu", "ca", "2024-01-01", "2024-02-19", chunk_size)
            for chunk_size in (3, None, 2**31 - 1, 0, -1)
        )
    )
    assert collect_sorted_tuples(
        requests.split_into_week_chunks(requests_df, default_weeks=26),
        "request_id",
        "chunk_start",
        "chunk_end",
    ) == [
        (0, 202401, 202403),
        (0, 202404, 202406),
        (0, 202407, 202408),
        (1, 202401, 202408),
        (2, 202401, 202408),
    ]
    assert collect_sorted_tuples(
        requests.get_rejected_requests(requests_df), "request_id", "error"
    ) == [(3, "bad_chunk_size"), (4, "bad_chunk_size")]


def test_coverage_counts_only_stored_days_for_requested_entity_and_range():
    requests_df = resolved(
        *(
            ("weather", entity, "2024-01-02", "2024-01-06")
            for entity in ("p", "P", None)
        )
    )
    stored_df = table(
        "weather_raw", *(weather_row("p", january_date(n)) for n in (1, 2, 3, 6, 7))
    )
    coverage_df = requests.compute_coverage(
        requests_df, stored_df, "point_id", "date"
    ).drop("feed", "entity")
    assert collect_sorted_tuples(coverage_df) == [
        (0, 5, 3, january_date(2), january_date(6)),
        (1, 5, 0, None, None),
        (2, 5, 0, None, None),
    ]
