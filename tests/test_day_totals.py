"""Tests for incremental updates of the raw tables' daily totals."""

from dataclasses import replace

import pytest

from hazeline.jobs.day_totals import DailyTotals
from hazeline.sources.warehouse import PM25, RAW_TABLES, WEATHER
from tests.builders import (
    day,
    generate_readings,
    reading,
    capture_scanned_rows,
    table,
    collect_sorted_tuples,
    weather_row,
)


def sum_totals_by_day(totals):
    return collect_sorted_tuples(
        totals.parts.groupBy("table_name", "day").sum("row_count", "value_sum")
    )


@pytest.mark.parametrize("unit", ["day", "month"])
def test_totals_track_appends_and_overwrites_by_scanning_only_new_files(
    warehouse, unit
):
    warehouse = replace(warehouse, partition_unit=unit)
    for spec in RAW_TABLES.values():
        warehouse.table(spec).ensure()
    pm25_table = warehouse.table(PM25)
    undated_row = reading(None, None, None, None)
    edge_cases_df = table(
        "pm25_raw", undated_row, undated_row, reading(1, 1, "2024-03-01")
    )
    pm25_table.append(generate_readings(5000, "2024-01-01").unionByName(edge_cases_df))
    warehouse.table(WEATHER).append(
        table("weather_raw", weather_row("a", "2024-03-01"))
    )
    weather_total = ("weather_raw", day("2024-03-01"), 1, 10.0)
    initial_totals = DailyTotals.of(warehouse).fixed()

    pm25_table.append(table("pm25_raw", reading(0, 0, "2024-01-01"), undated_row))
    with capture_scanned_rows() as scanned_rows:
        after_append = initial_totals.updated().fixed()
    assert sum(scanned_rows) < 100

    pm25_table.replace_partitions(
        table("pm25_raw", reading(1, 1, "2024-03-01", None), reading(1, 1, None, 2.0))
    )
    january_total = ("pm25_raw", day("2024-01-01"), 5001, 25_005.0)
    assert sum_totals_by_day(after_append) == [
        ("pm25_raw", None, 3, None),
        january_total,
        ("pm25_raw", day("2024-03-01"), 1, 5.0),
        weather_total,
    ]
    after_overwrite = after_append.updated().fixed()
    assert sum_totals_by_day(after_overwrite) == [
        ("pm25_raw", None, 1, 2.0),
        january_total,
        ("pm25_raw", day("2024-03-01"), 1, None),
        weather_total,
    ]
    assert sum_totals_by_day(after_overwrite.updated()) == sum_totals_by_day(
        after_overwrite
    )
