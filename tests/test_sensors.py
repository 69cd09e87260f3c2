"""Tests for selecting sensors and their readings."""

from dataclasses import replace

from hazeline.plans import sensors
from hazeline.sources import air_quality
from tests.builders import SETTINGS, aq_payload, table, collect_sorted_tuples, utc

RECENT = "2024-01-09T00:00:00"
OLD = "2020-01-01T00:00:00"


def decoded(*payloads):
    return air_quality.decode(
        table(
            "aq_payloads",
            *(aq_payload(n, *payload) for n, payload in enumerate(payloads))
        )
    )


def make_bounding_boxes(*box_ids):
    return table("aq_boxes", *((box_id, 0.0, 0.0, 1.0, 1.0) for box_id in box_ids))


def pm25(sensor_id, **overrides):
    return {"id": sensor_id, "parameter_id": 2} | overrides


def make_measurement(value, timestamp, **overrides):
    return {"value": value, "datetime": timestamp, "parameter_id": 2} | overrides


def test_per_box_limit_follows_list_order_and_counts_null_sensor_ids():
    decoded_df = decoded(
        ("locations", 1, [{"id": 30, "name": "Superseded"}]),
        (
            "locations",
            1,
            [
                {"id": 10, "name": "Community Center"},
                {},
                {"id": 20, "name": None},
                {"id": 30},
            ],
        ),
        ("locations", 1, []),
        ("locations", 2, [{"id": 30}]),
        ("sensors", 10, [pm25(11)]),
        (
            "sensors",
            20,
            [pm25(22), {"id": 23, "parameter_id": 3}, pm25(None), pm25(21)],
        ),
        ("sensors", 30, [pm25(31), pm25(32)]),
    )
    selected_df = sensors.select_sensors_per_box(
        decoded_df, make_bounding_boxes(1), replace(SETTINGS, sensors_per_box=4)
    )
    assert collect_sorted_tuples(selected_df, "box_id", "slot", "sensor_id") == [
        (1, 1, 22),
        (1, 3, 21),
        (1, 4, 31),
    ]


def test_each_fallback_tier_considers_only_latest_candidate():
    decoded_df = decoded(
        ("sensors", 10, [pm25(1), pm25(2), pm25(3), pm25(4), pm25(6)]),
        ("sensors", 20, [pm25(5)]),
        (
            "measurements",
            1,
            [
                make_measurement(9, OLD),
                make_measurement(0, RECENT),
                make_measurement(9, "2024-01-10T09:00:01"),
            ],
        ),
        ("measurements", 2, [make_measurement(2, OLD)]),
        (
            "measurements",
            4,
            [
                make_measurement(None, RECENT),
                make_measurement(9, "2024-01-08T00:00:00"),
            ],
        ),
        ("measurements", 6, [make_measurement(6, "2023-12-11T09:00:00")]),
        ("location_latest", 10, [make_measurement(3, "2001-01-01T00:00:00")]),
        ("location_latest", 20, [make_measurement(9, RECENT)]),
        (
            "location_latest",
            20,
            [make_measurement(9, RECENT, parameter_id=3), make_measurement(9, RECENT)],
        ),
    )
    latest_df = sensors.get_latest_with_fallback(
        sensors.get_sensor_site_pairs(decoded_df), decoded_df, SETTINGS
    )
    assert collect_sorted_tuples(latest_df, "sensor_id", "tier", "value") == [
        (1, 1, 0.0),
        (2, 2, 2.0),
        (3, 3, 3.0),
        (4, 3, 3.0),
        (6, 1, 6.0),
    ]


def test_nightly_batch_deduplicates_sensor_across_boxes_using_first_box_attributes():
    decoded_df = decoded(
        ("locations", 2, [{"id": 10, "name": "Second"}]),
        ("locations", 1, [{"id": 10, "name": "First"}]),
        ("sensors", 10, [pm25(1)]),
        ("measurements", 1, [make_measurement(7, RECENT, unit="")]),
    )
    assert collect_sorted_tuples(
        sensors.build_nightly_batch(decoded_df, make_bounding_boxes(1, 2), SETTINGS)
    ) == [(1, 10, "First", None, None, 7.0, "µg/m³", utc(RECENT))]


def test_backfill_batch_keeps_latest_version_of_each_reading_at_current_site():
    decoded_df = decoded(
        ("sensors", 10, [pm25(1)]),
        ("sensors", 20, [pm25(1, unit="hint")]),
        (
            "measurements",
            1,
            [make_measurement(1, OLD, unit="own"), make_measurement(1, RECENT)],
        ),
        (
            "measurements",
            1,
            [
                make_measurement(2, RECENT + "Z"),
                make_measurement(3, RECENT),
                make_measurement(None, OLD),
            ],
        ),
        ("measurements", 9, [make_measurement(1, OLD), make_measurement(1, RECENT)]),
    )
    assert collect_sorted_tuples(
        sensors.build_backfill_batch(decoded_df), "location_id", "value", "unit"
    ) == [(20, 1.0, "own"), (20, 2.0, "hint")]
    assert collect_sorted_tuples(sensors.find_unknown_sensors(decoded_df)) == [
        (9, "unlisted", 2, utc("2020-01-01"), utc("2024-01-09"))
    ]
