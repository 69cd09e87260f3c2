"""Synthetic, schema-valid edge-case inputs: low-cardinality keys, many ties, nulls and extreme values."""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.builders import day, land, utc

IDS = [-(2**63), -1, 0, 1, 2, 3, 2**63 - 1]
POINTS = ["a", "A", "a ", "", "é", "🌫", "b"]
LABELS = ["CA", "ca", "CA ", "", "É", "NV"]
REGIONS = ["ca", "CA", " ca", "state:ca", "é", "nv", ""]
NAMES = [None, "", " ", "old mill", "OLD-MILL. no.2", "Community hall", "o'ny\tÉTÉ"]
UNITS = [None, "", "µg/m³", "ppm"]
VALUES = [None, -999.0, -0.0, 0.0, 0.5, 12.25, 35.0, 36.0, 80.0, 1e6]
POSITIONS = [
    (None, 1.0),
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.005, 0.001),
    (0.07, 0.02),
    (90.0, 10.0),
    (-100.0, 5.0),
]
POSITIONS += [(10.0, 180.0), (10.0, -179.996), (10.1, 179.9)]
DAYS = [day("2026-12-20") + timedelta(n) for n in range(22)] + [
    day("2021-12-25") + timedelta(n) for n in range(12)
]
DAYS += [day("1969-12-31"), day("1970-01-01"), day("2024-02-29"), day("2100-03-01")]
MID_MONTHS = [
    date(year, month, 15) for year in range(2022, 2027) for month in range(1, 13)
]
WEEKS = [
    202151,
    202152,
    202201,
    202539,
    202540,
    202552,
    202601,
    202651,
    202652,
    202653,
    202701,
    202702,
]
INSTANTS = [
    utc("2027-01-06T09:00") - timedelta(hours=hours)
    for hours in (-1, 0, 1, 9, 24, 48, 49, 97, 720, 721)
]
INSTANTS += [
    utc("2027-01-05T23:59:59.999999"),
    utc("2017-01-08T09:00"),
    utc("1969-12-31T23:59:59.5"),
]
MALFORMED_VALUES = [None, "", "n/a", True, {}, [], [2], "2", 0, 2.5]


class EdgeCaseInputGenerator:
    """Generate all input tables deterministically from a single seed."""

    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def land(self, folder: Path) -> str:
        """Write all inputs to ``folder`` and return its path."""
        pick, sample = self.pick, self.some
        return land(
            folder,
            weather_points=[
                (n, pick(POINTS[:-1]), *pick(POSITIONS[1:]), pick(LABELS))
                for n in range(9)
            ],
            weather_raw=[
                self.weather_row(point_id, row_date)
                for point_id in POINTS[1:]
                for row_date in sample(DAYS + MID_MONTHS)
            ],
            weather_payloads=[self.weather_payload(n) for n in range(120)],
            flu_regions=[(pick([*REGIONS, " NV ", "É", "zz"]),) for _ in range(12)],
            flu_raw=[
                self.flu_row(region, epiweek)
                for region in REGIONS
                for epiweek in sample(WEEKS)
            ],
            flu_legacy=[self.legacy_row() for _ in range(200)],
            flu_payloads=[self.flu_payload(n) for n in range(120)],
            backfill_requests=[self.request(n) for n in range(150)],
            aq_boxes=[
                (
                    n,
                    *(pick([-180.0, -0.0, 0.01, 180.0]) for _ in range(2)),
                    180.0,
                    pick([0.0, 90.0]),
                )
                for n in IDS[1:]
            ],
            aq_payloads=[self.aq_payload(n) for n in range(250)],
            pm25_staging=[self.staged(n) for n in range(200)],
            pm25_raw=[self.reading() for _ in range(500)],
        ).folder

    def some(self, values: list) -> list:
        return [value for value in values if self.chance.random() < 0.7]

    def maybe(self, values: list) -> object:
        return self.pick([None, *values])

    def mostly(self, value: object) -> object:
        return value if self.chance.random() < 0.9 else self.pick(MALFORMED_VALUES)

    def record(self, **fields: object) -> object:
        return self.mostly(
            {
                key: self.mostly(value)
                for key, value in fields.items()
                if self.chance.random() < 0.85
            }
        )

    def body(self, content: object) -> str | None:
        text = json.dumps(content)
        return (
            text
            if self.chance.random() < 0.9
            else self.pick([None, "", text[:-1], text + "}"])
        )

    def time_text(self) -> str:
        timestamp = self.pick(INSTANTS).replace(tzinfo=None)
        with_offset = (timestamp - timedelta(hours=8)).isoformat() + "-08:00"
        return self.pick(
            [
                timestamp.isoformat(),
                timestamp.isoformat() + "Z",
                with_offset,
                str(timestamp.date()),
                "soon",
                "",
            ]
        )

    def weather_row(self, point_id: str, row_date: date) -> tuple:
        return (
            row_date,
            self.pick(LABELS),
            point_id,
            1.0,
            2.0,
            *(self.pick(VALUES[:-1]) for _ in range(3)),
            INSTANTS[0],
        )

    def weather_payload(self, payload_id: int) -> tuple:
        days = [str(self.pick(DAYS)) for _ in range(self.chance.randrange(5))]
        temperatures = {
            f"temperature_2m_{stat}": [self.mostly(self.pick(VALUES)) for _ in days]
            for stat in ("max", "min", "mean")
        }
        body = self.body(self.record(daily=self.record(time=days, **temperatures)))
        return (
            payload_id,
            self.pick(POINTS),
            self.pick(DAYS),
            self.pick(DAYS),
            "url",
            self.pick(INSTANTS[:3]),
            body,
        )

    def figures(self) -> tuple:
        return (
            self.pick(VALUES[:-1]),
            self.pick(VALUES),
            self.maybe([-1, 0, 5, 2**62]),
            self.maybe([0, 9, 2**62]),
        )

    def flu_row(self, region: str, epiweek: int) -> tuple:
        week_start = date.fromisocalendar(*divmod(epiweek, 100), 1)
        return (
            region,
            epiweek,
            week_start,
            *self.figures(),
            self.maybe(INSTANTS),
            None,
            None,
            None,
            INSTANTS[0],
        )

    def legacy_row(self) -> tuple:
        epiweek = self.pick([*WEEKS[:2], 202553, 202400, -1, 2**63 - 1])
        release_fields = (
            self.maybe(DAYS[:1]),
            self.maybe(DAYS),
            self.pick(INSTANTS[:2]),
            self.maybe(["a", "B"]),
        )
        return (
            epiweek,
            self.maybe([1]),
            self.pick(REGIONS[:2]),
            *self.figures(),
            1,
            *release_fields,
        )

    def flu_payload(self, payload_id: int) -> tuple:
        def pick_number() -> object:
            return self.pick(
                [1, -2.5, "3", " 4.0 ", "5.5", "6e1", "NaN", "1e999", "7,5"]
            )

        def make_week_record() -> object:
            metrics = {
                name: pick_number()
                for name in ("wili", "ili", "num_ili", "num_patients")
            }
            return self.record(
                epiweek=self.pick([*WEEKS, 202553, "202652.0"]),
                release_date=self.time_text(),
                **metrics,
            )

        body = self.body(
            self.record(
                result=1,
                epidata=[make_week_record() for _ in range(self.chance.randrange(12))],
            )
        )
        return (
            payload_id,
            self.pick(REGIONS),
            self.pick(WEEKS[:6]),
            self.pick(WEEKS[4:]),
            "url",
            self.pick(INSTANTS[:3]),
            body,
        )

    def request(self, request_id: int) -> tuple:
        start, end = (
            self.maybe(
                [*map(str, DAYS[:-4:3]), " 2026-12-01 ", "", "2026-02-30", "2026-1-1"]
            )
            for _ in range(2)
        )
        return (
            request_id,
            self.pick(["weather", "flu", "Flu"]),
            self.maybe(POINTS + REGIONS),
            start,
            end,
            self.maybe([-1, 0, 1, 7]),
        )

    def aq_payload(self, payload_id: int) -> tuple:
        def make_result() -> object:
            latitude, longitude = self.pick(POSITIONS)
            return self.record(
                id=self.pick(IDS),
                name=self.pick(NAMES),
                coordinates=self.record(latitude=latitude, longitude=longitude),
                parameter_id=self.pick([0, 2, 2, 3]),
                parameter=self.record(
                    id=2, code=self.pick(["PM2.5", "o3"]), unit="a", units="b"
                ),
                value=self.pick(VALUES),
                unit=self.pick(UNITS),
                datetime=self.pick(
                    [
                        self.time_text(),
                        self.record(utc=self.time_text(), UTC=self.time_text()),
                    ]
                ),
                period=self.record(end=self.time_text()),
            )

        kind = self.pick(
            ["locations", "sensors", "measurements", "location_latest", "other"]
        )
        body = self.body(
            self.record(
                results=[make_result() for _ in range(self.chance.randrange(12))]
            )
        )
        return (
            payload_id,
            kind,
            *(self.maybe(IDS) for _ in range(3)),
            self.pick(INSTANTS[:3]),
            body,
        )

    def staged(self, row_id: int) -> tuple:
        pick = self.pick
        return (
            row_id,
            pick(IDS),
            pick(IDS),
            pick(NAMES),
            *pick(POSITIONS),
            pick(VALUES[1:]),
            pick(UNITS),
            self.time_text(),
        )

    def reading(self) -> tuple:
        pick, pick_nullable = self.pick, self.maybe
        return (
            pick_nullable(IDS),
            pick_nullable(IDS),
            pick(NAMES),
            *pick(POSITIONS),
            pick(VALUES),
            pick(UNITS),
            pick_nullable(INSTANTS),
        )
