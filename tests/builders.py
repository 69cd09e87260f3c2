"""Helpers for building small inputs and collecting results. All data here and in the tests is synthetic."""

from __future__ import annotations

import json
import os
import time
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.operators.schema import conform_to_schema
from hazeline.settings import Settings
from hazeline.sources import schemas
from hazeline.sources.inputs import Inputs

day = date.fromisoformat


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


RUN_TIME = utc("2024-01-10T09:00")
EARLIER_TIME = utc("2023-12-01")
SETTINGS = Settings(run_time=RUN_TIME, start=day("2024-01-01"))


def _to_arrow_table(schema: StructType | str, rows: Iterable[dict | tuple]) -> pa.Table:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(schema: StructType | str, *rows: dict | tuple) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted columns with null."""
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows))


def table(name: str, *rows: dict | tuple) -> DataFrame:
    """Create a DataFrame with the schema of the input table ``name``."""
    return make_df(schemas.INPUTS[name], *rows)


def land(folder: Path, days_old: int = 0, **tables: list) -> Inputs:
    """Add a file backdated by ``days_old`` to each given input in ``folder``. Other inputs are created empty if missing."""
    for name, schema in schemas.INPUTS.items():
        table_dir = folder / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write to a hidden file and rename it, so a running stream never sees a partial file.
            pq.write_table(
                _to_arrow_table(schema, tables.get(name, [])), table_dir / ".landing"
            )
            os.utime(table_dir / ".landing", (time.time() - days_old * 86400,) * 2)
            (table_dir / ".landing").rename(table_dir / f"{uuid4().hex}.parquet")
    return Inputs(SparkSession.active(), str(folder))


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first. Timestamps are in UTC."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows for order-independent comparison, rounding doubles to nine decimal places."""
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row.values())
        for row in collect_dicts(df)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_shuffled_rows() -> AbstractContextManager[list[int]]:
    """Capture the number of rows shuffled per stage. The yielded list is populated when the block exits."""
    return _capture_stage_metric("shuffleWriteRecords")


def capture_shuffled_bytes() -> AbstractContextManager[list[int]]:
    """Capture the number of bytes shuffled per stage. The yielded list is populated when the block exits."""
    return _capture_stage_metric("shuffleWriteBytes")


def capture_scanned_rows() -> AbstractContextManager[list[int]]:
    """Capture the number of rows read from files per stage. The yielded list is populated when the block exits."""
    return _capture_stage_metric("inputRecords")


def capture_written_rows() -> AbstractContextManager[list[int]]:
    """Capture the number of rows written to files per stage. The yielded list is populated when the block exits."""
    return _capture_stage_metric("outputRecords")


@contextmanager
def _capture_stage_metric(figure: str) -> Iterator[list[int]]:
    sc = SparkSession.active().sparkContext

    def get_metric_by_stage() -> dict[int, int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        stages = (
            sc._jsc.sc().statusStore().stageList(None, False, False, no_quantiles, None)
        )
        return {
            stage.stageId(): getattr(stage, figure)()
            for stage in map(stages.apply, range(stages.size()))
        }

    last_stage_id = max(get_metric_by_stage(), default=-1)
    counts = []
    yield counts
    counts.extend(
        count
        for stage_id, count in get_metric_by_stage().items()
        if stage_id > last_stage_id
    )


def to_local_path(location: str | Path) -> Path:
    return Path(str(location).removeprefix("file:"))


def get_data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``folder``, keyed by relative path."""
    files = (
        path for path in to_local_path(folder).rglob("*.parquet") if path.is_file()
    )
    return {
        str(path.relative_to(to_local_path(folder))): path.stat().st_mtime_ns
        for path in files
    }


def make_point(
    entry_id: int,
    point_id: str,
    lat: float = 37.0,
    lon: float = -122.0,
    label: str = "CA",
) -> dict:
    return {
        "entry_id": entry_id,
        "point_id": point_id,
        "lat": lat,
        "lon": lon,
        "region_label": label,
    }


def weather_row(
    point_id: str, row_date: str | date, temp_mean: float | None = 10.0, **overrides
) -> dict:
    row = {
        "date": day(str(row_date)),
        "point_id": point_id,
        "temp_mean": temp_mean,
        "inserted_at": EARLIER_TIME,
    }
    return row | {"region_label": "CA", "lat": 37.0, "lon": -122.0} | overrides


def flu_row(region: str, epiweek: int, wili: float | None = 1.0, **overrides) -> dict:
    week_start = date.fromisocalendar(*divmod(epiweek, 100), 1)
    return {
        "region": region,
        "epiweek": epiweek,
        "week_start": week_start,
        "wili": wili,
        "inserted_at": EARLIER_TIME,
    } | overrides


def reading(
    sensor: int | None,
    site: int | None,
    measured_at: str | datetime | None,
    value: float | None = 5.0,
    **overrides,
) -> dict:
    timestamp = utc(measured_at) if isinstance(measured_at, str) else measured_at
    return {
        "sensor_id": sensor,
        "location_id": site,
        "datetime_utc": timestamp,
        "value": value,
    } | overrides


def generate_readings(n_rows: int, start_date: str, n_days: int = 1) -> DataFrame:
    """Generate ``n_rows`` readings of 5.0 with unique sensors and sites, spread round-robin over days at midnight UTC."""
    timestamp_expr = f"timestamp_seconds({int(utc(start_date).timestamp())} + id % {n_days} * 86400) AS datetime_utc"
    ids_df = SparkSession.active().range(n_rows - 1, -1, -1, numPartitions=1)
    return conform_to_schema(
        ids_df.selectExpr(
            "id AS sensor_id", "id AS location_id", "5.0 AS value", timestamp_expr
        ),
        schemas.PM25_RAW,
    )


def staged(
    row_id: int,
    sensor: int,
    site: int,
    measured_at: str | None,
    value: float = 5.0,
    **overrides,
) -> dict:
    return {
        "row_id": row_id,
        "sensorid": sensor,
        "locationid": site,
        "datetimeutc": measured_at,
        "value": value,
    } | overrides


def _make_payload(payload_id: int, body: object, overrides: dict) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "payload_id": payload_id,
        "body": text,
        "fetched_at": EARLIER_TIME,
        "source_url": "https://feed.example",
    } | overrides


def weather_payload(payload_id: int, point_id: str, body: object, **overrides) -> dict:
    request = {
        "point_id": point_id,
        "chunk_start": day("2024-01-01"),
        "chunk_end": day("2024-01-31"),
    }
    return _make_payload(payload_id, body, request | overrides)


def make_weather_body(temps_by_date: dict[str, float | None]) -> dict:
    return {
        "daily": {
            "time": list(temps_by_date),
            "temperature_2m_mean": list(temps_by_date.values()),
        }
    }


def flu_payload(payload_id: int, region: str, body: object, **overrides) -> dict:
    """Build a flu payload. A list ``body`` is wrapped as the records of a successful response."""
    body = {"result": 1, "epidata": body} if isinstance(body, list) else body
    return _make_payload(
        payload_id,
        body,
        {"region": region, "chunk_start": 202401, "chunk_end": 202426} | overrides,
    )


def aq_payload(
    payload_id: int, kind: str, requested_id: int | None, body: object, **overrides
) -> dict:
    """Build an air-quality payload. A list ``body`` is wrapped as the response's ``results``."""
    id_col = {"locations": "box_id", "measurements": "sensor_id"}.get(
        kind, "location_id"
    )
    body = {"results": body} if isinstance(body, list) else body
    return _make_payload(
        payload_id, body, {"kind": kind, id_col: requested_id} | overrides
    )


def make_nightly_inputs(folder: Path) -> Inputs:
    """Write inputs in which every feed has existing, new and invalid records."""
    temps_by_date = {
        "2023-12-31": 0.0,
        "2024-01-01": 1.0,
        "2024-01-02": 2.0,
        "2024-01-03": 3.0,
    }
    flu_records = [
        {"epiweek": 202401, "wili": 5},
        {"epiweek": 202402, "wili": -1},
        {"epiweek": "week?"},
    ]
    return land(
        folder,
        weather_points=[make_point(1, "a"), make_point(2, "b")],
        weather_raw=[weather_row("a", "2024-01-01")],
        weather_payloads=[
            weather_payload(1, "a", make_weather_body(temps_by_date)),
            weather_payload(2, "a", make_weather_body({"2024-01-02": None})),
            weather_payload(3, "b", None),
        ],
        flu_regions=[("CA",)],
        flu_raw=[flu_row("ca", 202401)],
        flu_payloads=[flu_payload(1, "ca", flu_records)],
        aq_boxes=[(1, 0.0, 0.0, 1.0, 1.0)],
        pm25_raw=[reading(2, 10, "2023-12-20", 1.0), reading(3, 10, "2023-12-21", 1.0)],
        pm25_staging=[staged(1, 3, 10, "2023-12-21T00:00:00Z", 4.0)],
        aq_payloads=[
            aq_payload(1, "locations", 1, [{"id": 10, "name": "old mill"}]),
            aq_payload(
                2,
                "sensors",
                10,
                [{"id": 1, "parameter_id": 2}, {"id": 2, "parameter_id": 2}],
            ),
            aq_payload(
                3, "measurements", 1, [{"value": 8, "time": "2024-01-09T00:00:00Z"}]
            ),
            aq_payload(
                4, "measurements", 2, [{"value": 6, "time": "2023-12-20T00:00:00Z"}]
            ),
            aq_payload(5, "measurements", 2, "<html>"),
        ],
    )
