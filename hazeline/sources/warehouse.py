"""The jobs' output location, which holds the three raw tables, derived tables and run reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from hazeline.sources import schemas
from hazeline.sources.layout import TimePartitioning, TableSpec
from hazeline.sources.table import Table

WEATHER = TableSpec(
    name="weather_raw",
    schema=schemas.WEATHER_RAW,
    key=("date", "point_id"),
    partitioning=TimePartitioning("date"),
    cluster_by=("point_id", "date"),
)

FLU = TableSpec(
    name="flu_raw",
    schema=schemas.FLU_RAW,
    key=("region", "epiweek"),
    partitioning=TimePartitioning("week_start", coarse_unit="year"),
    cluster_by=("region", "epiweek"),
)

PM25 = TableSpec(
    name="pm25_raw",
    schema=schemas.PM25_RAW,
    key=("sensor_id", "location_id", "datetime_utc"),
    partitioning=TimePartitioning("datetime_utc"),
    cluster_by=("location_id", "sensor_id", "datetime_utc"),
)

RAW_TABLES = {"weather": WEATHER, "flu": FLU, "pm25": PM25}


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables. Each is stored at ``root/NAME.parquet``, so the directory can also be read as ``Inputs``.

    Attributes:
        partition_unit: Partition granularity for all time-partitioned tables: "day", "month", "year" or "coarse".
            By default, the raw tables are created with daily partitions.
    """

    spark: SparkSession
    root: str
    partition_unit: str | None = None

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by ``spec``, whether or not it exists yet."""
        return Table(
            self.spark, self.path(f"{spec.name}.parquet"), spec, self.partition_unit
        )

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join((str(self.root), *parts))
