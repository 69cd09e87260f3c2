"""Table specifications: schema, merge key, partitioning and clustering."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnull,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType, TimestampType

from hazeline.functions.times import utc_date

TIME_UNITS = ("day", "month", "year")
# Selects coarse-grained partitions, which suit scratch copies that are written once and discarded.
COARSE = "coarse"

Number = TypeVar("Number", int, Column)


@dataclass(frozen=True)
class TimePartitioning:
    """One partition per day, month or year of a date or UTC instant, such as ``part_day=20240131``.

    ``coarse_unit`` is the unit of a table laid out as ``COARSE``.
    """

    column: str
    unit: str = "day"
    coarse_unit: str = "month"

    def __post_init__(self) -> None:
        if self.unit not in TIME_UNITS:
            raise ValueError(
                f"the partition unit must be one of {', '.join(TIME_UNITS)}"
            )

    def by(self, unit: str) -> TimePartitioning:
        """Return a copy partitioned by ``unit``, which may be ``COARSE``."""
        return replace(self, unit=self.coarse_unit if unit == COARSE else unit)

    def day(self, schema: StructType) -> Column:
        """Return the time column as a date."""
        return utc_date(self.column) if self._has_instants(schema) else col(self.column)

    def ticks(self, schema: StructType) -> Column:
        """Return the time column as epoch microseconds (timestamps) or epoch days (dates), independent of time zone."""
        return (unix_micros if self._has_instants(schema) else unix_date)(self.column)

    def not_outside(self, schema: StructType, min_tick: int, max_tick: int) -> Column:
        """Return a predicate for times that are null or within the inclusive range, in a form that Parquet can push down."""
        from_epoch = (
            timestamp_micros if self._has_instants(schema) else date_from_unix_date
        )
        return col(self.column).between(
            from_epoch(lit(min_tick)), from_epoch(lit(max_tick))
        ) | isnull(self.column)

    def of_rows(self, schema: StructType) -> Column:
        """Return each row's partition value, or null if its time is null."""
        return self.of_day(self.day(schema))

    def of_day(self, day: Column) -> Column:
        """Return the partition value for a date."""
        return self._number(F.year(day).cast("long"), F.month(day), F.day(day))

    def of_days(self, start: date, end: date) -> range:
        """Return the range of partition values covering an inclusive date range."""
        first_partition, last_partition = (
            self._number(day.year, day.month, day.day) for day in (start, end)
        )
        return range(first_partition, last_partition + 1)

    def _has_instants(self, schema: StructType) -> bool:
        return schema[self.column].dataType == TimestampType()

    def _number(self, year: Number, month: Number, day: Number) -> Number:
        return {
            "year": year,
            "month": year * 100 + month,
            "day": year * 10_000 + month * 100 + day,
        }[self.unit]


@dataclass(frozen=True)
class HashPartitioning:
    """Partitioning into a fixed number of hash buckets by ID, for tables whose key has no time column."""

    column: str
    buckets: int

    @property
    def unit(self) -> str:
        """The bucket count as encoded in directory names, so a mismatch shows that the table needs repartitioning."""
        return f"of_{self.buckets}"

    def of_rows(self, schema: StructType) -> Column:
        """Return each row's partition value."""
        return pmod(
            xxhash64(col(self.column).cast(schema[self.column].dataType)),
            lit(self.buckets),
        )


@dataclass(frozen=True)
class TableSpec:
    """Specification of a warehouse table.

    Attributes:
        name: Table directory within the warehouse.
        schema: Table schema. Non-nullable columns are required.
        key: Merge key columns. They must determine the partition.
        partitioning: How rows are assigned to partition directories.
        cluster_by: Sort order within each file, which enables row group skipping.
        null_keys_match: Whether merges compare keys with null-safe equality.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    partitioning: TimePartitioning | HashPartitioning
    cluster_by: tuple[str, ...]
    null_keys_match: bool = False
