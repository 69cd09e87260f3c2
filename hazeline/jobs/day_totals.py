"""Track the raw tables' daily totals incrementally across loads, reading each data file only once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from hazeline.jobs.setup import compute_daily_stats
from hazeline.operators.frames import union_by_name
from hazeline.sources.scratch import checkpointed
from hazeline.sources.table import Table
from hazeline.sources.warehouse import RAW_TABLES, Warehouse


@dataclass(frozen=True)
class DailyTotals:
    """A point-in-time snapshot of the raw tables' daily totals.

    Attributes:
        parts: Partial aggregates ``(table_name, day, row_count, value_sum)``. Sum a day's rows to get its totals.
        files: Each table's files at the time of the snapshot, mapped to their partitions.
    """

    parts: DataFrame
    files: dict[Table, dict[str, int | None]]

    @classmethod
    def of(cls, warehouse: Warehouse) -> DailyTotals:
        """Build the totals from all rows in the raw tables."""
        tables = [warehouse.table(spec) for spec in RAW_TABLES.values()]
        return cls(
            union_by_name(
                _aggregate_daily_totals(table, table.read()) for table in tables
            ),
            {table: table.files() for table in tables},
        )

    def fixed(self) -> DailyTotals:
        """Return a checkpointed copy that stays valid after a load replaces the source files."""
        return DailyTotals(checkpointed(self.parts), self.files)

    def updated(self) -> DailyTotals:
        """Return the current totals by updating this ``fixed`` snapshot with the files written since."""
        files_by_table = {table: table.files() for table in self.files}
        is_stale, new_totals = lit(False), []
        for table, current_files in files_by_table.items():
            previous_files = self.files[table]
            rewritten_partitions = {
                previous_files[path]
                for path in previous_files.keys() - current_files.keys()
            }
            partition = table.partitioning.of_day(col("day"))
            is_rewritten = when(
                partition.isNull(), None in rewritten_partitions
            ).otherwise(partition.isin(rewritten_partitions - {None}))
            is_stale |= (col("table_name") == table.spec.name) & is_rewritten
            if paths_to_read := [
                path
                for path in current_files
                if path not in previous_files
                or current_files[path] in rewritten_partitions
            ]:
                new_totals.append(
                    _aggregate_daily_totals(table, table.read_files(paths_to_read))
                )
        return DailyTotals(
            union_by_name([self.parts.where(~is_stale), *new_totals]), files_by_table
        )


def _aggregate_daily_totals(table: Table, df: DataFrame) -> DataFrame:
    """Compute daily totals, omitting the distinct entity count because it isn't additive across files."""
    return compute_daily_stats(table.spec, df).drop("n_entities")
