"""Operational reports and logging for jobs.

Reports that grow with the data, such as failed ranges, are written as tables under
``reports/JOB/REPORT/run=TIME/attempt=N``. Only their row counts are logged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from hazeline.session import run_concurrently
from hazeline.settings import Settings
from hazeline.sources.files import Location
from hazeline.sources.table import MergeCounts, Table
from hazeline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: merge counts, the target table, its row count after the load, and reports."""

    counts: MergeCounts
    table: Table
    row_count: int
    reports: dict[str, DataFrame]

    @property
    def rows(self) -> DataFrame:
        """The table's rows, read on demand because reading triggers a full file listing."""
        return self.table.read()


@dataclass(frozen=True)
class Reporter:
    """Writes the reports for a single job run."""

    job: str
    warehouse: Warehouse
    settings: Settings

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report to a new attempt directory for this run, and return it read back from storage."""
        report_dir = self._folder(name)
        path = str(report_dir / f"attempt={len(report_dir.entries()) + 1}")
        df.write.parquet(path)
        written_df = self.warehouse.spark.read.schema(df.schema).parquet(path)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s: report %s has %d rows, in %s",
                self.job,
                name,
                written_df.count(),
                path,
            )
        return written_df

    def first_figure(self, name: str, compute_metric: Callable[[], int]) -> int:
        """Return a metric from this run's first attempt. Retries reuse the persisted value without recomputing it."""
        metric_file = self._folder("first_figures") / name
        if not metric_file.exists():
            metric_file.write_bytes(str(compute_metric()).encode())
        return int(metric_file.read_bytes())

    def load(
        self,
        table: Table,
        write_table: Callable[[], MergeCounts],
        reports: dict[str, DataFrame],
    ) -> LoadResult:
        """Update ``table`` with ``write_table`` while writing ``reports`` concurrently, then log the result."""

        def write_and_count() -> tuple[MergeCounts, int]:
            return write_table(), table.count()

        report_writers = (
            partial(self.write, name, report) for name, report in reports.items()
        )
        (counts, row_count), *written_reports = run_concurrently(
            self.warehouse.spark, write_and_count, *report_writers
        )
        log.info(
            "%s: %d rows affected, of which %d are new",
            self.job,
            counts.affected,
            counts.inserted,
        )
        log.info("%s: %s now has %d rows", self.job, table.spec.name, row_count)
        return LoadResult(counts, table, row_count, dict(zip(reports, written_reports)))

    def _folder(self, name: str) -> Location:
        path = self.warehouse.path(
            "reports", self.job, name, f"run={self.settings.run_name}"
        )
        return Location(self.warehouse.spark, path)
