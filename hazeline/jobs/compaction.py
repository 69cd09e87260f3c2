"""Compact the small files that nightly loads leave in the raw tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.jobs.reporting import Reporter
from hazeline.jobs.setup import compute_daily_stats
from hazeline.operators.frames import union_by_name
from hazeline.session import run_concurrently
from hazeline.settings import Settings
from hazeline.sources.layout import TableSpec
from hazeline.sources.table import TARGET_FILE_BYTES
from hazeline.sources.warehouse import FLU, PM25, WEATHER, Warehouse
from hazeline.streaming.runner import StreamRunner
from hazeline.streaming.upserts import compact_ledger


def compact_raw_tables(
    warehouse: Warehouse,
    settings: Settings,
    specs: Iterable[TableSpec] = (WEATHER, FLU, PM25),
    start: date | None = None,
    end: date | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the tables' partitions and streaming ledgers, optionally limited to a date range.

    Row contents are unchanged, and partitions that are already compact are not rewritten.

    Returns:
        The ``files`` report: ``compute_daily_stats`` for the date range after compaction, with the
        ``files_before`` and ``files_after`` counts of each day's partition.
    """

    def compact_table(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)
        sizes_before, sizes_after = table.compact(start, end, file_bytes)
        compact_ledger(StreamRunner(warehouse), table, start, end)
        file_counts = {"partition": list(sizes_after)} | {
            name: [sizes[partition].n_files for partition in sizes_after]
            for name, sizes in (
                ("files_before", sizes_before),
                ("files_after", sizes_after),
            )
        }
        file_counts = warehouse.spark.createDataFrame(
            pa.table(file_counts, pa.schema(dict.fromkeys(file_counts, pa.int64())))
        )
        stats_df = compute_daily_stats(spec, table.read(start, end))
        return stats_df.join(
            file_counts,
            table.partitioning.of_day(stats_df.day).eqNullSafe(file_counts.partition),
        ).drop("partition")

    table_reports = run_concurrently(
        warehouse.spark, *(partial(compact_table, spec) for spec in specs)
    )
    return Reporter("compact_tables", warehouse, settings).write(
        "files", union_by_name(table_reports)
    )
