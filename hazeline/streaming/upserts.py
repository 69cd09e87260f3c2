"""Streaming upserts into the raw tables, keeping the highest-precedence row per key across all batches.

Raw tables don't store precedence, so each stream maintains a ledger with the key and precedence of
every row it has loaded. The ledger grows with the table, so it is stored as a time-partitioned table
rather than as Spark state. A micro-batch reads only the affected partitions and only appends to them;
``compact_ledger`` removes superseded entries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hazeline.plans.batches import (
    staging_precedence,
    deduplicate_with_bloom_filter,
    deduplicate_by_key,
)
from hazeline.plans.feeds import RangeFeed
from hazeline.session import run_concurrently
from hazeline.sources import staging
from hazeline.sources.scratch import ScratchFolder
from hazeline.sources.table import Table
from hazeline.sources.warehouse import PM25
from hazeline.streaming.runner import StreamRunner


def upsert_responses(
    feed: RangeFeed, payloads_df: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Upsert a stream of weather or flu responses into the feed's raw table.

    ``inserted_at`` is set to the response's ``fetched_at`` so that a replay writes identical rows.
    """

    def get_candidates(decoded_df: DataFrame) -> DataFrame:
        return feed.candidates(decoded_df).withColumn("inserted_at", col("fetched_at"))

    upsert = _UpsertStream(
        runner,
        runner.warehouse.table(feed.spec),
        get_candidates,
        feed.precedence(),
        feed.set_aside,
    )
    return upsert.start(feed.decode(payloads_df))


def upsert_staged(staged_df: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Upsert a stream of staged readings into the raw PM2.5 table."""
    upsert = _UpsertStream(
        runner,
        runner.warehouse.table(PM25),
        staging.timed_readings,
        staging_precedence(),
        staging.set_aside,
    )
    return upsert.start(staged_df)


def compact_ledger(
    runner: StreamRunner,
    table: Table,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Deduplicate a raw table's ledger by key, optionally within a date range. Its stream must not be running."""
    ledger_schema = _get_ledger_table(runner, table, table.spec.schema).stored_schema()
    if ledger_schema is None:
        return
    ledger = _get_ledger_table(runner, table, ledger_schema)
    ledger.ensure()
    duplicate_keys_df = (
        ledger.read(start, end)
        .groupBy(*ledger_schema.names[:-1])
        .count()
        .where("count > 1")
    )
    if partitions := ledger.partitions_of(duplicate_keys_df):
        ledger.replace_partitions(
            deduplicate_by_key(
                ledger.read_partitions(partitions), table.spec.key, col("precedence")
            )
        )
    ledger.compact(start, end)


@dataclass(frozen=True)
class _UpsertStream:
    """A streaming upsert into one raw table.

    Attributes:
        candidates: Returns the rows of a micro-batch that are eligible for loading.
        precedence: Ranks candidates that share a key; the highest is kept.
        set_aside: Returns rejected rows by output name, written to ``NAME/batch=ID`` in the stream's directory.
    """

    runner: StreamRunner
    table: Table
    candidates: Callable[[DataFrame], DataFrame]
    precedence: Column
    set_aside: Callable[[DataFrame], dict[str, DataFrame]]

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        self.table.ensure()
        return self.runner.start(self.table.spec.name, stream_df, self._write)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        def write_side_output(name: str, df: DataFrame) -> None:
            df.write.parquet(
                self.runner.path(self.table.spec.name, name, f"batch={batch_id}"),
                mode="overwrite",
            )

        with ScratchFolder(self.table.spark) as scratch:
            batch_df = scratch.keep(batch_df)
            side_writes = (
                partial(write_side_output, name, df)
                for name, df in self.set_aside(batch_df).items()
            )
            run_concurrently(
                scratch.spark,
                partial(self._load, self.candidates(batch_df), scratch),
                *side_writes,
            )

    def _load(self, candidates_df: DataFrame, scratch: ScratchFolder) -> None:
        key_cols = list(self.table.spec.key)
        updates_df = deduplicate_with_bloom_filter(
            candidates_df, key_cols, self.precedence, scratch.keep
        ).withColumn("precedence", self.precedence)
        # Derive the ledger's column types from the batch.
        ledger_schema = updates_df.select(
            *dict.fromkeys([*key_cols, self.table.partitioning.column]), "precedence"
        ).schema.toNullable()
        ledger = _get_ledger_table(self.runner, self.table, ledger_schema)
        ledger.ensure()
        if not ledger.is_empty():
            ledger_df = ledger.read_partitions(ledger.partitions_of(candidates_df))
            is_superseded = [
                ledger_df[name] == updates_df[name] for name in key_cols
            ] + [ledger_df.precedence > updates_df.precedence]
            # Keep the ledger on the left of the semi join so that a small batch can be broadcast.
            updates_df = updates_df.join(
                ledger_df.join(updates_df, is_superseded, "left_semi").select(
                    *key_cols
                ),
                key_cols,
                "left_anti",
            )
        updates_df = scratch.keep(updates_df)
        # A row never supersedes itself, so a replay completes both writes, whichever one was interrupted.
        run_concurrently(
            scratch.spark,
            partial(self.table.merge, updates_df, is_stored=True),
            partial(ledger.append, updates_df),
        )


def _get_ledger_table(
    runner: StreamRunner, table: Table, ledger_schema: StructType
) -> Table:
    """Return the ledger for a raw table, with the same key and partitioning."""
    spec = replace(table.spec, schema=ledger_schema)
    return Table(
        table.spark, runner.path(spec.name, "ledger"), spec, table.partitioning.unit
    )
