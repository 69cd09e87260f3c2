"""Start streaming queries that write micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazeline.sources.layout import TableSpec
from hazeline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamRunner:
    """Start streaming queries that resume from checkpoints in the warehouse's ``streams`` directory.

    Attributes:
        interval: Processing-time trigger interval, such as "5 minutes". If unset, the query processes
            all available data and then stops, which suits scheduled jobs.
    """

    warehouse: Warehouse
    interval: str | None = None

    def path(self, stream_name: str, *parts: str) -> str:
        """Return a path under the directory that holds a stream's checkpoint and side outputs."""
        return self.warehouse.path("streams", stream_name, *parts)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.path(name, "checkpoint"))

    def keep_current(self, spec: TableSpec, aggregate_df: DataFrame) -> StreamingQuery:
        """Upsert the updated rows of a streaming aggregate, grouped by the table's key, into the table."""
        table = self.warehouse.table(spec)
        table.ensure()
        return self.start(
            spec.name, aggregate_df, lambda batch_df, _: table.merge(batch_df)
        )
