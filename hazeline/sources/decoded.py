"""Persist a feed's decoded responses in the warehouse so that each body is parsed only once.

Each load adds a directory of plain Parquet, which is read only once its ``_SUCCESS`` marker exists, so an
interrupted run never leaves a response partially decoded. Responses are tracked by ``payload_id`` rather
than fetch time, so late-arriving ones need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hazeline.sources.files import Location
from hazeline.sources.responses import get_response_statuses
from hazeline.sources.warehouse import Warehouse

_RUN_WILDCARD = "*"


class DecodedResponseStore:
    """Append-only store of decoded responses in a warehouse's ``decoded/FEED`` directory."""

    def __init__(self, warehouse: Warehouse, feed: str):
        self._spark = warehouse.spark
        self._folder = Location(warehouse.spark, warehouse.path("decoded", feed))

    def catch_up(
        self,
        payloads: DataFrame,
        decode: Callable[[DataFrame], DataFrame],
        run_name: str,
    ) -> DataFrame:
        """Decode and store any unprocessed ``payloads``, then return the decoded rows from all loads."""
        decoded_df = decode(payloads)
        unprocessed_df = (
            self._unseen(payloads) if self._loads(_RUN_WILDCARD) else payloads
        )
        if unprocessed_df is not None:
            writer = (
                decoded_df if unprocessed_df is payloads else decode(unprocessed_df)
            ).write
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.parquet(str(self._folder.new_folder(run_name)))
        return self._spark.read.schema(decoded_df.schema).parquet(
            *self._loads(_RUN_WILDCARD)
        )

    def payload_ids(self, run_name: str = _RUN_WILDCARD) -> DataFrame:
        """Return the IDs of all decoded responses, or only those decoded by any attempt of ``run_name``."""
        decoded_df = self._spark.read.schema("payload_id long, pos int").parquet(
            *self._loads(run_name)
        )
        return get_response_statuses(decoded_df).select("payload_id")

    def _unseen(self, payloads: DataFrame) -> DataFrame | None:
        """Return the unprocessed payloads, or None. IDs follow arrival order, so an ID range filter skips old bodies."""
        processed_ids = self.payload_ids()
        new_ids = payloads.select("payload_id").join(
            processed_ids, "payload_id", "left_anti"
        )
        min_id, max_id = new_ids.selectExpr(
            "min(payload_id)", "max(payload_id)"
        ).first()
        if min_id is None:
            return None
        candidates_df, processed_ids = (
            df.where(df.payload_id.between(min_id, max_id))
            for df in (payloads, processed_ids)
        )
        return (
            candidates_df
            if processed_ids.isEmpty()
            else candidates_df.join(processed_ids, "payload_id", "left_anti")
        )

    def _loads(self, run_name: str) -> list[str]:
        return [
            marker.removesuffix("/_SUCCESS")
            for marker in self._folder.matches(f"{run_name}-*/_SUCCESS")
        ]
