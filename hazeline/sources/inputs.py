"""Readers for configuration lists, landed responses and table exports, each stored as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources import schemas


class DataFrameProvider(Protocol):
    """Any object that looks up a DataFrame by name, such as a dict or ``Inputs``."""

    def __getitem__(self, name: str) -> DataFrame: ...


def ensure_min_parallelism(payloads: DataFrame) -> DataFrame:
    """Repartition freshly scanned responses only if they have fewer partitions than there are cores.

    Spark sizes tasks by bytes, but response bodies compress well and cost far more to parse than to shuffle.
    """
    num_cores = payloads.sparkSession.sparkContext.defaultParallelism
    return (
        payloads
        if payloads.rdd.getNumPartitions() >= num_cores
        else payloads.repartition(num_cores, "payload_id")
    )


@dataclass(frozen=True)
class Inputs:
    """Reads ``folder/NAME.parquet`` with its declared schema. It may be a file or an optionally partitioned directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the input ``name``."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        schema = schemas.INPUTS[name]
        df = (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )
        return ensure_min_parallelism(df) if "body" in schema.names else df

    def stream(self, name: str, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
        """Read the input as a file stream. The byte limit splits a large backlog into bounded micro-batches.

        By default Spark skips files over a week older than the newest one, such as a backfill that was moved in.
        ``maxFileAge`` is raised to prevent this, so the stream tracks the name of every file it has read.
        """
        reader = self.spark.readStream.schema(schemas.INPUTS[name])
        reader = reader.options(
            maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="365000d"
        )
        # File streams require a directory or a glob; this glob also matches a single file.
        return reader.parquet(self.path("{" + name + "}"))
