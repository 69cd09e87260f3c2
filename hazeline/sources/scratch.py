"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.files import Location


def get_checkpoint_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hazeline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate the lineage with a reliable checkpoint."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


class ScratchFolder:
    """A scratch directory under the checkpoint root. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = get_checkpoint_root(spark).new_folder("scratch")

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.folder.remove()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and read them back, for a stable snapshot and accurate sizes in join planning."""
        path = str(self.folder.new_folder("rows"))
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)
