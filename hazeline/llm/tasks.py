"""Helpers for running this package's NumPy and Arrow code on Spark executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from hazeline.session import set_conf_if_unset
from hazeline.sources.scratch import get_checkpoint_root

Batches = Iterator[pa.RecordBatch]

# A batch's intermediate arrays are tens of times larger than its text, so this setting bounds worker memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"

_configured_contexts: WeakSet[SparkContext] = WeakSet()


def configure_executors(spark: SparkSession) -> None:
    """Ship the library to the executors once per context, and limit the Arrow batch size unless already configured."""
    set_conf_if_unset(spark, _BATCH_SETTING, _BATCH_SIZE)
    if spark.sparkContext not in _configured_contexts:
        archive_path = get_checkpoint_root(spark) / f"hazeline-{uuid4().hex}.zip"
        archive_path.write_bytes(_zip_library())
        spark.sparkContext.addPyFile(str(archive_path))
        _configured_contexts.add(spark.sparkContext)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with one Arrow array per input column.

    ``func`` is broadcast along with any model it references, so each worker loads it once. Columns that
    aren't passed to the UDF never leave the JVM.
    """
    configure_executors(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return broadcast_func.value(*columns)

    return arrow_udf(process_batch, return_type)


def sanitize_text(column: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD, as the text operators expect."""
    return coalesce(make_valid_utf8(column), lit(""))


def _zip_library() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("hazeline", files("hazeline"))]
        for path, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
    return buffer.getvalue()
