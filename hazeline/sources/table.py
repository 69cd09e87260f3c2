"""A partitioned Parquet table that supports creation, schema evolution, appends, overwrites and upserts.

The table is a plain directory that ``spark.read.parquet`` can read. Its schema is stored in Parquet's standard
``_common_metadata`` file, so an empty table still has a schema and adding a column rewrites no data.

Spark overwrites a partition by deleting it and then moving the new files in, so a crash between the two steps
would lose data. Replacement rows are therefore staged next to the table, under ``TABLE.pending``, and the
next writer completes any interrupted overwrite it finds there. Concurrent writers are not supported.

An upsert leaves most rows of a partition unchanged. Those in large, sorted files are written only once, as final
data files under ``TABLE.pending``, and are moved into the partition after Spark has overwritten it with the other rows.
"""

from __future__ import annotations

import io
import logging
import math
import secrets
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DoubleType, StringType, StructType

from hazeline.operators.merge import CHANGE_TYPE_COLUMN, INSERTED, UPDATED, KeyedMerge
from hazeline.operators.schema import conform_to_schema, merge_schemas
from hazeline.operators.sieve import BroadcastKeyFilter, BloomKeyFilter
from hazeline.session import set_conf_if_unset, clone_session
from hazeline.sources.files import Location
from hazeline.sources.layout import TimePartitioning, TableSpec
from hazeline.sources.scratch import ScratchFolder

log = logging.getLogger(__name__)

# A batch up to this in-memory size is broadcast; a larger one is shuffled along with the matching stored rows.
BROADCAST_BYTES = 64 * 2**20

# Target file size for compaction.
TARGET_FILE_BYTES = 128 * 2**20

# Cap rows per file, because Spark sizes read tasks by bytes and duplicate rows compress to almost nothing.
_ROWS_PER_FILE = 10_000_000

# A row takes about 5 bytes on disk and 30x that in a sort, so Spark's default 128 MB split would be gigabytes per task.
_SPLIT_BYTES = 16 * 2**20

# A task that reads this many rows of a partition from one file writes them without a shuffle, unless it has too many to sort.
MIN_ROWS_PER_FILE = 50_000
MAX_ROWS_PER_SORT = 5_000_000

# An upsert carries over sorted files of at least this size without re-sorting them. Smaller files are compacted.
MIN_CARRIED_BYTES = 128 * 2**10

# File name prefix that marks files sorted by this class. Files from other writers may be in any order.
_SORTED_FILE_PREFIX = "part-sorted"

# With one concurrent writer per input file of a task, Spark can skip sorting the rows by output directory.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
_CARRIED_OVER_COLUMN = "_carried"

# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TEMP_FOLDER_PREFIXES = ("_temporary", ".spark-staging-")
_PARTITION_UNIT_KEY = b"hazeline.partition_unit"

# Distributes rows across write tasks.
Repartitioner = Callable[[DataFrame], DataFrame]


class TableNotReady(RuntimeError):
    """Raised when the table can't be read as requested until ``Table.ensure`` has recovered or repartitioned it."""


@dataclass(frozen=True)
class MergeCounts:
    """Row counts for an upserted batch, by outcome."""

    inserted: int = 0
    updated: int = 0
    unchanged: int = 0

    @property
    def affected(self) -> int:
        """The number of keys inserted or updated."""
        return self.inserted + self.updated


@dataclass(frozen=True)
class PartitionSize:
    """File, byte and row totals for one partition."""

    n_files: int
    n_bytes: int
    n_rows: int

    def files_needed(self, file_bytes: int) -> int:
        """Return the number of files the partition needs, given the target file size and the row limit per file."""
        return math.ceil(max(self.n_bytes / file_bytes, self.n_rows / _ROWS_PER_FILE))


class Table:
    """The table defined by ``spec`` and stored at ``path``.

    ``partition_unit`` overrides the spec's time partition granularity. If it is omitted, an existing table
    keeps its current granularity.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        partition_unit: str | None = None,
    ):
        # By default Spark launches one listing task per partition, and there can be thousands of daily partitions.
        set_conf_if_unset(
            spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
        )
        set_conf_if_unset(spark, _MAX_PARTITION_BYTES_KEY, str(_SPLIT_BYTES))
        self.spark = spark
        self.spec = spec
        self._folder = Location(spark, path)
        self.path = str(self._folder)
        self._schema_file = self._folder / "_common_metadata"
        self._pending = Location(spark, self.path + ".pending")
        self._asked_unit = partition_unit
        self._use_unit(partition_unit or self._recorded()[1])

    def is_empty(self) -> bool:
        """Return whether the table has no data files."""
        return not self._folder.entries()

    def stored_schema(self) -> StructType | None:
        """Return the table's current schema, or None if the table doesn't exist."""
        metadata_schema, _ = self._recorded()
        if metadata_schema is not None or self.is_empty():
            return metadata_schema
        df = self.spark.read.option("mergeSchema", True).parquet(self.path)
        return df.drop(self._partition_column).schema

    def check_ready(self) -> StructType:
        """Return the table's schema, raising if the table doesn't exist or has an unfinished overwrite."""
        if self._unfinished_replacements():
            raise TableNotReady(
                f"a write to {self.path} is unfinished; if its job has stopped, run it again"
            )
        schema = self.stored_schema()
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return schema

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the whole table, or an inclusive date range with partition pruning."""
        if start is None and end is None:
            return self._scan([self.path])
        start, end = start or date.min, end or date.max
        df = self.read_partitions(self.partitions(start, end))
        return df.where(
            self.partitioning.day(self.spec.schema).between(
                start.isoformat(), end.isoformat()
            )
        )

    def read_partitions(self, partitions: Collection[int | None]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        return self._scan(
            [
                path
                for partition, path in self._partition_paths().items()
                if partition in partitions
            ]
        )

    def files(self) -> dict[str, int | None]:
        """Map each data file's path to its partition. Files are immutable and paths are never reused."""
        partition_by_dir = {
            path.rpartition("/")[2]: partition
            for partition, path in self._partition_paths().items()
        }
        paths = self._folder.matches(f"{self._partition_column}=*/[^_.]*")
        return {path: partition_by_dir[path.split("/")[-2]] for path in paths}

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read the given data files of the table."""
        return self._scan(list(files))

    def count(self) -> int:
        """Return the row count, reading only file footers."""
        return (
            clone_session(self.spark, _AGGREGATE_PUSHDOWN_CONF)
            .read.schema(self.check_ready())
            .parquet(self.path)
            .count()
        )

    def partitions(
        self, start: date | None = None, end: date | None = None
    ) -> set[int | None]:
        """Return the existing partitions, optionally only those that overlap an inclusive date range."""
        existing = set(self._partition_paths())
        if start is None and end is None:
            return existing
        partition_range = self.partitioning.of_days(start or date.min, end or date.max)
        return {
            partition for partition in existing - {None} if partition in partition_range
        }

    def partitions_of(self, df: DataFrame) -> set[int | None]:
        """Collect the distinct partition values of ``df``. Their number is bounded by the date range or bucket count."""
        return {row[0] for row in df.select(self._partition()).distinct().collect()}

    def ensure(self) -> StructType:
        """Create the table, or migrate it to the declared columns and partitioning, and return its schema.

        Extra columns and all rows are preserved. Nothing is written if the table is already up to date.

        Raises:
            SchemaConflict: if a stored column's type differs from the declared one. The table is left unchanged.
        """
        self._finish_interrupted_replacements()
        existing_schema = self.stored_schema()
        schema = merge_schemas(existing_schema, self.spec.schema)
        if not all(map(self._is_partition, self._folder.entries())):
            log.info(
                "%s: laying the rows out by %s", self.spec.name, self.partitioning.unit
            )
            self._replace_all(conform_to_schema(self.read(), schema))
        elif self._recorded() != (schema, self.partitioning.unit):
            self._record(schema)
        return schema

    def append(self, df: DataFrame) -> None:
        """Append ``df`` under the declared schema, matching columns by name. An empty DataFrame writes no files."""
        self._write(self._clustered(self._fitted(df)))

    def overwrite(self, df: DataFrame, is_stored: bool = False) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself.

        Set ``is_stored`` if ``df`` is file-backed and so cheap to re-read; only rows out of time order are then shuffled.
        """
        df = self._fitted(df)
        if self.is_empty():
            repartitioner = self._gathered if is_stored else self._clustered
            # Spark sizes tasks by bytes, but years of daily partitions mean many files even for little data.
            self._write(
                repartitioner(df, use_all_tasks=self.partitioning.unit == "day")
            )
        else:
            self._replace_all(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._replace(self._fitted(df), "dynamic")

    def file_sizes(
        self, start: date | None = None, end: date | None = None
    ) -> dict[int | None, PartitionSize]:
        """Return the size of each partition, optionally within a date range. Only file footers are read."""
        paths = list(map(self._partition_paths().get, self.partitions(start, end)))
        if not paths:
            return {}
        df = (
            self.spark.read.schema(self.stored_schema())
            .option("basePath", self.path)
            .parquet(*paths)
        )
        file_stats = df.groupBy(
            self._partition_column, "_metadata.file_name", "_metadata.file_size"
        ).count()
        sizes = file_stats.groupBy(self._partition_column).agg(
            F.count("*"), F.sum("file_size"), F.sum("count")
        )
        return {partition: PartitionSize(*size) for partition, *size in sizes.collect()}

    def compact(
        self,
        start: date | None = None,
        end: date | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> tuple[dict[int | None, PartitionSize], dict[int | None, PartitionSize]]:
        """Compact partitions that have more files than their size requires, optionally within a date range.

        Compacted files are smaller than the sum of their inputs, so this repeats until the file count stops falling.

        Returns:
            The ``file_sizes`` before and after compaction.
        """
        self.ensure()
        initial_sizes = sizes = self.file_sizes(start, end)
        max_files = {partition: size.n_files for partition, size in sizes.items()}
        while True:
            target_files = {
                partition: size.files_needed(file_bytes)
                for partition, size in sizes.items()
            }
            target_files = {
                part: n
                for part, n in target_files.items()
                if n < min(max_files[part], sizes[part].n_files)
            }
            if not target_files:
                return initial_sizes, sizes
            self._replace(
                self.read_partitions(target_files),
                "dynamic",
                partial(self._in_files, n_files=target_files),
            )
            max_files, sizes = max_files | target_files, self.file_sizes(start, end)

    def merge(self, batch_df: DataFrame, is_stored: bool = False) -> MergeCounts:
        """Upsert ``batch_df``: update the stored rows with a matching key and insert the rest.

        Only partitions in which a stored row actually changes are rewritten. Insert-only partitions get
        new files appended, and merging the same batch again writes nothing. The batch is read several
        times, so it is materialized first, unless ``is_stored`` says it is already persisted outside the table.

        Raises:
            ValueError: if the batch contains duplicate keys.
        """
        schema = self.ensure()
        with ScratchFolder(self.spark) as scratch:
            batch_df = conform_to_schema(batch_df, self.spec.schema)
            batch_df = batch_df if is_stored else scratch.keep(batch_df)
            batch_partitions, n_rows, n_bytes, time_filter = self._measure(batch_df)
            if batch_partitions.isdisjoint(self._partition_paths()):
                if batch_partitions:
                    self._write(self._clustered(conform_to_schema(batch_df, schema)))
                return MergeCounts(inserted=n_rows)

            merge = KeyedMerge(
                self.spec.key,
                self.spec.null_keys_match,
                broadcast_batch=n_bytes <= BROADCAST_BYTES,
            )
            keys_df = batch_df.select(*self.spec.key)
            key_filter = (
                BroadcastKeyFilter(keys_df, time_filter)
                if merge.broadcast_batch
                else BloomKeyFilter(keys_df, n_rows, time_filter, scratch.keep)
            )
            candidates_df = scratch.keep(
                key_filter.candidates(self.read_partitions(batch_partitions))
            )
            changes_df = scratch.keep(merge.find_changes_among(candidates_df, batch_df))
            counts = Counter()
            partitions_by_change = defaultdict(set)
            for partition, change_type, count in (
                changes_df.groupBy(self._partition(), CHANGE_TYPE_COLUMN)
                .count()
                .collect()
            ):
                counts[change_type] += count
                partitions_by_change[change_type].add(partition)

            if updated_partitions := partitions_by_change[UPDATED]:
                partition_filter = self._is_in(updated_partitions)
                self._rewrite(
                    updated_partitions,
                    merge.apply_changes(
                        candidates_df.where(partition_filter),
                        changes_df.where(partition_filter),
                    ),
                    key_filter,
                )
            if (
                insert_only_partitions := partitions_by_change[INSERTED]
                - updated_partitions
            ):
                inserts_df = changes_df.where(
                    (col(CHANGE_TYPE_COLUMN) == INSERTED)
                    & self._is_in(insert_only_partitions)
                )
                self._write(self._clustered(conform_to_schema(inserts_df, schema)))
            return MergeCounts(**counts)

    def _rewrite(
        self,
        partitions: set[int | None],
        merged_df: DataFrame,
        key_filter: BroadcastKeyFilter | BloomKeyFilter,
    ) -> None:
        """Replace the key filter's candidate rows in ``partitions`` with ``merged_df``, which must have rows in each one."""
        existing_df = self.read_partitions(partitions)
        carried_df = None
        file_name = col("_metadata.file_name")
        is_large_sorted_file = file_name.startswith(_SORTED_FILE_PREFIX) & (
            col("_metadata.file_size") >= MIN_CARRIED_BYTES
        )
        if not existing_df.where(is_large_sorted_file).isEmpty():
            no_sort_table = Table(
                clone_session(self.spark, _UNSORTED_WRITE_CONF),
                self.path,
                self.spec,
                self._asked_unit,
            )
            large_files_df = no_sort_table.read_partitions(partitions).where(
                is_large_sorted_file
            )
            carried_df = key_filter.others(
                large_files_df.withColumn("_file", xxhash64(file_name))
            )
        self._replace(
            merged_df.unionByName(
                key_filter.others(existing_df.where(~is_large_sorted_file))
            ),
            "dynamic",
            carried=carried_df,
        )

    def _measure(self, batch_df: DataFrame) -> tuple[set[int | None], int, int, Column]:
        """Return a batch's partitions, row count, estimated in-memory size and time range filter. Raise on duplicate keys."""
        is_time_partitioned = isinstance(self.partitioning, TimePartitioning)
        time_value = (
            self.partitioning.ticks(self.spec.schema)
            if is_time_partitioned
            else lit(None).cast("long")
        )
        string_sizes = (
            zeroifnull(octet_length(f.name))
            for f in batch_df.schema
            if f.dataType == StringType()
        )
        row_bytes = sum(string_sizes, lit(16 * len(batch_df.columns)))
        key_stats = batch_df.groupBy(self._partition(), *self.spec.key).agg(
            F.count("*").alias("n_rows"),
            F.sum(row_bytes).alias("n_bytes"),
            F.min(time_value).alias("tick"),
        )
        agg_exprs = (
            F.count("*"),
            F.sum("n_rows"),
            F.sum("n_bytes"),
            array(F.min("tick"), F.max("tick")),
        )
        partition_stats = key_stats.groupBy(self._partition_column).agg(*agg_exprs)
        stats = partition_stats.toDF(
            "partition", "n_keys", "n_rows", "n_bytes", "ticks"
        ).collect()
        if any(row.n_keys < row.n_rows for row in stats):
            raise ValueError(
                f"the batch for {self.spec.name} repeats a key of ({', '.join(self.spec.key)})"
            )
        time_bounds = [
            bound for row in stats for bound in row.ticks if bound is not None
        ]
        time_filter = (
            self.partitioning.not_outside(
                self.spec.schema, min(time_bounds), max(time_bounds)
            )
            if time_bounds
            else lit(True)
        )
        return (
            {row.partition for row in stats},
            sum(row.n_rows for row in stats),
            sum(row.n_bytes for row in stats),
            time_filter,
        )

    def _use_unit(self, unit: str | None) -> None:
        declared = self.spec.partitioning
        self.partitioning = (
            declared.by(unit)
            if unit and isinstance(declared, TimePartitioning)
            else declared
        )
        self._partition_column = f"part_{self.partitioning.unit}"

    def _is_partition(self, entry: str) -> bool:
        return entry.startswith(self._partition_column + "=")

    def _partition_paths(self) -> dict[int | None, str]:
        entries = self._folder.entries()
        if not all(map(self._is_partition, entries)):
            raise TableNotReady(
                f"{self.path} isn't laid out by {self.partitioning.unit}; set the table up first"
            )
        return {
            _parse_partition_value(entry): f"{self.path}/{entry}" for entry in entries
        }

    def _partition(self) -> Column:
        return self.partitioning.of_rows(self.spec.schema).alias(self._partition_column)

    def _partition_hash(self) -> Column:
        """Return a hash of the row's partition value, for use as a non-null partition key."""
        return xxhash64(self._partition()).alias("_hash")

    def _is_in(self, partitions: set[int | None]) -> Column:
        partition = self._partition()
        return when(partition.isNull(), None in partitions).otherwise(
            partition.isin(partitions - {None})
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = self.check_ready()
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Run ``ensure``, then conform ``df`` to the table's schema, including any extra stored columns."""
        declared = self.spec.schema
        fields = [
            declared[field.name] if field.name in declared.names else field
            for field in self.ensure()
        ]
        return conform_to_schema(df, StructType(fields))

    def _clustered(self, df: DataFrame, use_all_tasks: bool = False) -> DataFrame:
        """Range-partition rows by table partition and clustering columns, spreading skewed values over many tasks.

        Partitions are ordered by hash so that no single task writes all the files of the sparse years.
        The salt comes last, so that even a very large group of rows with the same key is split.
        """
        range_keys = (
            xxhash64(self._partition_column),
            *self.spec.cluster_by,
            _salt(df),
        )
        n_tasks = [self._shuffle_tasks()] if use_all_tasks else []
        return (
            self._placed(df)
            .repartitionByRange(*n_tasks, *range_keys)
            .select(*df.columns)
        )

    def _gathered(self, source_df: DataFrame, use_all_tasks: bool = False) -> DataFrame:
        """Repartition file-backed rows, shuffling only those that would produce small files or an oversized sort."""
        try:
            file_path = source_df.metadataColumn("_metadata")["file_path"]
            chunked_df = source_df.withColumn(
                "_piece", xxhash64(file_path, self._partition())
            )
        except AnalysisException:
            return self._clustered(source_df, use_all_tasks)
        task_stats = chunked_df.select(
            spark_partition_id().alias("task"), self._partition_hash(), "_piece"
        )
        task_stats = task_stats.groupBy(*task_stats.columns).count()
        task_stats = task_stats.withColumn(
            "in_task", F.sum("count").over(Window.partitionBy("task"))
        )
        can_skip_shuffle = (avg("count") >= MIN_ROWS_PER_FILE) & (
            F.max("in_task") <= MAX_ROWS_PER_SORT
        )
        chunk_stats = task_stats.groupBy("_hash", "_piece").agg(
            can_skip_shuffle.alias("stays"), F.sum("count").alias("n_rows")
        )
        # Safe to collect: one row per partition for all its shuffled chunks, plus at most one per MIN_ROWS_PER_FILE rows.
        chunk_id = when(col("stays"), col("_piece")).otherwise(0).alias("_piece")
        sizes = (
            chunk_stats.groupBy("_hash", "stays", chunk_id)
            .agg(F.sum("n_rows").alias("n_rows"))
            .toArrow()
        )
        passthrough_sizes = sizes.filter(sizes["stays"])
        shuffle_sizes = sizes.filter(pc.invert(sizes["stays"]))
        if not shuffle_sizes.num_rows:
            return source_df
        if not passthrough_sizes.num_rows:
            return self._dealt(source_df, shuffle_sizes, use_all_tasks)
        passthrough_ids = broadcast(
            self.spark.createDataFrame(passthrough_sizes.select(["_piece"]))
        )
        passthrough_df, shuffle_df = (
            chunked_df.join(passthrough_ids, "_piece", how).select(*source_df.columns)
            for how in ("semi", "anti")
        )
        return passthrough_df.unionByName(
            self._dealt(shuffle_df, shuffle_sizes, use_all_tasks)
        )

    def _dealt(self, df: DataFrame, sizes: pa.Table, use_all_tasks: bool) -> DataFrame:
        """Repartition rows evenly, using the ``n_rows`` that ``sizes`` gives for each partition ``_hash``.

        This avoids the extra sampling pass that ``_clustered`` needs. Partitions are likewise ordered by
        hash, and one is split only if it exceeds the target number of rows per task.
        """
        sizes = sizes.sort_by("_hash")
        row_counts = sizes["n_rows"].to_pylist()
        rows_per_task = max(
            math.ceil(sum(row_counts) / self._shuffle_tasks()),
            1 if use_all_tasks else MIN_ROWS_PER_FILE,
        )
        task_ranges = list(_assign_task_ranges(row_counts, rows_per_task))
        assignments = pa.table(
            {
                "_hash": sizes["_hash"],
                "_first": [t.start for t in task_ranges],
                "_n": list(map(len, task_ranges)),
            }
        )
        join_condition = self._partition_hash() == col("_hash")
        assigned_df = df.join(
            broadcast(self.spark.createDataFrame(assignments)), join_condition, "left"
        )
        # Duplicate rows differ only by input split, so add the split ID to spread them round-robin across tasks.
        salt = (
            F.hash(*self.spec.cluster_by, *_get_measure_columns(df)).cast("long")
            + spark_partition_id()
        )
        task_id = (col("_first") + pmod(salt, col("_n"))).cast("int").alias("_task")
        return (
            assigned_df.select(*df.columns, task_id)
            .repartitionById(task_ranges[-1].stop, "_task")
            .drop("_task")
        )

    def _shuffle_tasks(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column and the input split ID, ``_split``."""
        return df.select("*", self._partition(), spark_partition_id().alias("_split"))

    def _in_files(self, df: DataFrame, n_files: dict[int | None, int]) -> DataFrame:
        """Repartition rows so that each table partition is written by at most ``n_files[partition]`` tasks."""
        # Safe to broadcast: one row per partition, so its size is bounded by the date range.
        file_counts = pa.table(
            {
                "_partition": pa.array(list(n_files), pa.int64()),
                "_n_files": list(n_files.values()),
            }
        )
        join_condition = col(self._partition_column).eqNullSafe(col("_partition"))
        joined_df = self._placed(df).join(
            broadcast(self.spark.createDataFrame(file_counts)), join_condition
        )
        file_index = pmod(xxhash64(*self.spec.cluster_by, _salt(df)), col("_n_files"))
        n_tasks = max(self._shuffle_tasks(), *n_files.values())
        return joined_df.repartition(
            n_tasks, self._partition_column, file_index
        ).select(*df.columns)

    def _write(self, df: DataFrame, overwrite_mode: str | None = None) -> None:
        sort_columns = (self._partition_column, *self.spec.cluster_by)
        writer = (
            df.select("*", self._partition())
            .sortWithinPartitions(*sort_columns)
            .write.partitionBy(sort_columns[0])
        )
        writer = writer.option("maxRecordsPerFile", _ROWS_PER_FILE).option(
            "mapreduce.output.basename", _SORTED_FILE_PREFIX
        )
        # Randomize the attempt ID: Hadoop commits all task output under it, including leftovers from a killed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        if overwrite_mode:
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                self.path, mode="overwrite"
            )
        else:
            writer.parquet(self.path, mode="append")

    def _replace_all(self, df: DataFrame) -> None:
        """Overwrite the table. Spark clears its directory, so only partition and Spark temp subdirectories are allowed."""
        unexpected_dirs = [
            name
            for name in self._folder.subfolders()
            if "=" not in name and not name.startswith(_TEMP_FOLDER_PREFIXES)
        ]
        if unexpected_dirs:
            raise ValueError(
                f"{self.path} can't be rewritten, as it also holds {', '.join(unexpected_dirs)}"
            )
        self._replace(df, "static")

    def _replace(
        self,
        df: DataFrame,
        overwrite_mode: str,
        repartitioner: Repartitioner | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite the table ("static") or the partitions in ``df`` ("dynamic"), staging first so a crash loses no data.

        ``carried`` holds additional rows for those partitions, which stay grouped by ``_file`` and keep their order.
        """
        staging_dir = self._pending.new_folder("rows")
        df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(str(staging_dir))
        if carried is not None:
            writer = carried.select("*", self._partition()).write.option(
                "maxRecordsPerFile", _ROWS_PER_FILE
            )
            writer.partitionBy(self._partition_column, "_file").parquet(
                str(staging_dir / _CARRIED_OVER_COLUMN)
            )
        (staging_dir / "_READY").write_bytes(
            f"{overwrite_mode} {self.partitioning.unit}".encode()
        )
        staged_df = self.spark.read.schema(df.schema).parquet(str(staging_dir))
        self._publish((repartitioner or self._gathered)(staged_df), overwrite_mode)
        self._add_carried(staging_dir)
        # Delete the marker first, so that a partially deleted directory is never mistaken for a complete one.
        staging_dir.remove("_READY")
        staging_dir.remove()

    def _add_carried(self, staging_dir: Location) -> None:
        """Move carried-over files into the table. The marker stops recovery from overwriting again and deleting them."""
        if not (marker := staging_dir / "_OVERWRITTEN").exists():
            marker.write_bytes(b"")
        for path in staging_dir.matches(
            f"{_CARRIED_OVER_COLUMN}/{self._partition_column}=*/_file=*/*.parquet"
        ):
            partition, source, name = path.split("/")[-3:]
            target = (
                self._folder
                / f"{partition}/{_SORTED_FILE_PREFIX}{source.removeprefix('_file=')}-{name}"
            )
            (
                staging_dir / f"{_CARRIED_OVER_COLUMN}/{partition}/{source}/{name}"
            ).move_to(target)

    def _unfinished_replacements(self) -> list[Location]:
        folders = (self._pending / name for name in self._pending.entries())
        return [
            folder
            for folder in folders
            if (folder / "_READY").exists() and not (folder / "_DONE").exists()
        ]

    def _finish_interrupted_replacements(self) -> None:
        for staging_dir in self._unfinished_replacements():
            log.warning(
                "%s: finishing an interrupted write; %s can be removed afterwards",
                self.spec.name,
                staging_dir,
            )
            overwrite_mode, unit = (
                (staging_dir / "_READY").read_bytes().decode().split()
            )
            self._use_unit(unit)
            if not (staging_dir / "_OVERWRITTEN").exists():
                self._publish(
                    self._clustered(self.spark.read.parquet(str(staging_dir))),
                    overwrite_mode,
                )
            self._add_carried(staging_dir)
            (staging_dir / "_DONE").write_bytes(b"")
            self._use_unit(self._asked_unit or unit)

    def _publish(self, df: DataFrame, overwrite_mode: str) -> None:
        self._write(df, overwrite_mode)
        if overwrite_mode == "static":
            self._record(df.schema)

    def _record(self, schema: StructType) -> None:
        buffer = io.BytesIO()
        pq.write_metadata(
            to_arrow_schema(schema).with_metadata(
                {_PARTITION_UNIT_KEY: self.partitioning.unit}
            ),
            buffer,
        )
        self._schema_file.write_bytes(buffer.getvalue())

    def _recorded(self) -> tuple[StructType | None, str | None]:
        if not self._schema_file.exists():
            return None, None
        schema = pq.read_schema(io.BytesIO(self._schema_file.read_bytes()))
        unit = (schema.metadata or {}).get(_PARTITION_UNIT_KEY, b"").decode()
        return from_arrow_schema(schema, prefer_timestamp_ntz=True), unit or None


def _salt(df: DataFrame) -> Column:
    """Return a salt that hashes the measure columns and, to separate duplicate rows, ``_split``.

    It is never materialized as a column, because hashes don't compress and would be shuffled with every row.
    """
    return F.hash(*_get_measure_columns(df), "_split")


def _get_measure_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if field.dataType == DoubleType()]


def _assign_task_ranges(
    row_counts: Iterable[int], rows_per_task: int
) -> Iterator[range]:
    """Yield each partition's task IDs, with at most ``rows_per_task`` rows per task. Adjacent small partitions share a task."""
    task_range, remaining_capacity = range(0), 0
    for n_rows in row_counts:
        if n_rows > remaining_capacity:
            task_range = range(
                task_range.stop, task_range.stop + math.ceil(n_rows / rows_per_task)
            )
            remaining_capacity = rows_per_task
        remaining_capacity -= n_rows
        yield task_range


def _parse_partition_value(folder_name: str) -> int | None:
    value = folder_name.partition("=")[2]
    return None if value == _NULL_PARTITION else int(value)
