"""Read and write a tokenized corpus as binary files that a trainer can memory-map.

A folder contains shards, whose names sort in document id order, and a manifest:

``NAME.bin``
    The concatenated token ids of the shard's documents, as little-endian 16-bit or 32-bit integers.
``NAME.idx``
    A header followed by the document offsets and the document ids, each Elias-Fano encoded. Documents of a
    thousand tokens with consecutive ids take about 15 bits each, compared with 128 for two plain arrays.
``shards.parquet``
    The manifest: each shard's ``name``, ``n_documents``, ``n_tokens`` and ``start`` offset in the corpus.
    It is written last, so a folder without it is incomplete.

Tasks access the folder through PyArrow, which supports shared mounts, HDFS and object stores.
"""

from __future__ import annotations

import io
import struct
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, left, lit
from tokenizers import Tokenizer

from hazeline.llm.elias_fano import EliasFano
from hazeline.llm.pieces import CachingPieceEncoder, load_tokenizer
from hazeline.llm.ragged import RaggedArray, lengths_to_offsets
from hazeline.llm.tasks import Batches, configure_executors, sanitize_text
from hazeline.sources.files import Location
from hazeline.sources.scratch import checkpointed

_MAGIC = b"HZEF"
# Magic bytes, bytes per token id, and the base document id that the stored ids are relative to.
_HEADER = struct.Struct("<4sBq")
_SHARD_MANIFEST = "shards.parquet"
_SHARD_SCHEMA = "name string, n_documents long, n_tokens long, start long"
# Cannot occur inside a piece, because each of its spaces would start a new piece.
_PIECE_SEPARATOR = "< | >"
_PIECE_BATCH_SIZE = 100
_CACHE_BYTES = 200 * 2**20
_TOKEN_BATCH_SIZE = 2**20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 2**26,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize ``docs`` with the tokenizers library and write them to a new ``folder`` in ascending id order.

    The only special token added is ``end_id``, after each document, so a null or empty text becomes that
    single token. A shard is closed once it reaches ``shard_tokens``, but documents are never split or
    truncated. Rows with a null id come first, and rows with duplicate ids are all written, ordered by
    text. Other columns are ignored. Empty input produces a folder with no shards.

    Tasks are idempotent: a retry writes the same bytes to the same file names, so executor loss is safe.

    Raises:
        FileExistsError: if ``folder`` is not empty.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.entries():
        raise FileExistsError(f"{target} isn't empty")
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be from 0 to 2**31 - 1")
    configure_executors(spark)
    tokenizer = load_tokenizer(tokenizer_path)
    id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4
    tokenizer.add_special_tokens([_PIECE_SEPARATOR])
    encoder = CachingPieceEncoder(
        partial(_tokenize_pieces, tokenizer=tokenizer), _CACHE_BYTES
    )
    writer = spark.sparkContext.broadcast(
        _ShardWriter(str(target), encoder, end_id, id_bytes, shard_tokens)
    )

    texts_df = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    # Include a text prefix in the partition key to avoid skew when many rows share an id.
    sorted_df = texts_df.repartitionByRange(
        "id", left("text", lit(32))
    ).sortWithinPartitions("id", "text")
    shards = checkpointed(
        sorted_df.mapInArrow(
            lambda batches: writer.value.write(batches), _SHARD_SCHEMA + ", task long"
        )
    )

    tokens_per_task = dict(shards.groupBy("task").sum("n_tokens").collect())
    task_ids = np.array(sorted(tokens_per_task), np.int64)
    task_offsets = spark.createDataFrame(
        pa.table(
            {
                "task": task_ids,
                "before": lengths_to_offsets([tokens_per_task[t] for t in task_ids])[
                    :-1
                ],
            }
        )
    )
    manifest = shards.join(broadcast(task_offsets), "task").withColumn(
        "start", col("start") + col("before")
    )
    manifest.drop("task", "before").hint("rebalance").write.parquet(
        str(target / _SHARD_MANIFEST)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``packed_ids``.

    ``packed_ids`` holds the token ids as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    configure_executors(spark)
    source = Location(spark, folder)
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(str(source / _SHARD_MANIFEST))
    read_partition = partial(_read_shards, folder=str(source))
    repartitioned = shards.repartition(max(1, shards.count()))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, packed_ids binary"
    )


class TokenShard:
    """Random access to the documents of one shard. Only the compressed index is held in memory."""

    def __init__(self, folder: str, name: str):
        self._files = _resolve_file_system(folder)
        self._name = name
        with self._files.open_input_stream(f"{name}.idx") as stream:
            index = io.BytesIO(stream.read())
        magic, self._id_bytes, self._base_id = _HEADER.unpack(index.read(_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"{name}.idx isn't the index of a token file")
        self._boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)
        self._without_id = len(self) - self._doc_ids.size

    def __len__(self) -> int:
        return self._boundaries.size - 1

    def start(self, doc_index: int) -> int:
        """Return the token offset within the shard of the document at ``doc_index``."""
        return int(self._boundaries.take(np.array([doc_index]))[0])

    def tokens(self, start: int, stop: int) -> RaggedArray:
        """Return the token ids of the documents in the index range ``[start, stop)``."""
        offsets = self._boundaries.take(np.arange(start, stop + 1)).astype(np.int64)
        with self._files.open_input_file(f"{self._name}.bin") as file:
            data = file.read_at(
                (offsets[-1] - offsets[0]) * self._id_bytes, offsets[0] * self._id_bytes
            )
        return RaggedArray(
            np.frombuffer(data, f"<u{self._id_bytes}", offsets[-1] - offsets[0]),
            offsets - offsets[0],
        )

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ids of the documents in the index range ``[start, stop)``."""
        indices = np.arange(start, stop) - self._without_id
        non_null_ids = (
            self._doc_ids.take(indices[indices >= 0]).view(np.int64) + self._base_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(indices) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    encoder: CachingPieceEncoder
    end_id: int
    id_bytes: int
    shard_tokens: int

    def write(self, batches: Batches) -> Batches:
        """Write a partition's documents and yield one manifest row per shard, with a partition-relative ``start``."""
        partition_id = TaskContext.get().partitionId()
        start = 0
        for shard_index, first_batch in enumerate(batches):
            name = f"shard-{partition_id:07d}-{shard_index:05d}"
            lengths = self._write_shard(name, chain([first_batch], batches))
            row = {
                "name": name,
                "n_documents": len(lengths),
                "n_tokens": lengths.sum(),
                "start": start,
                "task": partition_id,
            }
            yield pa.RecordBatch.from_pylist([row])
            start += lengths.sum()

    def _write_shard(self, name: str, batches: Batches) -> np.ndarray:
        """Write batches to temporary files until the shard is full, then rename the completed files."""
        fs = _resolve_file_system(self.folder)
        temp_name = f".draft-{uuid4().hex}"
        fs.base_fs.create_dir(fs.base_path)
        doc_ids, lengths = [], []
        with fs.open_output_stream(f"{temp_name}.bin") as stream:
            for batch in batches:
                token_ids = self.encoder.ids(batch["text"])
                stream.write(
                    np.insert(
                        token_ids.values, token_ids.offsets[1:], self.end_id
                    ).astype(f"<u{self.id_bytes}")
                )
                # Copy the ids, since a view of the column would keep the batch's texts in memory.
                doc_ids.append(batch["id"].drop_null().to_numpy().copy())
                lengths.append(token_ids.lengths + 1)
                if stream.tell() >= self.shard_tokens * self.id_bytes:
                    break
        doc_ids = np.concatenate(doc_ids)
        lengths = np.concatenate(lengths)
        base_id = doc_ids[0] if len(doc_ids) else 0
        with fs.open_output_stream(f"{temp_name}.idx") as stream:
            stream.write(_HEADER.pack(_MAGIC, self.id_bytes, base_id))
            stream.write(EliasFano.of(lengths_to_offsets(lengths)).to_bytes())
            stream.write(EliasFano.of(doc_ids - base_id).to_bytes())
        for suffix in (".bin", ".idx"):
            fs.move(temp_name + suffix, name + suffix)
        return lengths


def _read_shards(batches: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = TokenShard(folder, entry["name"])
        for start, stop in _iter_batch_ranges(shard):
            token_ids = shard.tokens(start, stop)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(start, stop),
                    "start": entry["start"]
                    + shard.start(start)
                    + token_ids.offsets[:-1],
                    "n_tokens": token_ids.lengths,
                    "packed_ids": RaggedArray(
                        token_ids.values.astype("<u4"), token_ids.offsets
                    ).to_binary(),
                }
            )


def _iter_batch_ranges(shard: TokenShard) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(shard):
        stop = bisect_left(
            range(len(shard)),
            shard.start(start) + _TOKEN_BATCH_SIZE,
            lo=start + 1,
            key=shard.start,
        )
        yield start, stop
        start = stop


def _tokenize_pieces(pieces: list[str], tokenizer: Tokenizer) -> RaggedArray:
    """Tokenize pieces in batches joined by ``_PIECE_SEPARATOR``, as the library is faster on one text than on many."""
    token_ids = []
    for start in range(0, len(pieces), _PIECE_BATCH_SIZE):
        text = _PIECE_SEPARATOR.join([*pieces[start : start + _PIECE_BATCH_SIZE], ""])
        token_ids += tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
    token_ids = np.array(token_ids, np.int32)
    is_separator = token_ids == tokenizer.token_to_id(_PIECE_SEPARATOR)
    return RaggedArray(token_ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
        ~is_separator
    )


def _resolve_file_system(folder: str) -> SubTreeFileSystem:
    """Return a file system rooted at ``folder``. Hadoop paths are unescaped, but PyArrow needs a URI or absolute path."""
    fs, path = FileSystem.from_uri(
        folder if folder.startswith("/") else quote(folder, safe=":/@")
    )
    return SubTreeFileSystem(path, fs)
