"""Exact deduplication with two Bloom filter passes, to avoid shuffling unique documents.

The first pass sets one bit per document in a filter sized at 64 bits per document. The filter grows with the
corpus, so it is partitioned into segments: the set bits are shuffled by segment, and each segment reports the
bits that were set more than once (the distributed single-shot filter of Sanders, Schlag and Müller, 2013).

The second pass tests each document against a compact, broadcast filter of those bits. Documents that don't
match are guaranteed to be unique and bypass the shuffle. The remaining candidates are grouped by SHA-256.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from hazeline.llm.bloom import (
    MAX_FILTER_BYTES,
    BloomFilter,
    row_key,
    drop_duplicate_rows,
)
from hazeline.llm.ragged import RaggedArray
from hazeline.llm.tasks import Batches, configure_executors
from hazeline.operators.frames import skew_join
from hazeline.sources.scratch import checkpointed

_BITS_PER_DOCUMENT = 64
# Each filter segment takes 8 MB and covers about a million documents.
_SEGMENT_BITS = 26
_MAX_BUFFERED_BITS = 4_000_000


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return one row per document with its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are identical after removing ASCII whitespace, and ``text_sha256`` is the digest
    of that normalized text. Each group keeps the text with the most code points, with ties broken by smallest id.

    Null texts are treated as empty, so null, empty and blank texts form one group. Texts are hashed without
    truncation. Null ids sort last. Identical rows count as duplicates too: each group has exactly one kept row.
    Other columns are ignored, and empty input gives empty output. ``max_filter_bytes`` limits the broadcast
    size; an undersized filter only increases the number of digests shuffled.
    """
    flagged_df = _flag_duplicates(docs, id_column, text_column, max_filter_bytes)
    digest = lower(F.hex("digest")).alias("text_sha256")
    return flagged_df.select(
        col("key.id").alias(id_column), "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all columns unchanged."""
    duplicates_df = _flag_duplicates(
        docs, id_column, text_column, max_filter_bytes
    ).where("group_size > 1")
    return drop_duplicate_rows(docs, duplicates_df, id_column, text_column)


def _flag_duplicates(
    docs: DataFrame, id_column: str, text_column: str, max_filter_bytes: int
) -> DataFrame:
    text = coalesce(text_column, lit(""))
    digests_df = checkpointed(
        docs.select(
            row_key(id_column, text_column).alias("key"),
            unhex(sha2(regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias(
                "digest"
            ),
            length(text).alias("n_chars"),
            monotonically_increasing_id().alias("row"),
        )
    )
    bit = pmod(xxhash64("digest"), lit(max(digests_df.count(), 1) * _BITS_PER_DOCUMENT))
    candidates_df, unique_df = BloomFilter(
        _find_colliding_bits(digests_df.select(bit)), max_filter_bytes
    ).split(digests_df, bit)

    sort_key = struct(-col("n_chars"), isnull("key.id"), "key.id", "row")
    groups_df = candidates_df.groupBy("digest").agg(
        F.min(sort_key).alias("first"), count("*").alias("group_size")
    )
    flagged_df = skew_join(candidates_df, groups_df, ["digest"]).selectExpr(
        "key", "digest", "first.id AS keep_id", "group_size", "row = first.row AS kept"
    )
    return flagged_df.union(
        unique_df.selectExpr("key", "digest", "key.id", "1L", "true")
    )


def _find_colliding_bits(bits_df: DataFrame) -> DataFrame:
    configure_executors(bits_df.sparkSession)
    partial_filters_df = bits_df.mapInArrow(
        _build_partial_filters, "segment long, once binary, twice binary"
    )
    return partial_filters_df.groupBy("segment").applyInArrow(
        _merge_segment, "bit long"
    )


def _build_partial_filters(batches: Batches) -> Batches:
    """Yield a task's partial filter as set-bit offsets per segment, deduplicated so that repeats add no cost."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch.column(0).to_numpy())
        n_buffered += batch.num_rows
        if n_buffered >= _MAX_BUFFERED_BITS:
            yield _group_bits_by_segment(np.concatenate(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _group_bits_by_segment(np.concatenate(buffer))


def _group_bits_by_segment(bits: np.ndarray) -> pa.RecordBatch:
    bits, counts = np.unique(bits, return_counts=True)
    segments, sizes = np.unique(bits >> _SEGMENT_BITS, return_counts=True)
    offsets = RaggedArray.of_lengths((bits % 2**_SEGMENT_BITS).astype("<u4"), sizes)
    return pa.record_batch(
        {
            "segment": segments,
            "once": offsets.to_binary(),
            "twice": offsets.where(counts > 1).to_binary(),
        }
    )


def _merge_segment(parts: pa.Table) -> pa.Table:
    seen = np.zeros(2**_SEGMENT_BITS // 8, np.uint8)
    collisions = [np.frombuffer(part, "<u4") for part in parts["twice"].to_pylist()]
    for part in parts["once"].to_pylist():
        offsets = np.frombuffer(part, "<u4")
        byte = offsets >> 3
        mask = (1 << (offsets & 7)).astype(np.uint8)
        collisions.append(offsets[seen[byte] & mask > 0])
        np.bitwise_or.at(seen, byte, mask)
    segment_start = parts["segment"][0].as_py() << _SEGMENT_BITS
    return pa.table(
        {"bit": np.unique(np.concatenate(collisions)).astype(np.int64) + segment_start}
    )
