"""SimHash near-duplicate detection: documents are linked if their fingerprints are within a small Hamming distance.

Fingerprints are deduplicated before the trie self-join in ``hamming_trie``, so any number of exact
duplicates takes a single leaf. Texts are never shuffled to compute the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct
from xxhash import xxh64_intdigest

from hazeline.llm.bloom import row_key, drop_duplicate_rows
from hazeline.llm.hamming_trie import find_hamming_edges
from hazeline.llm.tasks import make_arrow_udf
from hazeline.operators.components import connected_components
from hazeline.operators.frames import skew_join
from hazeline.sources.scratch import checkpointed

_HASH_SEED = 42
# Each batch's bit counts are summed as uint16, so a larger batch could overflow.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, 64-bit ``fingerprint``, ``component_id`` and ``component_size``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including repeated shingles. Words are split on ASCII whitespace, and A-Z is lowercased. Linked
    documents form connected components, each identified by its smallest id.

    A text with fewer than ``shingle_words`` words is a single shingle. Null, empty and blank texts have
    fingerprint zero, which is matched like any other. Long texts are not truncated. Duplicate rows each
    produce an output row, and ``component_id`` is null only if every id in the component is null. Other
    columns are ignored, and empty input gives an empty result.
    """
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    component_id = col("first.id").alias("component_id")
    return members.select(
        col("key.id").alias(id_column), "fingerprint", component_id, "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` component, with all its columns."""
    members = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    ).where("component_size > 1")
    return drop_duplicate_rows(
        docs, members.selectExpr("key", "key = first AS kept"), id_column, text_column
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "long",
    )
    key = row_key(id_column, text_column).alias("key")
    doc_fingerprints = checkpointed(
        docs.select(
            key, fingerprint_udf(col(text_column).cast("binary")).alias("fingerprint")
        )
    )

    min_key = F.min(struct(isnull("key.id"), "key")).alias("first")
    fingerprint_groups = checkpointed(
        doc_fingerprints.groupBy("fingerprint").agg(min_key, count("*").alias("size"))
    )
    component_labels = connected_components(
        find_hamming_edges(fingerprint_groups.select("fingerprint"), max_distance)
    )
    labeled = fingerprint_groups.join(
        component_labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labeled = labeled.withColumn("component", coalesce("component", "fingerprint"))
    components = labeled.groupBy("component").agg(
        F.min("first")["key"].alias("first"), F.sum("size").alias("component_size")
    )
    return skew_join(
        doc_fingerprints,
        skew_join(
            labeled.select("fingerprint", "component"), components, ["component"]
        ),
        ["fingerprint"],
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for hashes in _hash_shingles((text or b"").lower().split(), shingle_words):
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(hashes)
        bits[row] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(bits).view(np.int64))


def _hash_shingles(words: list[bytes], shingle_words: int) -> Iterator[np.ndarray]:
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        yield chunk
