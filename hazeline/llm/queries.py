"""Queries that run each corpus operator on an input directory, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each as ``NAME.parquet``. These
queries return reports with digests in place of large outputs; call the operators directly for the full outputs.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.

The ``_SQL`` constants are independent DuckDB reference implementations of some of the queries.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    zeroifnull,
)

from hazeline.llm.byte_bpe import encode_and_decode
from hazeline.llm.exact_dedup import find_exact_duplicates
from hazeline.llm.html_extraction import extract_main_text
from hazeline.llm.language import fit_language_model
from hazeline.llm.mixing import MixPlan, mix_sources, assign_cyclic_weights
from hazeline.llm.search import quantize, top_k_inner_product
from hazeline.llm.simhash import find_near_duplicates
from hazeline.llm.token_counts import count_tokens
from hazeline.llm.token_files import read_token_files, write_token_files
from hazeline.llm.toxicity import ToxicityModel, fit_toxicity
from hazeline.sources.scratch import get_checkpoint_root

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 2048
END_OF_DOCUMENT = 1
SOURCE_WEIGHTS = (5, 2, 1)
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix weighted by ``SOURCE_WEIGHTS``, with at most three epochs per source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.0, max_epochs=3
    )


def fit_standard_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on 80% of the labels, holding out the rest for evaluation."""
    return fit_toxicity(docs, labels.where(~_in_fold(0, of=5)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for each embedding whose id is a multiple of 50, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("embedding")
    )
    return top_k_inner_product(vectors.where("vec_id % 50 = 0"), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Each document's place and checksum, read back from token files written under ``spark.checkpoint.dir``."""
    output_dir = str(get_checkpoint_root(spark).new_folder("tokens"))
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = crc32("packed_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the 20% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = fit_standard_toxicity_model(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and of the decoded bytes."""
    ranks_path = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    round_trip_df = encode_and_decode(
        read_table(spark, data_dir, "documents"), ranks_path, packed=True
    )
    return round_trip_df.select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
