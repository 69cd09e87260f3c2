"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but
the last preserve the columns of ``docs``, including any extra ones. Every stage returns an empty result
for empty input, processes long texts without truncation, and treats null text as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from hazeline.llm import queries
from hazeline.llm.byte_bpe import encode_and_decode
from hazeline.llm.exact_dedup import drop_exact_duplicates
from hazeline.llm.simhash import drop_near_duplicates
from hazeline.llm.tasks import sanitize_text
from hazeline.sources.scratch import ScratchFolder


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train on the ``labels`` in ``data_dir`` and drop documents scored as toxic. Texts without letters are kept."""
    labels = queries.read_table(spark, data_dir, "labels")
    return queries.fit_standard_toxicity_model(docs, labels).drop_toxic(docs)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that match ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster (nulls last)."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample the sources to their target weights, treating null as a separate source.

    Each document appears zero to three times under its original id. Documents without words are dropped.
    If only some of a document's blocks are sampled, ``text`` and ``n_chars`` cover only the sampled words.
    """
    return (
        queries.build_standard_mix(docs)
        .documents()
        .withColumn("n_chars", length("text").cast("long"))
    )


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each text into ``ids`` and ``n_tokens``. ``round_trips`` flags whether the ids decode back to it."""
    ranks = queries.tokenizer_file(queries.BYTE_RANKS)
    encoded_df = encode_and_decode(docs, ranks)
    round_trips = (col("decoded") == sanitize_text("text").cast("binary")).alias(
        "round_trips"
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        round_trips,
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mixing", mixed),
    ("byte_bpe", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``data_dir``.

    Intermediate results are checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor
    recomputes at most part of one stage. Only the final stage's input is retained, because the returned
    DataFrame reads from it.
    """
    *initial_stages, (_, penultimate_stage), (_, final_stage) = STAGES
    docs = queries.read_table(spark, data_dir, "documents")
    with ScratchFolder(spark) as scratch:
        for _, stage in initial_stages:
            docs = scratch.keep(stage(spark, docs, data_dir))
        docs = ScratchFolder(spark).keep(penultimate_stage(spark, docs, data_dir))
    return final_stage(spark, docs, data_dir)
