"""Language identification by multinomial naive Bayes over hashed character n-grams.

Texts are lowercased, and each run of non-letters is collapsed to a single space. Training sums the n-gram counts
of all labelled texts, pre-aggregating within each task. The model is a languages-by-buckets matrix of
log-probabilities, and a batch is scored by multiplying its sparse n-gram counts with that matrix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hazeline.llm.characters import OTHER, SPACE, normalize_characters
from hazeline.llm.ragged import RaggedArray
from hazeline.llm.tasks import (
    Batches,
    make_arrow_udf,
    configure_executors,
    sanitize_text,
)

UNDETERMINED = "und"

# With the default number of buckets, this caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 512

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes all n-grams of 1 to ``longest`` characters into ``2 ** bucket_bits`` buckets."""

    longest: int = 4
    bucket_bits: int = 16

    def buckets(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """For each n-gram length, yield every text's bucket indices as the rows of a sparse count matrix."""
        normalized = _normalize_words(texts)
        hashes = np.zeros(len(normalized.values), np.uint32)
        in_bounds = np.ones(len(hashes), bool)
        for length in range(1, self.longest + 1):
            hashes = (
                (hashes ^ hashes >> 15)
                + np.roll(normalized.values, 1 - length)
                + length
            ) * _HASH_MULTIPLIER
            ngram_counts = np.maximum(normalized.lengths - length + 1, 0)
            yield RaggedArray.of_lengths(
                (hashes[in_bounds] >> 32 - self.bucket_bits).astype(np.intp),
                ngram_counts,
            )
            in_bounds[normalized.offsets[1:][ngram_counts > 0] - length] = False


@dataclass(frozen=True)
class LanguageModel:
    """A model trained by ``fit_language_model``. ``log_likelihoods`` has shape (languages, buckets)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    hasher: NgramHasher

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its posterior probability as ``score``.

        Texts that are null or contain no letters get ``und`` with a score of 0, as do all texts if the model has
        no languages. Long texts are not truncated, and ties go to the language that sorts first. Rows are scored
        independently, without a shuffle, so duplicate rows are preserved and empty input gives empty output.
        Existing ``lang_pred`` and ``score`` columns are replaced; other columns are unchanged.
        """
        predict_udf = make_arrow_udf(
            docs.sparkSession, self._predict, "struct<lang_pred: string, score: double>"
        )
        prediction = predict_udf(sanitize_text(text_column))
        return docs.withColumns(
            {"lang_pred": prediction.lang_pred, "score": prediction.score}
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        posterior = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letter.any():
            scores = np.tile(self.log_priors[:, None], has_letter.sum())
            for ngrams in self.hasher.buckets(texts.filter(has_letter)):
                for score, weights in zip(scores, self.log_likelihoods, strict=True):
                    score += RaggedArray(
                        weights.take(ngrams.values), ngrams.offsets
                    ).reduce(np.add, np.float64(0))
            labels[has_letter] = np.array(self.languages, object)[scores.argmax(axis=0)]
            posterior[has_letter] = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), posterior], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full text of every labelled row. Null texts count as empty, and rows are not deduplicated.

    Raises:
        ValueError: if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    configure_executors(docs.sparkSession)
    training_df = docs.select(
        col(label_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
    )
    training_df = training_df.dropna(subset="language")
    doc_counts = dict(
        training_df.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(doc_counts))

    partial_counts_df = training_df.mapInArrow(
        partial(_count_ngrams, languages=languages, hasher=hasher),
        "cell long, count long",
    )
    flat_indices, totals = (
        partial_counts_df.groupBy("cell").sum("count").toArrow().columns
    )
    counts = np.full((len(languages), 2**hasher.bucket_bits), float(smoothing))
    counts.flat[flat_indices.to_numpy()] += totals.to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    return LanguageModel(
        languages,
        np.log([doc_counts[language] for language in languages]),
        log_likelihoods,
        hasher,
    )


def _count_ngrams(
    batches: Batches, languages: tuple[str, ...], hasher: NgramHasher
) -> Batches:
    """Yield the nonzero cells of a task's count matrix, each once regardless of how many texts a language has."""
    n_buckets = 2**hasher.bucket_bits
    counts = defaultdict(partial(np.zeros, n_buckets, np.int64))
    for batch in batches:
        for language in batch["language"].unique():
            for ngrams in hasher.buckets(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                counts[language.as_py()] += np.bincount(
                    ngrams.values, minlength=n_buckets
                )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "cell": languages.index(language) * n_buckets + nonzero,
                "count": bucket_counts[nonzero],
            }
        )


def _normalize_words(texts: pa.Array) -> RaggedArray:
    """Reduce each text to its lowercase runs of letters, with a single space before, between and after them."""
    characters = normalize_characters(texts)
    pad_positions = np.repeat(characters.offsets, 2)[1:-1]
    values = np.insert(
        np.where(characters.values > OTHER, characters.values, SPACE),
        pad_positions,
        SPACE,
    )
    padded = RaggedArray.of_lengths(values, characters.lengths + 2)
    keep_mask = (values != SPACE) | np.roll(values != SPACE, 1)
    keep_mask[padded.offsets[:-1]] = True
    return padded.where(keep_mask)
