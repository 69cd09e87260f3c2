"""Toxicity scoring with a subsequence string kernel SVM trained on sentences.

A toxic word is usually one of many, so a kernel over whole sentences would dilute its signal. Each sentence
is instead represented by its *witness*, the word with the highest decision value, and training alternates
between fitting the SVM and selecting witnesses (MI-SVM: Andrews, Tsochantaridis and Hofmann, 2002).

A text's score pools its top word scores. The pooling weights are also fitted to the labelled texts, so the
labels determine whether one insult makes a text toxic, or whether a long text may have an isolated match.

Obfuscation is handled in two ways. Tokenization also joins letters separated by punctuation ("id.i-ot") and
single letters separated by spaces ("i d i o t"), and the kernel tolerates inserted or missing letters ("idiiot").
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from hazeline.llm.characters import OTHER, SPACE, normalize_characters
from hazeline.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from hazeline.llm.string_kernel import KernelExpansion, Nystrom, constant_expansion
from hazeline.llm.tasks import make_arrow_udf, sanitize_text
from hazeline.operators.frames import skew_join, union_by_name
from hazeline.sources.scratch import checkpointed

# Longer runs of letters are split into sliding windows of this length with 50% overlap.
_WINDOW = 16
# A sentence ends at a line break, or at [.!?] before whitespace. Long ones are split, at a word boundary if possible.
_SENTENCE_PATTERN = (
    r"\S[^\n]{0,298}?(?:[.!?](?=\s)|(?=\n|$))|\S[^\n]{0,299}(?=\s)|\S{1,300}"
)
_CUE_NGRAM_LENGTHS = (4, 6)
# Smoothing pseudocount added to an n-gram's clean count, and the minimum toxic-to-clean frequency ratio for a cue.
_PRIOR_SIGHTINGS, _LEAST_ODDS = 4, 2.5
# Ranks to pool from a text's word scores in descending order, each as (fixed offset, fraction of the word count).
_POOLING_RANKS = ((0, 0), (1, 0), (1, 1 / 300), (1, 1 / 100))
# Prior scale of each rank's weight. Favouring the top rank keeps a long text from diluting a few insults.
_POOLING_PRIOR = (1, 0.5, 0.2, 0.2)
_PASSES = 4
_HARD_NEGATIVES_PER_PASS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """Model returned by ``fit_toxicity``: a word-level SVM ``decision`` function and text-level pooling weights."""

    decision: KernelExpansion
    pooling: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` column ranging from 0 to 1, where 0.5 is the decision boundary.

        Null texts and texts without letters score 0. Long texts are not truncated. Rows are scored
        independently, without a shuffle, so duplicates are preserved and empty input gives empty output.
        An existing ``score`` column is replaced; all other columns are unchanged.
        """
        score_udf = make_arrow_udf(docs.sparkSession, self._scores, "double")
        return docs.withColumn("score", score_udf(sanitize_text(text_column)))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all columns unchanged."""
        score_udf = make_arrow_udf(docs.sparkSession, self._scores, "double")
        return docs.where(score_udf(sanitize_text(text_column)) < threshold)

    def _scores(self, texts: pa.Array) -> pa.Array:
        margins = _top_scores(texts, self.decision) @ self.pooling + self.bias
        return pa.array(np.nan_to_num((1 + np.tanh(1.5 * margins)) / 2))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 4000,
    max_sentences: int = 100_000,
    n_landmarks: int = 512,
    decay: float = 0.7,
    cost: float = 10.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the labelled ``docs``, which may be single sentences or whole documents.

    Null ids and labels are ignored, an id with conflicting labels is toxic, and sentences are deduplicated.
    If there are no toxic examples, the model classifies every text as clean.

    Args:
        max_texts: Maximum number of ids per label, sampled by hash.
        max_sentences: Maximum number of sentences collected per label, sampled by hash. A sentence
            has at most 300 characters, so this bounds memory usage during training.
        n_landmarks: Number of Nystrom landmarks. Up to half are the most frequent toxic witnesses, and
            the rest are the hardest negatives.
        decay: Gap penalty: the factor applied to a subsequence's weight for each skipped letter.
        cost: SVM regularisation parameter C, which trades off training errors against margin width.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("boolean").alias("toxic")
    ).dropna()
    texts = docs.select(id_column, text_column).toDF("id", "text")
    labels_df = checkpointed(
        labels_df.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "id", "left_semi")
    )
    sampled_df = texts.join(
        broadcast(_sample_per_label(labels_df, "id", max_texts)), "id"
    )
    examples_df = checkpointed(
        sampled_df.select("id", "toxic", sanitize_text("text").alias("text"))
    )

    sentences_df = _sample_per_label(
        checkpointed(extract_labelled_sentences(examples_df)), "words", max_sentences
    )
    decision = _fit_multi_instance_svm(sentences_df.toArrow(), n_landmarks, decay, cost)

    top_scores_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_top_scores_arrow, decision=decision),
        "array<double>",
    )
    pooled = (
        examples_df.groupBy("id", "toxic")
        .agg(F.max(top_scores_udf("text")).alias("values"))
        .toArrow()
        .sort_by("id")
    )
    scores = (
        pooled["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_POOLING_RANKS))
    )
    targets = np.where(pooled["toxic"].to_numpy(), 1.0, -1.0)
    # A toxic text with no word classified as toxic carries no signal about how many such words are needed.
    is_informative = np.where(targets > 0, scores[:, 0] > 1, np.isfinite(scores[:, 0]))
    return ToxicityModel(
        decision, *_fit_pooling(scores[is_informative], targets[is_informative])
    )


def extract_labelled_sentences(texts: DataFrame) -> DataFrame:
    """Split labelled texts ``(id, toxic, text)`` into distinct sentences, returned as ``(words, toxic, cue)``.

    All sentences of a clean text are labelled clean. A sentence of a toxic text is labelled toxic if it has a
    ``cue``, a word with a character n-gram far more frequent in toxic than in clean texts, and is dropped otherwise.
    """
    exploded_df = texts.select(
        "id",
        "toxic",
        explode(regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0)).alias("text"),
    )
    deduped_df = exploded_df.groupBy("text").agg(
        F.min("toxic").alias("toxic"), F.min("id").alias("id")
    )
    words = array_distinct(
        make_arrow_udf(texts.sparkSession, _extract_word_lists, "array<string>")("text")
    ).alias("words")
    sentences_df = checkpointed(
        deduped_df.select(xxhash64("text").alias("sentence"), "id", "toxic", words)
    )

    candidates_df = sentences_df.where("toxic").select(
        "sentence", "id", explode("words").alias("cue")
    )
    cues_df = skew_join(candidates_df, _find_cue_words(sentences_df), ["cue"]).groupBy(
        "sentence", "id"
    )
    cues_df = cues_df.agg(F.max(struct("odds", "cue")).alias("best")).select(
        "sentence", "id", "best.*"
    )
    # Drop cues far weaker than the strongest in the same text: they are likely words that only resemble an insult.
    cues_df = cues_df.withColumn(
        "best", F.max("odds").over(Window.partitionBy("id"))
    ).where("odds >= best / 4")
    toxic_df = sentences_df.where("toxic").join(
        cues_df.select("sentence", "cue"), "sentence"
    )
    return union_by_name(
        [toxic_df, sentences_df.where("NOT toxic AND size(words) > 0")]
    ).select("words", "toxic", "cue")


def _fit_multi_instance_svm(
    sample: pa.Table, n_landmarks: int, decay: float, cost: float
) -> KernelExpansion:
    """Train an MI-SVM. Each iteration fits the current witnesses, reselects them and mines hard negatives."""
    cues = set(sample["cue"].drop_null().to_pylist())
    if not cues:
        return constant_expansion(-1.0)
    # Add short prefixes and suffixes of cues as negatives: they aren't toxic, but the kernel rates them as similar.
    affixes = {
        affix for cue in cues for n in (2, 3) for affix in (cue[:n], cue[-n:])
    } - cues
    affix_rows = pa.Table.from_pylist(
        [{"words": [affix], "toxic": False} for affix in sorted(affixes)], sample.schema
    )
    sample = pa.concat_tables([sample, affix_rows])

    is_toxic = sample["toxic"].to_numpy()
    encoded = sample["words"].combine_chunks().flatten().dictionary_encode()
    vocabulary = RaggedArray.of_bytes(encoded.dictionary)
    bags = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), pc.list_value_length(sample["words"]).to_numpy()
    )
    toxic_bags = bags.take(np.flatnonzero(is_toxic))
    clean_bags = bags.take(np.flatnonzero(~is_toxic))
    witnesses = pc.index_in(
        sample["cue"].filter(is_toxic), encoded.dictionary
    ).to_numpy()

    clean_counts = np.bincount(clean_bags.values, minlength=len(vocabulary))
    negatives = _top_n_words(
        np.flatnonzero(clean_counts), clean_counts, _HARD_NEGATIVES_PER_PASS
    )
    scores = clean_counts
    for _ in range(_PASSES):
        toxic_counts = np.bincount(witnesses, minlength=len(vocabulary))
        positives = np.flatnonzero(toxic_counts > clean_counts)
        if not len(positives):
            return constant_expansion(-1.0)
        negatives = np.setdiff1d(negatives, positives)
        landmarks = _top_n_words(positives, toxic_counts, n_landmarks // 2)
        landmarks = np.concatenate(
            [landmarks, _top_n_words(negatives, scores, n_landmarks - len(landmarks))]
        )
        feature_map = Nystrom(vocabulary.take(landmarks), decay)
        examples = np.concatenate([positives, negatives])
        targets = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        costs = cost * np.sqrt(
            np.concatenate([toxic_counts[positives], clean_counts[negatives]])
        )
        decision = feature_map.expansion(
            *_fit_svm(
                feature_map.coordinates(vocabulary.take(examples)), targets, costs
            )
        )

        scores = decision(vocabulary)
        witnesses = _select_witnesses(toxic_bags, scores)
        new_negatives = np.setdiff1d(_select_witnesses(clean_bags, scores), negatives)
        negatives = np.concatenate(
            [negatives, _top_n_words(new_negatives, scores, _HARD_NEGATIVES_PER_PASS)]
        )
    return decision


def _fit_pooling(scores: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the pooling weights and bias. Weights are non-negative so that an extra insult never lowers a score."""
    scale = np.array(_POOLING_PRIOR)
    while True:
        weights, bias = _fit_svm(scores * scale, targets, np.ones(len(targets)))
        if (weights * scale >= 0).all():
            return weights * scale, bias
        scale[weights < 0] = 0


def _sample_per_label(df: DataFrame, key: str, size: int) -> DataFrame:
    return union_by_name(
        df.where(label).orderBy(xxhash64(key)).limit(size)
        for label in ("toxic", "NOT toxic")
    )


def _find_cue_words(sentences_df: DataFrame) -> DataFrame:
    """Return ``(cue, odds)``: each word of a toxic text that has a discriminative n-gram, and its highest n-gram odds."""
    counts = count_if("toxic").alias("n_toxic"), count_if(~col("toxic")).alias(
        "n_clean"
    )
    n_toxic, n_clean = sentences_df.agg(*counts).first()
    word_counts_df = (
        sentences_df.select("toxic", explode("words").alias("cue"))
        .groupBy("cue")
        .agg(*counts)
    )
    ngrams_df = (
        word_counts_df.withColumns(
            {
                "marked": concat(lit("{"), "cue", lit("}")),
                "n": explode(lit([*_CUE_NGRAM_LENGTHS])),
            }
        )
        .withColumn(
            "start", expr("explode(sequence(1, greatest(length(marked) - n + 1, 1)))")
        )
        .withColumn("gram", expr("substring(marked, start, n)"))
    )
    expected_count = F.sum("n_clean") * n_toxic / max(n_clean, 1) + _PRIOR_SIGHTINGS
    odds_df = checkpointed(
        ngrams_df.groupBy("gram")
        .agg((F.sum("n_toxic") / expected_count).alias("odds"))
        .where("odds > 0")
    )
    # Lower the threshold for very small training sets, where no n-gram can reach the default odds.
    cue_ngrams_df = odds_df.where(
        col("odds")
        >= min(_LEAST_ODDS, (odds_df.agg(F.max("odds")).first()[0] or 0) / 2)
    )
    return (
        skew_join(ngrams_df.where("n_toxic > 0"), cue_ngrams_df, ["gram"])
        .groupBy("cue")
        .agg(F.max("odds").alias("odds"))
    )


def _top_scores(texts: pa.Array, decision: KernelExpansion) -> np.ndarray:
    """Return each text's word scores at ``_POOLING_RANKS``, from 0 (clean margin) to 2 (toxic margin); NaN if no words."""
    words, text_offsets = _encode_words(texts)
    encoded = words.to_binary().dictionary_encode()
    scores = np.minimum(decision(RaggedArray.of_bytes(encoded.dictionary)) + 1, 2)[
        encoded.indices.to_numpy()
    ]
    candidates = RaggedArray(scores, text_offsets).where(scores > 0)
    n_words = np.diff(text_offsets)[:, None]
    sorted_scores = candidates.values[
        np.lexsort(
            (-candidates.values, np.repeat(np.arange(len(texts)), candidates.lengths))
        )
    ]
    base_ranks, fractions = np.transpose(_POOLING_RANKS)
    indices = np.minimum(base_ranks + fractions * n_words, n_words - 1).astype(np.int64)
    indices = np.where(
        indices < candidates.lengths[:, None],
        candidates.offsets[:-1, None] + indices,
        -1,
    )
    return np.where(n_words > 0, np.append(sorted_scores, 0)[indices], np.nan)


def _top_scores_arrow(texts: pa.Array, decision: KernelExpansion) -> pa.Array:
    return pa.array(_top_scores(texts, decision).tolist(), pa.list_(pa.float64()))


def _encode_words(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return all words encoded as kernel symbols, and the offset of each text's first word followed by the total."""
    characters = normalize_characters(texts)
    is_letter = characters.values > OTHER
    is_text_start = np.zeros(len(characters.values) + 1, bool)
    is_text_start[characters.offsets] = True
    continues_run = np.zeros(len(is_text_start), bool)
    continues_run[1:-1] = is_letter[:-1] & is_letter[1:] & ~is_text_start[1:-1]
    run_starts = np.flatnonzero(is_letter & ~continues_run[:-1])
    run_ends = np.flatnonzero(is_letter & ~continues_run[1:]) + 1
    letters = characters.values[is_letter]
    # Letters outside a-z are hashed to symbols 2 to 96, which avoids collisions within any one alphabet.
    runs = RaggedArray.of_lengths(
        np.where(letters <= ord("z"), letters, 2 + letters % 95).astype(np.uint8),
        run_ends - run_starts,
    )
    first_runs = np.searchsorted(run_starts, characters.offsets)

    spaces_before = lengths_to_offsets(characters.values == SPACE)
    is_single = runs.lengths == 1
    joins_previous = np.zeros(len(runs) + 1, bool)
    joins_previous[1:-1] = (
        spaces_before[run_starts[1:]] == spaces_before[run_ends[:-1]]
    ) | (is_single[1:] & is_single[:-1])
    joins_previous[first_runs] = False
    group_offsets = np.flatnonzero(~joins_previous)
    merged_groups = np.flatnonzero(np.diff(group_offsets) > 1)
    starts = np.insert(
        runs.offsets[:-1],
        group_offsets[merged_groups],
        runs.offsets[group_offsets[merged_groups]],
    )
    ends = np.insert(
        runs.offsets[1:],
        group_offsets[merged_groups],
        runs.offsets[group_offsets[merged_groups + 1]],
    )

    stride = _WINDOW // 2
    n_windows = np.maximum(1, (ends - starts - 1) // stride)
    window_starts = np.repeat(starts, n_windows) + stride * concat_ranges(0, n_windows)
    windows = runs.spans(
        window_starts, np.minimum(window_starts + _WINDOW, np.repeat(ends, n_windows))
    )
    return (
        windows,
        lengths_to_offsets(n_windows)[
            np.searchsorted(starts, runs.offsets[first_runs])
        ],
    )


def _extract_word_lists(texts: pa.Array) -> pa.Array:
    words, text_offsets = _encode_words(texts)
    return pa.ListArray.from_arrays(
        pa.array(text_offsets, pa.int32()), words.to_binary().cast(pa.string())
    )


def _select_witnesses(bags: RaggedArray, scores: np.ndarray) -> np.ndarray:
    """Return the highest-scoring word in each bag, taking the first on ties. Bags must be non-empty."""
    word_scores = scores[bags.values]
    max_scores = RaggedArray(word_scores, bags.offsets).reduce(
        np.maximum, np.float64(-np.inf)
    )
    max_indices = np.flatnonzero(word_scores == np.repeat(max_scores, bags.lengths))
    return bags.values[max_indices[np.searchsorted(max_indices, bags.offsets[:-1])]]


def _top_n_words(words: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    return words[np.argsort(-scores[words], kind="stable")[:n]]


def _fit_svm(
    features: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the squared hinge loss, using Newton's method (Chapelle, 2007).

    The bias is regularised towards -1 rather than 0, so a word unlike any training example is classified as clean.
    """
    signed_features = targets[:, None] * np.column_stack(
        [features, np.ones(len(features))]
    )
    margins, weights = 1 + targets, np.zeros(signed_features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            candidate @ candidate
            + costs @ np.maximum(margins - signed_features @ candidate, 0) ** 2
        )

    for _ in range(50):
        is_support = margins > signed_features @ weights
        weighted = signed_features[is_support].T * costs[is_support]
        step = (
            np.linalg.solve(
                np.eye(len(weights)) + weighted @ signed_features[is_support],
                weighted @ margins[is_support],
            )
            - weights
        )
        previous_loss = loss(weights)
        weights = min((weights + step / 2**halvings for halvings in range(8)), key=loss)
        if loss(weights) > previous_loss * (1 - 1e-4):
            break
    return weights[:-1], weights[-1] - 1
