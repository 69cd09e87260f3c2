"""Tests for language identification and toxicity scoring: numerical correctness, held-out accuracy and edge cases."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from hazeline.llm import queries
from hazeline.llm.language import NgramHasher, fit_language_model
from hazeline.llm.ragged import RaggedArray
from hazeline.llm.string_kernel import Nystrom
from hazeline.llm.toxicity import fit_toxicity
from tests.builders import collect_multiset, make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "scumbag"]


def test_ngram_hashes_ignore_case_punctuation_and_adjacent_rows():
    hasher = NgramHasher(longest=3, bucket_bits=30)
    texts = pa.array(["x", "", "ab ab", "(AB,  aB!)", "y"])
    batch_buckets = [ngrams.to_lists().to_pylist() for ngrams in hasher.buckets(texts)]
    single_buckets = [
        ngrams.to_lists().to_pylist()[0]
        for ngrams in hasher.buckets(pa.array(["ab ab"]))
    ]
    assert (
        [rows[2] for rows in batch_buckets]
        == [rows[3] for rows in batch_buckets]
        == single_buckets
    )
    for length, buckets in enumerate(single_buckets, 1):
        ngrams = [" ab ab "[n : n + length] for n in range(8 - length)]
        assert sorted(Counter(buckets).values()) == sorted(Counter(ngrams).values())


def test_language_model_is_accurate_on_held_out_sample(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    results = collect_sorted_tuples(
        predictions_df, "held_out", col("lang") == col("lang_pred"), "score"
    )
    held_out = [is_correct for is_held_out, is_correct, _ in results if is_held_out]
    assert len(results) == 1000 and 200 < len(held_out) < 300
    assert np.mean(held_out) > 0.97
    assert all(0 <= score <= 1 for _, _, score in results)


def test_language_model_handles_edge_cases():
    model = fit_language_model(
        with_conflicting_columns(
            documents(
                (1, "aa aa", "y"), (2, "aa aa", "x"), (3, "бб бб", "z"), (4, "cc", None)
            )
        )
    )
    texts = [None, "", "12 ?!", "aa", "aa", "ББ", "aa " * 1000 + "бб " * 500_000]
    rows = collect_sorted_tuples(
        model.identify(with_conflicting_columns(documents_from_texts(texts))),
        "doc_id",
        "lang_pred",
        "score",
        "size",
    )
    assert [language for _, language, _, _ in rows] == [
        "und",
        "und",
        "und",
        "x",
        "x",
        "z",
        "z",
    ]
    assert [score for _, _, score, _ in rows] == pytest.approx(
        [0, 0, 0, 0.5, 0.5, 1, 1], abs=1e-3
    )
    assert model.identify(documents_from_texts(EDGE_CASE_TEXTS)).where(
        "score BETWEEN 0 AND 1"
    ).count() == len(EDGE_CASE_TEXTS)
    assert model.identify(documents()).count() == 0


def test_language_model_handles_empty_training_set_and_null_training_text():
    assert collect_sorted_tuples(
        fit_language_model(documents()).identify(documents_from_texts(["aa"])),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert collect_sorted_tuples(
        fit_language_model(documents((1, None, "x"))).identify(
            documents_from_texts(["aa"])
        ),
        "lang_pred",
    ) == [("x",)]


def test_kernel_matches_reference_and_expansion_matches_coordinates():
    def compute_features(word):
        padded, weights = f"^{word}$", Counter()
        for positions in combinations(range(len(padded)), 3):
            weights["".join(padded[n] for n in positions)] += 0.7 ** (
                positions[2] - positions[0] - 2
            )
        norm = np.linalg.norm(list(weights.values()))
        return Counter({name: weight / norm for name, weight in weights.items()})

    landmarks = ["idiot", "banana", "a", "aaaaaa"]
    words = ["idxiot", "idiot", "ananas", "zzz", "aa", "abcdefghijklmnop"]
    expected = [
        [
            sum(
                w * compute_features(b)[name] for name, w in compute_features(a).items()
            )
            for b in landmarks
        ]
        for a in words
    ]
    nystrom = Nystrom(RaggedArray.of_bytes(pa.array(landmarks)), 0.7)
    word_bytes = RaggedArray.of_bytes(pa.array(words))
    np.testing.assert_allclose(nystrom.kernel(word_bytes), expected, atol=1e-5)
    landmark_coords = nystrom.coordinates(RaggedArray.of_bytes(pa.array(landmarks)))
    np.testing.assert_allclose(
        nystrom.coordinates(word_bytes) @ landmark_coords.T, expected, atol=1e-5
    )
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])
    decision_function = nystrom.expansion(coefficients, 4.0)
    np.testing.assert_allclose(
        decision_function(word_bytes),
        nystrom.coordinates(word_bytes) @ coefficients + 4,
        atol=1e-4,
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    """Fit a toxicity model on synthetic labelled sentences, including rows with a null text, label or id."""
    rng = random.Random(1)
    toxic_texts = [
        f"{generate_prose(rng, 5)} {rng.choice(INSULTS)} {generate_prose(rng, 5)}"
        for _ in range(60)
    ]
    clean_texts = [
        generate_prose(rng, 12, "ba ne ri ho ku me wa le ga fu vi ze di to st pi ot")
        for _ in range(400)
    ]
    docs_df = documents(
        *enumerate([*toxic_texts, *clean_texts, None, "idiot"]), (None, "idiot")
    )
    labels_df = make_df(
        LABELS_SCHEMA,
        *((n, int(n < 60)) for n in range(461)),
        (461, None),
        (None, 0),
        (0, 1),
        (999, 1),
    )
    return fit_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )


def test_detects_obfuscated_insults_anywhere_in_text(insult_model):
    rng = random.Random(2)
    obfuscated = ["IDIOT!", "i.d.i.o.t", "id-iot", "s t u p i d", "you,idiot"]
    obfuscated += ["idiiot", "stuxpid", "scuumbaag", "sc*mbag"]
    toxic_texts = [
        f"{generate_prose(rng, 30)} {word} {generate_prose(rng, 30)}"
        for word in obfuscated
    ] + [generate_prose(rng, 300_000) + " idiot"]
    clean_texts = [generate_prose(rng, 60) for _ in range(50)] + [
        generate_prose(rng, 300_000),
        "id",
        "iot",
    ]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            insult_model.score(documents_from_texts(toxic_texts + clean_texts)),
            "doc_id",
            "score",
        )
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)


def test_toxicity_model_handles_edge_cases(insult_model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "bane"), (None, "bane")]
    docs_df = with_conflicting_columns(documents(*clean_rows, (3, "idiot")))
    assert collect_multiset(insult_model.drop_toxic(docs_df)) == collect_multiset(
        with_conflicting_columns(documents(*clean_rows))
    )
    assert (
        collect_sorted_tuples(insult_model.score(docs_df).where("doc_id < 3"), "score")
        == [(0.0,)] * 3
    )
    assert insult_model.score(documents()).count() == 0


def test_toxicity_model_without_labels_drops_nothing():
    model = fit_toxicity(documents(), make_df(LABELS_SCHEMA))
    assert model.drop_toxic(documents_from_texts(["idiot"])).count() == 1


def test_toxicity_model_has_high_recall_and_few_false_positives_on_held_out_sample(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        predictions_df.where("held_out").select("toxic", "predicted")
    )
    # About one in sixteen toxic labels is label noise: the text contains no insult.
    assert (
        confusion_matrix[1, 1]
        > 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
