"""Tests for SimHash near-deduplication against brute-force fingerprints and connected components."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hazeline.llm import queries
from hazeline.llm.hamming_trie import SUBTRIE_LEAVES, find_hamming_edges
from hazeline.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.builders import collect_multiset, make_df, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    documents_from_texts,
    generate_prose,
    with_conflicting_columns,
)


def fingerprint(text, shingle_words=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[n : n + shingle_words]).encode(), 42)
            for n in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_pairs_within_distance(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    distance_rows = (np.bitwise_count(bits[:a] ^ bits[a]) for a in range(len(bits)))
    return [
        (a, b)
        for a, distances in enumerate(distance_rows)
        for b in np.flatnonzero(distances <= max_distance)
    ]


def test_sample_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ids, texts = zip(
        *collect_sorted_tuples(
            queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    fingerprints = [fingerprint(text) for text in texts]
    component_ids = reference_connected_components(
        ids, ((ids[a], ids[b]) for a, b in find_pairs_within_distance(fingerprints, 3))
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    ]
    assert (
        collect_sorted_tuples(queries.near_duplicate_groups(spark, data_dir))
        == expected
    )
    assert len(set(component_ids.values())) < len(set(fingerprints))


@pytest.mark.parametrize(
    ("max_distance", "subtrie_leaves"),
    [(3, SUBTRIE_LEAVES), (3, 60), (0, 60), (6, 400)],
)
def test_trie_join_matches_all_pairs_components_even_with_split_subtries(
    max_distance, subtrie_leaves
):
    rng = random.Random(1)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(300))]
    values += [flip_random_bits(values[3], rng.randint(2, 7)) for _ in range(700)]
    for _ in range(700):
        values.append(flip_random_bits(rng.choice(values), rng.randint(1, 5)))
    signed_values = sorted({value - 2**64 * (value >> 63) for value in values})

    edges = collect_sorted_tuples(
        find_hamming_edges(
            make_df("fingerprint long", *zip(signed_values)),
            max_distance,
            subtrie_leaves,
        )
    )
    expected_edges = (
        (signed_values[a], signed_values[b])
        for a, b in find_pairs_within_distance(signed_values, max_distance)
    )
    assert reference_connected_components(
        signed_values, edges
    ) == reference_connected_components(signed_values, expected_edges)


@pytest.mark.parametrize("shingle_words", [3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(shingle_words):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "a b c d",
        generate_prose(random.Random(2), 70_000),
        "same " * 70_000,
    ]
    result = find_near_duplicates(
        with_conflicting_columns(documents_from_texts(texts)), shingle_words
    )
    rows = collect_sorted_tuples(result, "doc_id", "fingerprint", "component_id")
    assert [value % 2**64 for _, value, _ in rows] == [
        fingerprint(text, shingle_words) for text in texts
    ]
    assert [component for _, _, component in rows[:4]] == [0, 0, 0, 3]


def test_drop_near_duplicates_keeps_full_row_with_smallest_id():
    text = generate_prose(random.Random(3), 3000)
    other_text = generate_prose(random.Random(4), 50)
    expected_rows = [
        (2, text + " more", "en"),
        (7, other_text),
        (7, "the same id"),
        (8, None),
        (None, "no id"),
    ]
    duplicate_rows = [
        (3, text),
        (None, text.upper()),
        (7, other_text),
        (9, " "),
        (None, "No Id"),
    ]
    result = drop_near_duplicates(
        with_conflicting_columns(documents(*duplicate_rows, *expected_rows))
    )
    assert collect_multiset(result) == collect_multiset(
        with_conflicting_columns(documents(*expected_rows))
    )


def test_empty_input_returns_no_rows():
    assert (
        find_near_duplicates(documents()).count()
        == drop_near_duplicates(documents()).count()
        == 0
    )
