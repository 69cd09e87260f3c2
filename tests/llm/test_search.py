"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from hazeline.llm import queries, search
from hazeline.llm.search import quantize, top_k_inner_product
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpora import run_duckdb_query, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(query_rows, candidate_rows, k, skip_own_id=True):
    result = []
    for query_id, query in query_rows:
        candidates = (
            row for row in candidate_rows if not skip_own_id or row[0] != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(result)


def test_sample_matches_reference_sql(spark, data_root):
    result = queries.nearest_embeddings(spark, str(data_root / "sf0.01"))
    assert collect_sorted_tuples(result) == run_duckdb_query(
        queries.NEAREST_EMBEDDINGS_SQL, data_root / "sf0.01", "embeddings"
    )


def test_clustered_data_has_low_replication_and_exact_results(monkeypatch):
    checkpointed_dfs = []
    original_checkpointed = search.checkpointed
    monkeypatch.setattr(
        search,
        "checkpointed",
        lambda df: checkpointed_dfs.append(original_checkpointed(df))
        or checkpointed_dfs[-1],
    )
    rng = np.random.default_rng(1)
    centroids = 1000 * np.eye(12, dtype=int)[rng.integers(12, size=2400)]
    data = list(enumerate((centroids + rng.integers(-9, 9, centroids.shape)).tolist()))
    result = top_k_inner_product(
        make_df(VECTORS_SCHEMA, *data[::10]),
        make_df(VECTORS_SCHEMA, *data),
        5,
        group_rows=40,
    )
    assert collect_sorted_tuples(result) == brute_force_top_k(data[::10], data, 5)
    target_groups = [
        groups for (groups,) in collect_sorted_tuples(checkpointed_dfs[-1], "to")
    ]
    assert (
        len(set().union(*target_groups)) >= 6
        and np.mean([len(groups) for groups in target_groups]) < 2
    )


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_matches_brute_force_with_ties_skewed_norms_and_duplicate_vectors(skip_own_id):
    rng = np.random.default_rng(2)
    vectors = (
        rng.integers(-2, 3, (600, 3)) * rng.choice([1, 2, 50], (600, 1))
    ).tolist() + [[1, 2, 2]] * 300
    data = [*enumerate(vectors), (900, [0, 0, 0])]
    query_df = make_df(VECTORS_SCHEMA, *data[::6])
    candidate_df = make_df(VECTORS_SCHEMA, *data)
    result = top_k_inner_product(
        query_df, candidate_df, 7, skip_own_id=skip_own_id, group_rows=40
    )
    assert collect_sorted_tuples(result) == brute_force_top_k(
        data[::6], data, 7, skip_own_id
    )


def test_handles_edge_case_rows_and_keeps_large_scores_exact():
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1]),
        (4, []),
        (5, [-1, 1]),
        (5, [-1, 1]),
    ]
    df = with_conflicting_columns(
        make_df(VECTORS_SCHEMA, *valid_rows, (6, None), (7, [1, None]), (None, [9, 9]))
    )
    assert collect_sorted_tuples(top_k_inner_product(df, df, 10)) == brute_force_top_k(
        valid_rows, valid_rows, 10
    )


def test_empty_input_or_single_vector_returns_no_rows_and_overflow_raises():
    single_df = make_df(VECTORS_SCHEMA, (1, [0]))
    empty_df = make_df(VECTORS_SCHEMA)
    assert [
        top_k_inner_product(*dfs, 5).count()
        for dfs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
    with pytest.raises(ValueError, match="too large"):
        top_k_inner_product(*[make_df(VECTORS_SCHEMA, (1, [2**40]))] * 2, 5)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null():
    df = make_df(
        "v array<float>", ([0.5, -0.001, None, math.nan, math.inf, -math.inf],)
    )
    assert collect_sorted_tuples(df, quantize("v", 256)) == [
        ([128, -1, None, None, None, None],)
    ]
