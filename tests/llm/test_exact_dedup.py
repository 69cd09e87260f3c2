"""Tests for exact deduplication and its underlying Bloom filter."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from hazeline.llm import exact_dedup, queries
from hazeline.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from hazeline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.builders import collect_multiset, collect_sorted_tuples
from tests.llm.corpora import documents, run_duckdb_query, with_conflicting_columns

LONG_TEXT = "word " * 200_000
EDGE_CASE_ROWS = [
    *[(5, "a b"), (4, "ab"), (3, "a\tb"), (None, "a\nb"), (6, "A b"), (7, "a b")],
    *[(10, None), (11, ""), (12, " \r\n")],
    *[(20, "twice"), (20, "twice"), (20, "other text, same id"), (None, "no id")],
    *[(30, LONG_TEXT + "x"), (31, LONG_TEXT + "y"), (32, LONG_TEXT + " y")],
]


def test_duplicate_groups_match_reference_sql(spark, data_root):
    result_df = queries.exact_duplicate_groups(spark, str(data_root / "sf0.01"))
    assert collect_sorted_tuples(result_df) == run_duckdb_query(
        queries.EXACT_DUPLICATE_GROUPS_SQL, data_root / "sf0.01", "documents"
    )


@pytest.mark.parametrize(
    "max_filter_bytes", [MAX_FILTER_BYTES, 0], ids=["roomy filter", "smallest filter"]
)
def test_find_duplicates_groups_edge_case_rows(max_filter_bytes):
    docs_df = with_conflicting_columns(documents(*EDGE_CASE_ROWS))
    rows = collect_sorted_tuples(
        find_exact_duplicates(docs_df, max_filter_bytes=max_filter_bytes)
    )
    assert [row[:4] for row in rows] == [
        *[
            (None, None, 1, True),
            (None, 3, 4, False),
            (3, 3, 4, True),
            (4, 3, 4, False),
            (5, 3, 4, False),
        ],
        *[
            (6, 6, 1, True),
            (7, 7, 1, True),
            (10, 12, 3, False),
            (11, 12, 3, False),
            (12, 12, 3, True),
        ],
        *[(20, 20, 1, True), (20, 20, 2, False), (20, 20, 2, True)],
        *[(30, 30, 1, True), (31, 32, 2, False), (32, 32, 2, True)],
    ]
    assert (rows[2][4], rows[7][4]) == (
        sha256(b"ab").hexdigest(),
        sha256(b"").hexdigest(),
    )


def test_drop_duplicates_keeps_one_row_per_group_with_all_columns():
    expected_rows = [EDGE_CASE_ROWS[n] for n in (2, 4, 5, 8, 9, 11, 12, 13, 15)]
    result_df = drop_exact_duplicates(
        with_conflicting_columns(documents(*EDGE_CASE_ROWS))
    )
    expected_df = with_conflicting_columns(documents(*expected_rows))
    assert (result_df.columns, collect_multiset(result_df)) == (
        expected_df.columns,
        collect_multiset(expected_df),
    )


def test_empty_input_returns_empty_output():
    assert (
        find_exact_duplicates(documents()).count()
        == drop_exact_duplicates(documents()).count()
        == 0
    )


def test_finds_colliding_bits_within_and_across_tasks_and_segments(spark):
    bits_df = spark.range(0, 2**30, 2**18, numPartitions=4)
    single_partition_df = spark.range(1000, numPartitions=1).select(
        lit(2**29 + 1).cast("long")
    )
    with_duplicates_df = bits_df.union(bits_df.where("id IN (0, 268435456)")).union(
        single_partition_df
    )
    assert collect_sorted_tuples(
        exact_dedup._find_colliding_bits(with_duplicates_df)
    ) == [(0,), (2**28,), (2**29 + 1,)]


def test_bloom_filter_has_no_false_negatives_few_false_positives_and_bounded_size(
    spark,
):
    probe_df = spark.range(200_000)
    members_df = spark.range(20_000)
    hits_df, misses_df = BloomFilter(members_df).split(probe_df, col("id"))
    assert misses_df.where("id < 20000").isEmpty()
    assert 20_000 <= hits_df.count() == 200_000 - misses_df.count() < 20_500

    small_filter = BloomFilter(members_df, max_bytes=640)
    assert small_filter.n_blocks == 10
    assert small_filter.split(probe_df, col("id"))[1].where("id < 20000").isEmpty()
