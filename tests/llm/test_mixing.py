"""Tests for source mixing: per-source targets, permutations and block contents."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, spark_partition_id

from hazeline.llm import mixing, queries
from hazeline.llm.mixing import (
    mix_sources,
    permute_indices,
    assign_cyclic_weights,
    compute_source_targets,
)
from tests.builders import collect_multiset, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import documents, with_conflicting_columns

WEIGHTS = {"big": 1, "mid": 2, "tiny": 2, None: 1, "absent": 1, "blank": 1}


@pytest.fixture(scope="module")
def rows():
    """Return document rows in which every word is globally unique and prefixed with its source."""
    rng = random.Random(1)
    sources = ["big"] * 80 + ["mid"] * 20 + [None] * 15 + ["tiny", "unweighted"]
    sizes = [3000] + [rng.randint(1, 150) for _ in sources[1:]]
    texts = [
        "\n " + " \t".join(f"{source}:{n}:{k}" for k in range(sizes[n]))
        for n, source in enumerate(sources)
    ]
    non_empty_rows = [
        (n if n % 40 else None, text, None, source)
        for n, (text, source) in enumerate(zip(texts, sources))
    ]
    return [
        *non_empty_rows,
        (500, None, None, "mid"),
        (501, "", None, "blank"),
        (502, " \n", None, None),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(
        with_conflicting_columns(documents(*rows)),
        WEIGHTS,
        block_words=32,
        shard_blocks=8,
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    targets = compute_source_targets(
        {"a": 10, "b": 90, "c": 900, "d": 5}, {"a": 5, "b": 2, "c": 1, "d": 0}, 1000, 3
    )
    assert targets == {"a": 30, "b": 270, "c": 700, "d": 0}
    assert compute_source_targets({"a": 10}, {"a": 1}, 1000, 3) == {"a": 30}


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_different_keys_produce_different_permutations(size):
    permutations = [
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 17 or permutations[0] != permutations[1] != list(range(size))


def test_blocks_meet_targets_without_repeating_words_within_an_epoch(mix, rows):
    blocks = collect_dicts(mix.blocks())
    words_by_block = [
        [word for part in block["parts"] for word in part["text"].split()]
        for block in blocks
    ]
    assert [len(words) for words in words_by_block] == [
        block["n_words"] for block in blocks
    ]
    assert (
        max(map(len, words_by_block)) == 32
        and sum(len(words) < 32 for words in words_by_block) <= 3 * 4
    )
    for shard, size in Counter(block["shard"] for block in blocks).items():
        assert sorted(
            block["slot"] for block in blocks if block["shard"] == shard
        ) == list(range(size))
        assert 7 <= size <= 9

    source_sizes = dict.fromkeys(WEIGHTS, 0) | Counter(
        row[3] for row in rows for _ in (row[1] or "").split()
    )
    word_counts = Counter(word for words in words_by_block for word in words)
    for source, target in compute_source_targets(
        source_sizes, WEIGHTS, sum(source_sizes.values()), 3
    ).items():
        source_word_counts = [
            word_counts[word]
            for row in rows
            if row[3] == source
            for word in (row[1] or "").split()
        ] or [0]
        assert sum(source_word_counts) == round(target)
        assert (
            max(source_word_counts) - min(source_word_counts) <= 1
            and max(source_word_counts) <= 3
        )
    assert not any(word.startswith("unweighted") for word in word_counts)

    mixed_df = mix.documents()
    assert mixed_df.columns == with_conflicting_columns(documents()).columns
    texts = [text for (text,) in collect_sorted_tuples(mixed_df, "text")]
    assert Counter(word for text in texts for word in text.split()) == word_counts
    assert [text for text in texts if "tiny" in text] == [
        row[1] for row in rows if row[3] == "tiny"
    ] * 3
    tokenized_docs = [(doc_id, (text or "").split()) for doc_id, text, *_ in rows]
    expected = (
        (doc_id, len(words), sum(word_counts[word] for word in words))
        for doc_id, words in tokenized_docs
    )
    assert collect_multiset(mix.usage().select("doc_id", "size", "taken")) == Counter(
        expected
    )


def test_mix_depends_on_seed_but_not_on_row_order(mix, rows):
    def collect_span_hashes(seed):
        docs = documents(*reversed(rows)).repartition(3)
        return collect_multiset(
            mix_sources(
                docs, WEIGHTS, block_words=32, shard_blocks=8, seed=seed
            ).spans.select(F.hash("*"))
        )

    assert (
        collect_span_hashes(0)
        == collect_multiset(mix.spans.select(F.hash("*")))
        != collect_span_hashes(1)
    )


def test_duplicate_rows_are_counted_separately():
    docs = documents(*[(1, "a b c", None, "s")] * 3)
    mix = mix_sources(docs, {"s": 1}, budget=2, block_words=2)
    assert collect_sorted_tuples(mix.usage()) == [(1, 3, 9, 18.0, 6)] * 3
    assert collect_multiset(mix.documents()) == collect_multiset(docs.union(docs))


def test_heavily_duplicated_rows_are_spread_across_partitions(monkeypatch, set_conf):
    monkeypatch.setattr(mixing, "_COPIES_AT_ONCE", 100)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(
        *[(None, "a b c", None, "s")] * 3000,
        *[(1, "d", None, "s")] * 701,
        (2, "e f", None, "s"),
    )
    mix = mix_sources(docs, {"s": 1})
    mixed_df = mix.documents()
    assert collect_multiset(mixed_df) == collect_multiset(docs)
    assert (
        max(collect_multiset(mixed_df.select(spark_partition_id(), "doc_id")).values())
        < 1000
    )
    assert collect_sorted_tuples(mix.blocks().agg(F.sum("n_words"))) == [(9703,)]


def test_empty_input_returns_empty_mix():
    mix = queries.build_standard_mix(documents())
    assert mix.usage().count() == mix.documents().count() == mix.blocks().count() == 0


def test_weights_cycle_in_code_point_order_with_null_last():
    docs = documents(
        *((1, "", None, source) for source in ["b", None, "B", "\U0001f600", "￿", "b"])
    )
    assert assign_cyclic_weights(docs, (5, 2, 1)) == {
        "B": 5,
        "b": 2,
        "￿": 1,
        "\U0001f600": 5,
        None: 2,
    }


def test_sample_sources_meet_targets(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    usage_df = queries.source_mix(spark, data_dir).join(
        queries.read_table(spark, data_dir, "documents"), "doc_id"
    )
    agg_exprs = F.sum("size"), F.sum("taken"), bool_and(col("taken") <= 3 * col("size"))
    source_stats = collect_sorted_tuples(
        usage_df.groupBy("source", "source_size", "target").agg(*agg_exprs)
    )
    assert len(source_stats) == 20
    assert all(
        size == total and taken == round(target) and within_cap
        for _, size, target, total, taken, within_cap in source_stats
    )
    assert sum(row[2] for row in source_stats) == pytest.approx(
        sum(row[1] for row in source_stats)
    )
