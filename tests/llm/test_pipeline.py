"""Tests for the corpus pipeline: per stage on synthetic cases and end to end on the sample data."""

import random
from collections import Counter

import corpus_pipeline
from tests.builders import collect_dicts, make_df, collect_sorted_tuples
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns


def run_stages(spark, docs, labels, folder):
    """Run the pipeline stages in order and return their output rows, keyed by stage name."""
    make_df("doc_id long, toxic int", *labels).write.parquet(f"{folder}/labels.parquet")
    results, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results[name] = collect_dicts(docs)
    return results


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, generate_prose(rng, 100), "en", ["a", "b", None][n % 3]) for n in range(90)
    ] + [(90, generate_prose(rng, 50_000))]
    # The insult is synthetic test data.
    toxic_rows = [
        (n, f"{generate_prose(rng, 20)} idiot {generate_prose(rng, 20)}", "en", "a")
        for n in range(100, 130)
    ]
    toxic_rows.append((130, generate_prose(rng, 50_000) + " idiot", "en", "b"))
    duplicates = [
        (200, clean_rows[0][1].replace(" ", "", 1)),
        clean_rows[1],
        (201, ""),
        (202, clean_rows[90][1] + " more"),
    ]
    rows_with_nulls = [(150, None), (None, generate_prose(rng, 30))]
    labels = [
        (row[0], int(row in toxic_rows)) for row in clean_rows[:70] + toxic_rows[:20]
    ]
    results = run_stages(
        spark,
        with_conflicting_columns(
            documents(*clean_rows, *toxic_rows, *duplicates, *rows_with_nulls)
        ),
        labels,
        tmp_path,
    )

    id_counts = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in results.items()
    }
    assert id_counts["toxicity"] == Counter(
        row[0] for row in clean_rows + duplicates + rows_with_nulls
    )
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter([1, 200, 201])
    assert id_counts["exact_dedup"] - id_counts["simhash_near_dedup"] == Counter([202])
    assert id_counts["source_mixing"][0] == 3 and 150 not in id_counts["source_mixing"]
    assert id_counts["source_mixing"].keys() < id_counts["simhash_near_dedup"].keys()
    words_before, words_after = (
        [(row["text"] or "").split() for row in results[name]]
        for name in list(results)[2:4]
    )
    assert abs(sum(map(len, words_before)) - sum(map(len, words_after))) <= 1
    assert all(
        row["n_chars"] == len(row["text"]) and row["row"] == "own row"
        for row in results["source_mixing"]
    )
    assert id_counts["byte_bpe"] == id_counts["source_mixing"]
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["ids"]) > 0
        for row in results["byte_bpe"]
    )


def test_every_stage_handles_empty_input(spark, tmp_path):
    assert not any(run_stages(spark, documents(), [], tmp_path).values())


def test_sample_token_ids_decode_to_original_text(spark, data_root):
    rows = collect_sorted_tuples(
        corpus_pipeline.run(spark, str(data_root / "sf0.001")), "doc_id", "round_trips"
    )
    assert len(rows) > 100 and all(round_trips for _, round_trips in rows)
