"""Physical plan checks for the optimizations that keep jobs fast on large and skewed data."""

import re

import pytest
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from hazeline.operators.frames import skew_join
from hazeline.operators.merge import KeyedMerge
from hazeline.operators.ranking import first_row_per_key
from hazeline.operators.sieve import BloomKeyFilter
from hazeline.plans.quality import find_attribute_conflicts
from hazeline.plans.screening import screen
from hazeline.queries import get_all_queries
from tests.builders import (
    collect_multiset,
    day,
    get_executed_plan,
    land,
    generate_readings,
    make_weather_body,
    make_point,
    reading,
    capture_shuffled_rows,
    table,
    collect_sorted_tuples,
    weather_payload,
)


@pytest.fixture
def as_if_large(set_conf):
    """Configure Spark to plan small tables the way an untuned session would plan large ones."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


@pytest.fixture
def skewed(spark):
    return spark.range(50_000, numPartitions=8).select(
        expr("if(id % 10 = 0, id, 7)").alias("key"), xxhash64("id").alias("value")
    )


@pytest.fixture
def plan_of(spark, data_root, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: get_executed_plan(
        get_all_queries()[name](spark, str(data_root / "sf0.001"))
    )


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(skewed, as_if_large):
    key_counts_df = skewed.groupBy("key").agg(count("*").alias("size"))
    joined_df = skew_join(skewed, key_counts_df, ["key"])
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(key_counts_df, "key")
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_merge_splits_hot_target_key_in_both_steps(spark, skewed, as_if_large):
    merge = KeyedMerge(["key"])
    changes_df = merge.find_changes(
        skewed,
        spark.range(1000).select(col("id").alias("key"), col("id").alias("value")),
    )
    merged_df = merge.apply_changes(skewed, spark.createDataFrame(changes_df.toArrow()))
    assert sum(collect_multiset(merged_df).values()) == 50_000 + 899
    assert "skew=true" in get_executed_plan(changes_df)
    assert "skew=true" in get_executed_plan(merged_df)


def test_first_row_per_key_applies_group_limit_before_shuffle(skewed):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* Partial",
        get_executed_plan(first_row_per_key(skewed, ["key"], ["value"])),
    )


AGGREGATION_QUERIES = "flu_weather pm25_weather dq_suite weather_gap_ranges day_islands colocated_sensor_bias pm25_rolling_24h"


@pytest.mark.parametrize("name", AGGREGATION_QUERIES.split())
def test_large_tables_are_aggregated_before_shuffle(plan_of, as_if_large, name):
    plan_nodes = re.findall(
        r"Exchange|Aggregate|(?:weather|pm25)_raw\.parquet", plan_of(name)
    )
    scan_consumers = [
        consumer
        for consumer, node in zip(plan_nodes, plan_nodes[1:])
        if node.endswith(".parquet")
    ]
    assert set(scan_consumers) == {"Aggregate"}


@pytest.mark.parametrize(
    "name",
    [
        "weather_payload_rows",
        "flu_payload_rows",
        "flu_rejected_records",
        "latest_per_sensor",
    ],
)
def test_response_body_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(kind,sensors)" in plan_of("aq_sensor_rows")
    gaps_plan = plan_of("weather_gap_ranges")
    assert "GreaterThanOrEqual(date,2022-01-01)" in gaps_plan
    assert "ReadSchema: struct<date:date,point_id:string>" in gaps_plan


def test_sensor_bias_scans_readings_once(spark, data_root, as_if_large):
    result_df = get_all_queries()["colocated_sensor_bias"](
        spark, str(data_root / "sf0.001")
    )
    result_df.collect()
    assert (
        get_executed_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1
    )


@pytest.mark.parametrize(
    "n_keys, most", [(2000, 3000), (1, 20_000)], ids=["well sized", "overfull"]
)
def test_bloom_filter_has_no_false_negatives_and_preserves_all_rows(
    spark, n_keys, most
):
    df = spark.range(20_000).selectExpr(
        "id", "nullif(id, 0) AS number", "string(id % 7) AS text"
    )
    bloom_filter = BloomKeyFilter(df.where("id % 10 = 0").drop("id"), n_keys)
    candidates = collect_multiset(bloom_filter.candidates(df))
    non_candidates = collect_multiset(bloom_filter.others(df))
    assert (
        collect_multiset(df.where("id % 10 = 0")) <= candidates
        and candidates.total() <= most
    )
    assert candidates + non_candidates == collect_multiset(df)


def test_audit_broadcasts_only_bloom_filters(plan_of):
    broadcast_joins = re.findall(r"BroadcastHashJoin .*", plan_of("audit_raw_tables"))
    assert len(broadcast_joins) == 3 and all(
        "[_block#" in join for join in broadcast_joins
    )


def test_decoded_days_are_not_broadcast_when_points_table_is_large(spark, tmp_path):
    body = make_weather_body({"2024-01-01": 1.0, "2024-01-02": 2.0})
    payloads = [weather_payload(1, "p7", body), weather_payload(2, "unlisted", body)]
    inputs = land(
        tmp_path,
        weather_points=[make_point(n, f"p{n}") for n in range(5000)],
        weather_payloads=payloads,
    )
    days_df = get_all_queries()["weather_payload_rows"](spark, inputs.folder)
    assert sorted((row.point_id, row.temp_mean) for row in days_df.collect()) == [
        ("p7", 1.0),
        ("p7", 2.0),
    ]
    assert "BuildLeft" not in get_executed_plan(days_df)


def test_large_batch_merge_shuffles_few_unmatched_target_rows(spark):
    target_df = spark.range(50_000).selectExpr("id AS key", "0L AS value")
    batch_df = spark.range(49_500, 50_500).selectExpr("id AS key", "1L AS value")
    merge = KeyedMerge(["key"])
    with capture_shuffled_rows() as shuffle_row_counts:
        changes_df = spark.createDataFrame(
            merge.find_changes(target_df, batch_df).toArrow()
        )
        merged_df = merge.apply_changes(target_df, changes_df)
        assert collect_multiset(merged_df) == {
            (key, int(key >= 49_500)): 1 for key in range(50_500)
        }
    assert (
        "SortMergeJoin" in get_executed_plan(merged_df)
        and max(shuffle_row_counts) < 5000
    )


def test_conflict_detection_avoids_shuffling_every_consistent_site_day():
    consistent_df = generate_readings(101 * 120, "2024-01-01", n_days=120)
    consistent_df = consistent_df.withColumns(
        {
            "location_id": consistent_df.location_id % 101,
            "location_name": lit("a"),
            "unit": lit("u"),
        }
    )
    changed_df = table(
        "pm25_raw",
        reading(1, 7, "2024-02-01T23:59", location_name="", latitude=1.0),
        reading(1, 8, "2023-12-31T23:59", location_name="renamed overnight"),
    )
    with capture_shuffled_rows() as shuffle_row_counts:
        assert collect_sorted_tuples(
            find_attribute_conflicts(consistent_df.unionByName(changed_df))
        ) == [(day("2024-02-01"), 7, 2, 0, 1)]
    assert max(shuffle_row_counts) < 1000


def test_screening_shuffles_readings_once():
    readings_df = generate_readings(101 * 120, "2024-01-01", n_days=120)
    readings_df = readings_df.withColumns(
        {name: col(name) % 101 for name in ("sensor_id", "location_id")}
    )
    with capture_shuffled_rows() as shuffle_row_counts:
        assert collect_multiset(
            screen(readings_df).select("local_median", "status")
        ) == {(5.0, "ok"): 101 * 120}
    assert sum(shuffle_row_counts) < 1.25 * 101 * 120


def test_dense_series_handling_does_not_change_screening_results(monkeypatch):
    series = [
        reading(1, 1, f"2024-0{1 + n % 3}-{1 + n % 28:02}", float(n * n % 500 - 9))
        for n in range(200)
    ]
    duplicates = [reading(1, 1, "2024-01-05", 0.4, unit="mg/m³")] * 30
    readings_df = table(
        "pm25_raw",
        *series,
        *duplicates,
        reading(2, 1, "2024-01-05"),
        reading(1, 1, None),
    )
    expected = collect_multiset(screen(readings_df))
    monkeypatch.setattr("hazeline.plans.screening.CROWDED_STRETCH", 10)
    assert collect_multiset(screen(readings_df)) == expected and expected.total() == 232
