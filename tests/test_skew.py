"""Test that skew-aware operators match their standard equivalents and spread hot keys across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import with_connected_component
from starmart.operators.joins import as_of_join, lookup_join, lookup_join_all
from starmart.operators.rows import explode_range
from starmart.operators.skew import detect_hot_keys, detect_hot_keys_for_each
from starmart.operators.windows import (
    SplitWindow,
    quantile,
    with_group_aggregates,
    with_cumulative_counts,
)
from tests.support import (
    assert_rows_equal,
    columns,
    get_executed_plan,
    settings,
    to_sorted_tuples,
)

NUM_ROWS = 3000
NUM_TASKS = 32


@pytest.fixture
def skewed(spark, as_if_large) -> DataFrame:
    """Yield a DataFrame where keys 7 and null each cover a third of the rows, with partition coalescing disabled."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE 100 + id % 500 END AS key"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        yield spark.range(0, NUM_ROWS, numPartitions=NUM_TASKS).selectExpr(
            "id", key_expr, "IF(id % 400 < 2, id, NULL) AS rare"
        )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = [
        row.task for row in df.selectExpr("*", "spark_partition_id() AS task").collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


def test_detects_hot_keys_for_multiple_column_sets(skewed):
    by_key, by_id, by_composite_key = detect_hot_keys_for_each(
        skewed, [["key"], ["id"], ["key", "rare"]]
    )
    assert by_key.pieces == {7: 128, None: 128}
    assert not by_id
    assert len(by_composite_key.pieces) == 2


def test_default_skew_handling_detects_and_spreads_hot_key_in_large_table(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(NUM_TASKS),
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        df = spark.range(0, 1_500_000, numPartitions=NUM_TASKS).selectExpr(
            "IF(id % 3 = 0, 7, id) AS key"
        )
        assert list(detect_hot_keys(df, ["key"]).pieces) == [7]
        joined_df = lookup_join(
            df, spark.range(1_500_000).selectExpr("id AS key", "-id AS found"), ["key"]
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("found"))
            .collect()
        ]
    assert sum(partition_sizes) == 1_500_000 and max(partition_sizes) < 0.1 * sum(
        partition_sizes
    )


def test_hot_key_detection_skips_small_tables(spark):
    assert not detect_hot_keys(spark.range(10_000).selectExpr("1 AS key"), ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join_and_spreads_hot_keys(spark, skewed, how):
    lookup_df = spark.range(0, 400).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.15
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_duplicate_rows_stay_distributed_across_chained_lookup_joins(spark, skewed):
    keys = [f"key_{i}" for i in range(5)]
    df = skewed.selectExpr(
        *(f"coalesce(key, 7) + {i} AS {key}" for i, key in enumerate(keys))
    )
    joined_df = lookup_join_all(
        df,
        {
            key: spark.range(700).selectExpr(f"id AS {key}", f"1 AS {key}_found")
            for key in keys
        },
    )
    assert joined_df.dropna().count() == NUM_ROWS
    assert largest_task_share(joined_df) < 0.15


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(skewed, spark.range(9).selectExpr("int(id) AS key"), ["key"])


def test_group_aggregates_match_window_without_shuffling_hot_keys(skewed):
    aggregated_df = with_group_aggregates(
        skewed, ["key"], size="count(*)", latest="max(id)"
    )
    assert_rows_equal(
        aggregated_df,
        skewed.selectExpr(
            "*", "count(*) OVER (PARTITION BY key)", "max(id) OVER (PARTITION BY key)"
        ),
    )
    assert largest_task_share(aggregated_df) < 0.1


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_window_matches_standard_window(skewed, keys):
    partition_clause = "PARTITION BY key" if keys else ""
    expected_df = skewed.selectExpr(
        "*",
        f"sum(id) OVER ({partition_clause} ORDER BY id)",
        f"sum(id) OVER ({partition_clause})",
        f"lag(rare) IGNORE NULLS OVER ({partition_clause} ORDER BY id)",
        f"lead(id) OVER ({partition_clause} ORDER BY id)",
    )
    window = (
        SplitWindow.over(skewed, keys, ["id"])
        .with_running_sum("so_far", "id")
        .with_total("overall", "id")
    )
    actual_df = window.with_previous("before", "rare").with_next("after", "id").result()
    assert_rows_equal(actual_df, expected_df)
    assert largest_task_share(actual_df) < 0.2


def test_quantiles_are_exact_for_hot_key(skewed):
    cumulative_df = with_cumulative_counts(
        skewed.groupBy("key", "id").count(), ["key"], "id", "count"
    )
    quartiles_df = cumulative_df.where("key = 7").agg(
        quantile("id", 1, 4), quantile("id", 1, 1)
    )
    assert to_sorted_tuples(quartiles_df) == [(3 * 249, 3 * 999)]


def test_as_of_join_matches_latest_change_at_or_before_event_time(spark, skewed):
    changes = [
        (7, 300, "first"),
        (7, 1501, None),
        (7, 2700, "last"),
        (102, 0, "only"),
        (None, 0, "nobody's"),
    ]
    expected = []
    for event_time, key, _ in to_sorted_tuples(skewed):
        prior_changes = [
            change[1:]
            for change in changes
            if key is not None and change[0] == key and change[1] <= event_time
        ]
        expected.append(
            (event_time, key, *(prior_changes[-1] if prior_changes else (None, None)))
        )
    changes_df = columns(spark, changes, key="bigint", since="bigint", label="string")
    assert_rows_equal(
        as_of_join(skewed.drop("rare"), changes_df, "key", "id", "since"), expected
    )


def test_ranges_of_any_length_are_exploded_without_gaps(spark):
    ranges_df = columns(
        spark, [(1, 25_000), (5, 5), (3, 2), (1, None)], low="int", high="int"
    )
    grouped = explode_range(ranges_df, "low", "high", "n").groupBy("high")
    summary_df = grouped.agg(
        F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n")
    )
    assert_rows_equal(
        summary_df, [(25_000, 25_000, 25_000, 1, 25_000), (5, 1, 1, 5, 5)]
    )


def test_long_chain_and_large_star_graph_each_form_one_connected_component(spark):
    nodes = random.Random(1).sample(range(1000), 1000)
    chain = nodes[:500]
    star = nodes[500:990]
    isolated_nodes = nodes[990:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    components_df = with_connected_component(
        columns(spark, zip(nodes), node="int"),
        "node",
        columns(spark, edges, a="int", b="int"),
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.collect_set("node").alias("nodes"))
        .collect()
    )
    assert {frozenset(group.nodes) for group in groups} == set(
        map(frozenset, [chain, star, *zip(isolated_nodes)])
    )
