"""Test the physical plan properties that determine the cost of the main jobs on large tables."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.analytics.queries import star_bucketed_export
from starmart.operators.constraints import split_null_and_hot_keys
from starmart.operators.joins import lookup_join
from starmart.operators.keys import assign_surrogate_keys_where_unique
from starmart.operators.star import StarSchema, query_star_schema
from starmart.plans.gold import validate_orders
from starmart.plans.queries import gold_load
from starmart.plans.silver import silver_table
from starmart.sources.exports import read_export, read_exports
from starmart.sources.store import Store
from starmart.tables import (
    BRONZE_ORDERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REVIEW,
    DIMENSIONS,
    FACT_ORDERS,
    PURCHASE_TIMESTAMP,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
)
from tests.support import (
    add_file,
    assert_rows_equal,
    get_executed_plan,
    get_scan_metrics,
    to_sorted_tuples,
)


def extract_shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each shuffle in the plan."""
    return sorted(re.findall(r"Exchange (?:hashpartitioning\()?(\w+)", plan))


def extract_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_silver_scan_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = get_executed_plan(
        silver_table(read_export(spark, sample_dir, BRONZE_ORDERS), SILVER_CUSTOMERS)
    )
    assert "Not(EqualTo(order_status,unavailable))" in plan
    assert extract_scanned_columns(plan) == [
        {*SILVER_CUSTOMERS.columns, "order_status"}
    ]
    assert len(extract_shuffle_keys(plan)) == 1


def test_uniqueness_check_and_surrogate_key_assignment_share_one_shuffle(
    spark, awkward_dir
):
    plan = get_executed_plan(
        assign_surrogate_keys_where_unique(
            read_export(spark, awkward_dir, BRONZE_ORDERS), "order_id", "key"
        )
    )
    assert extract_shuffle_keys(plan) == ["_block"]
    assert plan.count("Sort [") == 1


def test_orders_are_shuffled_once_per_dimension_without_broadcasting_large_tables(
    spark, awkward_dir
):
    orders_df = silver_table(
        read_export(spark, awkward_dir, BRONZE_ORDERS), SILVER_ORDERS
    )
    candidates_df, null_or_hot_df = split_null_and_hot_keys(orders_df, "order_id")
    assert not extract_shuffle_keys(get_executed_plan(null_or_hot_df))
    plan = get_executed_plan(
        validate_orders(candidates_df, read_exports(spark, awkward_dir, DIMENSIONS))
    )
    assert extract_shuffle_keys(plan) == sorted(
        ["customer_id", "order_id", "product_id"] * 2
    )
    assert "_salt" in plan and "Broadcast" not in plan


def test_star_query_joins_only_required_dimensions(spark, sample_dir):
    plan = get_executed_plan(
        query_star_schema(
            StarSchema.open(spark, sample_dir), ["customer_state"], ["revenue"]
        )
    )
    assert extract_scanned_columns(plan) == [
        {"customer_sk", "price"},
        {"customer_sk", "customer_state"},
    ]


def test_lookup_join_with_small_input_avoids_shuffling_large_table(spark):
    lookup_df = spark.range(5_000_000).selectExpr("id * 2 AS key", "-id AS found")
    joined_df = lookup_join(spark.range(3).toDF("key"), lookup_df, ["key"])
    assert re.search(r"BroadcastHashJoin .* LeftSemi", get_executed_plan(joined_df))
    assert to_sorted_tuples(joined_df) == [(0, 0), (1, None), (2, -1)]


def test_filter_is_pushed_down_to_fact_scan_through_salted_joins(spark, awkward_dir):
    condition = "order_status = 'canceled' AND product_category_name IS NOT NULL"
    plan = get_executed_plan(
        query_star_schema(
            StarSchema.open(spark, awkward_dir),
            ["customer_state"],
            ["revenue"],
            condition,
        )
    )
    assert "_salt" in plan and "EqualTo(order_status,canceled)" in plan


def test_bucketed_export_survives_catalog_drop_splits_hot_key_and_is_idempotent(
    spark, as_if_large, tmp_path
):
    orders = [
        {"order_sk": key, "review_sk": 1 if key % 3 == 0 else key}
        for key in range(3000)
    ]
    reviews = [{"review_sk": key, "review_score": Decimal(5)} for key in range(3000)]
    for spec, rows in {
        FACT_ORDERS: orders,
        DIM_REVIEW: reviews,
        DIM_CUSTOMER: [],
        DIM_PRODUCT: [],
    }.items():
        add_file(tmp_path, spec, rows)
    existing_tables = {table.name for table in spark.catalog.listTables()}
    for _ in range(2):
        star_bucketed_export(spark, str(tmp_path), f"{tmp_path}/copy")
    new_tables = {table.name for table in spark.catalog.listTables()} - existing_tables
    assert len(new_tables) == 2
    for name in new_tables:
        spark.sql(f"DROP TABLE {name}")

    star = StarSchema.open(spark, f"{tmp_path}/copy")
    scores_df = query_star_schema(star, ["order_status"], ["scored_orders"])
    assert extract_shuffle_keys(get_executed_plan(scores_df)) == ["order_status"]
    assert (
        to_sorted_tuples(scores_df) == [(None, 3000)] and star.reviews.count() == 3000
    )
    partition_sizes_df = (
        star.attach(star.dated_orders, "review_score")
        .groupBy(F.spark_partition_id())
        .agg(F.count("review_score"))
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 600


@pytest.mark.parametrize("job", [gold_load])
def test_month_filter_prunes_partitions(spark, data_dir, tmp_path, job):
    job(spark, data_dir, str(tmp_path))
    star = StarSchema.open(spark, str(tmp_path))
    month, _ = (
        star.dated_orders.dropna()
        .groupBy("purchase_month")
        .count()
        .orderBy(F.desc("count"))
        .first()
    )
    order_count = star.orders.where(
        f"date_format({PURCHASE_TIMESTAMP}, 'yyyy-MM') = '{month}'"
    ).count()
    files = list(tmp_path.glob(f"gold/fact_orders/*/purchase_month={month}/*.parquet"))
    result_df = query_star_schema(star, [], ["order_count"], f"year_month = '{month}'")
    assert get_scan_metrics(result_df, "fact_orders") == (len(files), order_count)
    assert_rows_equal(result_df, [(order_count,)])


def test_fact_table_is_partitioned_by_month_with_non_overlapping_file_time_ranges(
    spark, sample_dir, tmp_path
):
    gold_load(spark, sample_dir, str(tmp_path))
    fact_df = (
        Store(spark, f"{tmp_path}/gold")
        .read("fact_orders")
        .where(f"{PURCHASE_TIMESTAMP} IS NOT NULL")
    )
    file_ranges = (
        fact_df.groupBy(F.input_file_name())
        .agg(F.min(PURCHASE_TIMESTAMP), F.max(PURCHASE_TIMESTAMP))
        .collect()
    )
    assert all(
        f"={min_ts:%Y-%m}/" in file and f"={max_ts:%Y-%m}/" in file
        for file, min_ts, max_ts in file_ranges
    )
    bounds = [
        ts for time_range in sorted(row[1:] for row in file_ranges) for ts in time_range
    ]
    assert bounds == sorted(bounds)
