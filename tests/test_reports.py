"""Test reports that have no exact SQL equivalent against exact counts or brute-force results."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

import pytest

from starmart.analytics import queries
from starmart.analytics.baskets import compute_product_pair_lift
from starmart.analytics.cities import build_city_spelling_map
from starmart.analytics.extracts import sample_star
from starmart.catalog import load_reference_sql
from starmart.operators.star import StarSchema, query_star_schema
from starmart.sources.store import Store
from starmart.tables import (
    BRONZE_ORDERS,
    DIM_CUSTOMER,
    DIMENSIONS,
    FACT_ORDERS,
    GOLD_TABLES,
)
from tests.support import (
    assert_rows_equal,
    make_bronze_row,
    to_dicts,
    read_export_table,
    make_df,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT
            ['state_month', 'state', 'month', 'all'][1 + grouping(customer_state, month)],
            customer_state, month, count(DISTINCT customer_id)
        FROM (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS month FROM orders_raw)
        WHERE order_status != 'unavailable' AND customer_id IS NOT NULL AND month IS NOT NULL
        GROUP BY CUBE (customer_state, month)"""
    exact_counts = {
        row[:3]: row[3] for row in to_sorted_tuples(run_sql(data_dir, exact_sql))
    }
    estimates = to_sorted_tuples(queries.approx_distinct_customers(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(exact_counts.keys())
    assert all(
        abs(row[3] - exact_counts[row[:3]]) <= max(2, 0.05 * exact_counts[row[:3]])
        for row in estimates
    )


def test_delivery_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT customer_state, list_sort(list(floor(epoch(order_delivered_customer_date - order_purchase_timestamp))))
        FROM ({load_reference_sql("star_orders")})
        WHERE order_delivered_customer_date >= order_purchase_timestamp
        GROUP BY ALL"""
    durations = dict(to_sorted_tuples(run_sql(data_dir, exact_sql)))
    estimates = to_sorted_tuples(queries.approx_delivery_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in estimates],
        [(state, pct) for state in durations for pct in (50, 90, 95, 99)],
    )
    for state, pct, count, seconds in estimates:
        ranks = [
            rank
            for rank, duration in enumerate(durations[state], start=1)
            if duration == seconds
        ]
        assert count == len(durations[state])
        assert any(abs(rank - count * pct / 100) <= 0.001 * count + 1 for rank in ranks)


def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(spark, data_dir):
    bronze = read_export_table(data_dir, BRONZE_ORDERS)
    key_cols = ("product_id", "customer_id", "customer_city")
    exact_counts = Counter(
        (column, value)
        for column in key_cols
        for value in bronze[column].to_pylist()
        if value is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in to_sorted_tuples(queries.approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * bronze.num_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[key])
            <= 0.005 * bronze.num_rows
            <= exact_counts[key]
        )


def test_sample_keeps_all_orders_per_customer_and_only_referenced_dimension_rows(
    spark, data_dir, tmp_path
):
    orders = read_export_table(data_dir, FACT_ORDERS).to_pylist()
    sampled_customers = {
        row["customer_sk"]
        for row in to_dicts(
            queries.star_consistent_sample(spark, data_dir, str(tmp_path))
        )
    }
    customer_count = len({row["customer_sk"] for row in orders})
    assert abs(len(sampled_customers) - customer_count / 10) <= 1.5 * math.sqrt(
        customer_count
    )

    sample = StarSchema.from_store(Store(spark, str(tmp_path)))
    expected_orders = [row for row in orders if row["customer_sk"] in sampled_customers]
    assert_rows_equal(sample.orders, expected_orders)
    for spec in DIMENSIONS:
        referenced_keys = {row[spec.surrogate_key] for row in expected_orders}
        dimension_rows = read_export_table(data_dir, spec).to_pylist()
        assert_rows_equal(
            sample.table(spec),
            [
                row
                for row in dimension_rows
                if row[spec.surrogate_key] in referenced_keys
            ],
        )

    repartitioned_star = StarSchema.of(
        {
            spec: StarSchema.open(spark, data_dir).table(spec).repartition(5)
            for spec in GOLD_TABLES
        }
    )
    assert_rows_equal(
        sample_star(repartitioned_star, Store(spark)).orders, expected_orders
    )


def normalize_city(city: str) -> str:
    decomposed = unicodedata.normalize("NFD", city)
    return (
        "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        .lower()
        .strip(" ")
    )


def within_one_edit(a: str, b: str) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def spelling_groups_by_brute_force(customers: list[dict]) -> list[tuple]:
    spellings = defaultdict(Counter)
    for row in customers:
        if row["customer_city"] is not None:
            spellings[row["customer_state"]][row["customer_city"]] += 1
    rows = []
    for state, counts in spellings.items():
        normalized, unvisited = {city: normalize_city(city) for city in counts}, set(
            counts
        )
        while unvisited:
            group = [unvisited.pop()]
            for city in group:
                neighbors = {
                    other
                    for other in unvisited
                    if within_one_edit(normalized[city], normalized[other])
                }
                unvisited -= neighbors
                group += neighbors
            canonical = min(group, key=lambda city: (-counts[city], city.encode()))
            rows += [
                (
                    state,
                    city,
                    canonical,
                    counts[city],
                    sum(counts[spelling] for spelling in group),
                )
                for city in group
            ]
    return rows


def test_city_groups_match_brute_force(spark, data_dir):
    expected = spelling_groups_by_brute_force(
        read_export_table(data_dir, DIM_CUSTOMER).to_pylist()
    )
    assert_rows_equal(queries.city_spelling_groups(spark, data_dir), expected)


def test_city_grouping_is_transitive_and_counts_transposition_as_two_edits(spark):
    # The misspellings are synthetic test data.
    cities = [
        "",
        " ",
        "x",
        "😀",
        "São Paulo",
        " SAO PAULO ",
        "sao paul",
        "sao pau",
        "lima",
        "ilma",
        "lima\t\t",
        None,
    ]
    rows = [
        {"customer_state": state, "customer_city": city}
        for state in ("SP", None)
        for city in cities
    ]
    assert_rows_equal(
        build_city_spelling_map(make_df(spark, DIM_CUSTOMER, rows)),
        spelling_groups_by_brute_force(rows),
    )


def test_tiled_basket_yields_each_product_pair_once(spark):
    bronze_df = make_df(
        spark,
        BRONZE_ORDERS,
        [make_bronze_row("o1", product_id=f"p{i:02}") for i in range(20)],
    )
    expected = [
        (f"p{a:02}", f"p{b:02}", 1, 1, 1, 1.0) for b in range(20) for a in range(b)
    ]
    assert_rows_equal(compute_product_pair_lift(bronze_df, tile_products=3), expected)


def test_wide_export_is_partitioned_by_month_and_overwritten_on_rerun(
    spark, sample_dir, tmp_path
):
    counts = [
        queries.star_wide_export(spark, sample_dir, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert counts == [read_export_table(sample_dir, FACT_ORDERS).num_rows] * 2
    assert all(
        "/purchase_month=" in file
        for file in Store(spark, str(tmp_path)).read("orders_wide").inputFiles()
    )


def test_star_query_rejects_unknown_columns(spark, sample_dir):
    with pytest.raises(ValueError, match="no column colour"):
        query_star_schema(StarSchema.open(spark, sample_dir), ["colour"], ["revenue"])
