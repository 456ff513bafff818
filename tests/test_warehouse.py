"""Tests for full reloads: quarantining, constraint enforcement and published state after failed or interrupted runs."""

from __future__ import annotations

import math
from decimal import Decimal
from unittest.mock import Mock

import pytest

from starmart.catalog import load_reference_sql
from starmart.operators.constraints import ConstraintViolation
from starmart.operators.star import StarSchema, query_star_schema
from starmart.plans import gold as gold_jobs
from starmart.plans import warehouse as warehouse_jobs
from starmart.plans.gold import (
    load_dimension,
    load_gold,
    load_gold_strict,
    build_quarantine_report,
    preview_quarantine_report,
)
from starmart.plans.queries import warehouse_run
from starmart.plans.silver import build_silver_tables
from starmart.plans.warehouse import Reload, Warehouse
from starmart.tables import (
    API_RESPONSES,
    BRONZE_ORDERS,
    DIM_CUSTOMER,
    FACT_ORDERS,
    FIXED_RUN_TIME,
    GOLD_TABLES,
    SILVER_CUSTOMERS,
    SILVER_SOURCE,
    INGESTION_TIMESTAMP,
)
from tests import sequential_client as client
from tests.support import (
    add_file,
    assert_rows_equal,
    at,
    make_bronze_row,
    read_export_table,
    make_df,
    run_sql,
    to_sorted_tuples,
)

CLEAN_BRONZE_ROWS = [
    make_bronze_row("o1", price=1.005),
    make_bronze_row("o2", customer_id="c2", customer_state="SP", review_score=4.0),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path))


def silver_of(spark, bronze_rows):
    return build_silver_tables(make_df(spark, BRONZE_ORDERS, bronze_rows))


def get_gold_table_dirs(warehouse: Warehouse) -> list:
    return [warehouse.gold.release().tables[spec.name] for spec in GOLD_TABLES]


def test_reload_from_api_reconciles_row_counts_and_is_repeatable(
    spark, sample_dir, tmp_path
):
    pages = client.get_accepted_pages(
        read_export_table(sample_dir, API_RESPONSES).to_pylist()
    )
    records = [record for _, _, record in client.iter_records_with_origin(pages)]
    valid_records = [
        client.coerce_to_schema(record)
        for record in records
        if not client.find_invalid_fields(record)
    ]
    add_file(
        tmp_path / "expected",
        BRONZE_ORDERS,
        [client.to_bronze_row(record, FIXED_RUN_TIME) for record in valid_records],
    )
    silver_counts = {
        name: count
        for name, count, *_ in to_sorted_tuples(
            run_sql(tmp_path / "expected", load_reference_sql("silver_load"))
        )
    }
    quarantine_report = to_sorted_tuples(
        run_sql(tmp_path / "expected", load_reference_sql("gold_quarantine_report"))
    )

    expected = [
        ("bronze", "orders", len(valid_records), len(records) - len(valid_records))
    ]
    for spec, source in SILVER_SOURCE.items():
        total = silver_counts[source.name]
        quarantined = sum(
            count for table, _, count in quarantine_report if table == spec.name
        )
        expected += [
            ("silver", source.name, total, 0),
            ("gold", spec.name, total - quarantined, quarantined),
        ]
    for _ in range(2):
        assert_rows_equal(
            warehouse_run(spark, sample_dir, f"{tmp_path}/warehouse"), expected
        )


def test_quarantine_tables_store_full_rows_with_rejection_reason(spark, warehouse):
    bronze_rows = [
        make_bronze_row("fine"),
        make_bronze_row(None),
        *[make_bronze_row("twice")] * 2,
        make_bronze_row("anonymous", customer_id=None),
        make_bronze_row("light", product_id="p2", product_weight_g=1.001),
        make_bronze_row("unweighed", product_id="p2", product_weight_g=math.nan),
    ]
    load_gold(silver_of(spark, bronze_rows), warehouse.gold, FIXED_RUN_TIME)

    assert to_sorted_tuples(
        warehouse.gold.read("fact_orders").select("order_sk", "order_id")
    ) == [(1, "fine")]
    assert_rows_equal(
        warehouse.gold.read("dim_product_quarantine").select(
            "table_name", "reason", "row.weight_g"
        ),
        [
            ("dim_product", "repeated_key", 1.001),
            ("dim_product", "repeated_key", math.nan),
        ],
    )
    assert_rows_equal(
        warehouse.gold.read("fact_orders_quarantine").select("row.order_id", "reason"),
        [
            (None, "null_key"),
            *[("twice", "repeated_key")] * 2,
            ("anonymous", "no_customer"),
            ("light", "no_product"),
            ("unweighed", "no_product"),
        ],
    )


def test_null_keys_are_quarantined_in_latest_only_mode(spark, warehouse):
    bronze_df = make_df(
        spark,
        BRONZE_ORDERS,
        [make_bronze_row("o1"), *[make_bronze_row(None, customer_id=None)] * 2],
    )
    silver_tables = build_silver_tables(bronze_df, latest_only=True)
    load_gold(silver_tables, warehouse.gold, FIXED_RUN_TIME)
    expected = [
        ("dim_customer", "null_key", 1),
        ("dim_review", "null_key", 1),
        ("fact_orders", "null_key", 2),
    ]
    assert_rows_equal(build_quarantine_report(warehouse.gold), expected)
    assert_rows_equal(preview_quarantine_report(silver_tables), expected)
    with pytest.raises(
        ConstraintViolation, match="fact_orders.order_id breaks not_null"
    ):
        load_gold_strict(silver_tables, warehouse.gold, FIXED_RUN_TIME)


def test_strict_load_publishes_valid_data_and_rejects_constraint_violations(
    spark, warehouse
):
    load_gold_strict(
        silver_of(spark, CLEAN_BRONZE_ROWS), warehouse.gold, FIXED_RUN_TIME
    )
    by_state_df = query_star_schema(
        StarSchema.from_store(warehouse.gold),
        ["customer_state"],
        ["customers", "revenue", "mean_score"],
    )
    assert_rows_equal(
        by_state_df,
        [(None, 1, Decimal("1.01"), None), ("SP", 1, Decimal("10.00"), 4.0)],
    )

    dirs_before = get_gold_table_dirs(warehouse)
    with pytest.raises(ConstraintViolation, match="fact_orders.order_id breaks unique"):
        load_gold_strict(
            silver_of(spark, CLEAN_BRONZE_ROWS + CLEAN_BRONZE_ROWS[:1]),
            warehouse.gold,
            FIXED_RUN_TIME,
        )
    assert get_gold_table_dirs(warehouse) == dirs_before
    assert to_sorted_tuples(warehouse.gold.read("violations")) == [
        ("fact_orders", "order_id", "unique", "o1", 2)
    ]


def test_star_schema_with_duplicate_surrogate_keys_is_not_published(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        gold_jobs,
        "sorted_surrogate_keys",
        lambda df, _, name: df.selectExpr("*", f"1L AS {name}"),
    )
    with pytest.raises(ConstraintViolation, match="fact_orders.order_sk breaks unique"):
        load_gold(silver_of(spark, CLEAN_BRONZE_ROWS), warehouse.gold, FIXED_RUN_TIME)
    assert not warehouse.gold.release().tables


def test_dimension_reload_is_rejected_when_fact_table_is_published(spark, warehouse):
    warehouse.gold.seed(
        {FACT_ORDERS: make_df(spark, FACT_ORDERS, [{"order_sk": 1, "customer_sk": 1}])}
    )
    with pytest.raises(ValueError, match="would break the published fact"):
        load_dimension(
            make_df(spark, SILVER_CUSTOMERS, []),
            DIM_CUSTOMER,
            warehouse.gold,
            FIXED_RUN_TIME,
        )


def test_failed_run_resumes_from_failed_stage_with_original_run_time(
    spark, warehouse, monkeypatch
):
    bronze_df = make_df(spark, BRONZE_ORDERS, CLEAN_BRONZE_ROWS)
    first_run = Reload(warehouse, at("2020-01-01"))
    dirs_before = get_gold_table_dirs(warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            gold_jobs,
            "write_fact",
            mock_write_fact := Mock(side_effect=OSError("disk full")),
        )
        first_run.from_bronze(bronze_df)
    assert mock_write_fact.call_count == 2
    assert get_gold_table_dirs(warehouse) == dirs_before

    for completed_stage in ("load_silver", "write_dimensions"):
        monkeypatch.setattr(
            warehouse_jobs, completed_stage, Mock(side_effect=AssertionError)
        )
    Reload(warehouse, at("2020-06-01"), first_run.run_id).from_bronze(bronze_df)
    assert (
        to_sorted_tuples(warehouse.gold.read("fact_orders").select(INGESTION_TIMESTAMP))
        == [(at("2020-01-01"),)] * 2
    )
    assert (
        to_sorted_tuples(warehouse.silver.read("orders").select(INGESTION_TIMESTAMP))
        == [(at("2019-01-01"),)] * 2
    )
