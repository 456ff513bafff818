"""Tests for incremental merges into an existing warehouse: idempotency, successive batches and mid-merge failures."""

from __future__ import annotations

import shutil
from decimal import Decimal
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from starmart import runtime
from starmart.incremental import queries
from starmart.incremental.dimensions import (
    PRODUCT_HISTORY,
    append_products,
    get_changes_table_name,
    merge_customers,
    merge_product_versions,
    merge_reviews,
)
from starmart.incremental.erasure import IncompleteErasureError
from starmart.incremental.fact import merge_orders
from starmart.incremental.summary import MONTHLY_SUMMARY, build_summary, refresh_summary
from starmart.operators.constraints import ConstraintViolation
from starmart.operators.star import StarSchema
from starmart.plans import publishing
from starmart.sources.store import Store
from starmart.tables import (
    BRONZE_ORDERS,
    CUSTOMER_STAGING,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REVIEW,
    FACT_ORDERS,
    FIXED_RUN_TIME,
    GOLD_TABLES,
    INGESTION_TIMESTAMP,
)
from tests.support import (
    add_file,
    assert_rows_equal,
    at,
    make_bronze_row,
    make_df,
    count_parquet_rows,
    settings,
    to_sorted_tuples,
)


@pytest.fixture
def gold(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


def fact_row(order_sk: int, purchased_at: str, **overrides) -> dict:
    keys = {
        "order_sk": order_sk,
        "order_id": f"o{order_sk}",
        **dict.fromkeys(FACT_ORDERS.foreign_keys, 1),
    }
    return {
        **keys,
        "order_status": "shipped",
        "order_purchase_timestamp": at(purchased_at),
        "price": Decimal(1),
        **overrides,
    }


@pytest.mark.parametrize(
    "job, layer, tables",
    [
        (queries.customer_scd1_upsert, "gold", [DIM_CUSTOMER.name]),
        (queries.review_upsert, "gold", [DIM_REVIEW.name]),
        (queries.product_append_new, "gold", [DIM_PRODUCT.name]),
        (queries.product_scd2_merge, "gold", [PRODUCT_HISTORY]),
        (queries.fact_incremental_merge, "gold", [spec.name for spec in GOLD_TABLES]),
        (queries.bronze_compact_latest, "bronze", [BRONZE_ORDERS.name]),
    ],
)
def test_merge_is_idempotent(spark, sample_dir, tmp_path, job, layer, tables):
    snapshots = []
    for _ in range(2):
        job(spark, sample_dir, str(tmp_path))
        snapshots.append(
            [Store(spark, f"{tmp_path}/{layer}").read(name) for name in tables]
        )
    for first_df, second_df in zip(*snapshots):
        assert_rows_equal(second_df, first_df)


def test_staged_rows_with_null_key_are_quarantined(spark, gold):
    gold.ensure_tables([DIM_CUSTOMER])
    staged_rows = [
        {
            "customer_id": customer_id,
            "customer_city": "lima",
            INGESTION_TIMESTAMP: at("2019-01-01"),
        }
        for customer_id in ("c1", None)
    ]
    merge_customers(make_df(spark, CUSTOMER_STAGING, staged_rows), gold)
    assert to_sorted_tuples(
        gold.read(DIM_CUSTOMER.name).select(*DIM_CUSTOMER.keys)
    ) == [(1, "c1")]
    assert to_sorted_tuples(
        gold.read("dim_customer_quarantine").select("reason", "row.customer_city")
    ) == [("null_key", "lima")]


def test_upsert_into_existing_warehouse_requires_only_new_rows(spark, tmp_path):
    Store(spark, f"{tmp_path}/shop/gold").ensure_tables([DIM_CUSTOMER])
    add_file(
        tmp_path,
        CUSTOMER_STAGING,
        [{"customer_id": "c1", INGESTION_TIMESTAMP: at("2019-01-01")}],
    )
    merged_df = queries.customer_scd1_upsert(spark, str(tmp_path), f"{tmp_path}/shop")
    assert to_sorted_tuples(merged_df.select("customer_sk", "action")) == [
        (1, "inserted")
    ]


def test_sparse_update_writes_and_validates_only_changed_rows(
    spark, gold, tmp_path, monkeypatch
):
    keys = [*range(1, 10_000), 10**15]
    customer_rows = [{"customer_sk": key, "customer_id": f"c{key}"} for key in keys]
    gold.seed({DIM_CUSTOMER: make_df(spark, DIM_CUSTOMER, customer_rows)})
    for city, customer_ids in {
        "lima": [f"c{key}" for key in keys[::100]],
        "quito": ["c1", "new"],
    }.items():
        staged_rows = [
            {
                "customer_id": customer_id,
                "customer_city": city,
                INGESTION_TIMESTAMP: at("2019-01-01"),
            }
            for customer_id in customer_ids
        ]
        merge_customers(make_df(spark, CUSTOMER_STAGING, staged_rows), gold)
        monkeypatch.setattr(
            publishing,
            "enforce_constraints",
            Mock(side_effect=AssertionError("checked in full")),
        )

    assert count_parquet_rows(tmp_path / DIM_CUSTOMER.name) == 10_000 + 100 + 2
    expected_cities = (
        dict.fromkeys(keys)
        | dict.fromkeys(keys[::100], "lima")
        | {1: "quito", 10**15 + 1: "quito"}
    )
    assert_rows_equal(
        gold.read(DIM_CUSTOMER.name).select("customer_sk", "customer_city"),
        expected_cities.items(),
    )


def test_merge_with_duplicate_key_fails_without_publishing(spark, gold):
    gold.seed(
        {
            DIM_CUSTOMER: make_df(
                spark,
                DIM_CUSTOMER,
                [{"customer_sk": key, "customer_id": "c1"} for key in (1, 2)],
            )
        }
    )
    release_before = gold.release()
    with pytest.raises(ConstraintViolation):
        merge_customers(
            make_df(
                spark,
                CUSTOMER_STAGING,
                [{"customer_id": "c2", INGESTION_TIMESTAMP: at("2019-01-01")}],
            ),
            gold,
        )
    assert gold.release() == release_before


def test_appends_only_new_products_with_non_null_id_and_consistent_attributes(
    spark, gold
):
    gold.seed(
        {
            DIM_PRODUCT: make_df(
                spark, DIM_PRODUCT, [{"product_sk": 5, "product_id": "known"}]
            )
        }
    )
    incoming_products = [
        ("known", 1),
        ("known", 2),
        ("new", 1),
        ("new", 1),
        ("torn", 1),
        ("torn", 2),
        (None, 1),
    ]
    bronze_rows = [
        make_bronze_row("o1", product_id=product_id, product_photos_qty=photo_count)
        for product_id, photo_count in incoming_products
    ]
    append_products(make_df(spark, BRONZE_ORDERS, bronze_rows), gold, FIXED_RUN_TIME)
    products_df = gold.read(DIM_PRODUCT.name).select(
        *DIM_PRODUCT.keys, INGESTION_TIMESTAMP
    )
    assert to_sorted_tuples(products_df) == [
        (5, "known", None),
        (6, "new", FIXED_RUN_TIME),
    ]
    assert (
        to_sorted_tuples(gold.read("dim_product_quarantine").select("row.product_id"))
        == [("torn",)] * 2
    )


def test_scd2_history_accumulates_across_merges(spark, gold):
    gold.seed(
        {
            DIM_PRODUCT: make_df(
                spark,
                DIM_PRODUCT,
                [{"product_sk": 5, "product_id": "p1", "photos_qty": 1}],
            )
        }
    )
    photo_counts_by_day = {
        "2019-01-01": 1,
        "2019-01-02": 2,
        "2019-01-03": 2,
        "2019-01-04": 1,
    }
    bronze_rows = [
        make_bronze_row("o1", day, product_photos_qty=photo_count)
        for day, photo_count in photo_counts_by_day.items()
    ]
    for rows in (bronze_rows[:2], bronze_rows):
        merge_product_versions(make_df(spark, BRONZE_ORDERS, rows), gold)
    assert_rows_equal(
        gold.read(PRODUCT_HISTORY).select(
            "product_sk", "version", "photos_qty", "valid_from", "valid_to"
        ),
        [
            (5, 1, 1, None, at("2019-01-02")),
            (6, 2, 2, at("2019-01-02"), at("2019-01-04")),
            (7, 3, 1, at("2019-01-04"), None),
        ],
    )


def test_merge_upserts_deletes_or_quarantines_orders_by_month_partition(
    spark, gold, monkeypatch
):
    existing_tables = {
        DIM_CUSTOMER: [{"customer_sk": 1, "customer_id": "c1"}],
        DIM_PRODUCT: [{"product_sk": 1, "product_id": "p1"}],
        DIM_REVIEW: [{"review_sk": 1, "order_id_nk": "o1"}],
        FACT_ORDERS: [
            fact_row(1, "2018-01-05", customer_sk=9),
            fact_row(2, "2018-02-05"),
            fact_row(3, "2018-03-05"),
        ],
    }
    gold.seed(
        {spec: make_df(spark, spec, rows) for spec, rows in existing_tables.items()}
    )
    incoming_rows = [
        make_bronze_row("o3", order_status="unavailable"),
        make_bronze_row("o4", customer_id="newcomer", customer_city="lima"),
        *(make_bronze_row("o1", price=price) for price in (1.0, 2.0)),
        make_bronze_row("o5", product_id=None),
    ]
    merge_orders(make_df(spark, BRONZE_ORDERS, incoming_rows), gold, FIXED_RUN_TIME)

    star = StarSchema.from_store(gold)
    assert_rows_equal(
        star.attach(star.orders, "customer_city").select(
            "order_sk", "order_id", "customer_sk", "customer_city"
        ),
        [(1, "o1", 9, None), (2, "o2", 1, None), (4, "o4", 10, "lima")],
    )
    assert_rows_equal(
        gold.read("fact_orders_quarantine").select("row.order_id", "reason"),
        [("o1", "conflicting_rows"), ("o1", "conflicting_rows"), ("o5", "no_product")],
    )

    partitions_before = set(gold.release().tables[FACT_ORDERS.name].folders)
    monkeypatch.setattr(
        publishing,
        "enforce_constraints",
        Mock(side_effect=AssertionError("checked in full")),
    )
    merge_orders(
        make_df(spark, BRONZE_ORDERS, [make_bronze_row("o2")]), gold, FIXED_RUN_TIME
    )
    (rewritten_partition,) = partitions_before - set(
        gold.release().tables[FACT_ORDERS.name].folders
    )
    assert rewritten_partition.endswith("2018-02")
    statuses_df = gold.read(FACT_ORDERS.name).select("order_sk", "order_status")
    assert to_sorted_tuples(statuses_df) == [
        (1, "shipped"),
        (2, "delivered"),
        (4, "delivered"),
    ]


def test_large_merge_materializes_incoming_orders_once(spark, tmp_path, monkeypatch):
    existing_tables = {
        DIM_CUSTOMER: [{"customer_sk": 1, "customer_id": "c1"}],
        DIM_PRODUCT: [{"product_sk": 1, "product_id": "p1"}],
        DIM_REVIEW: [{"review_sk": 1, "order_id_nk": "o1"}],
        FACT_ORDERS: [
            fact_row(order_sk, f"2018-0{1 + order_sk % 3}-05")
            for order_sk in range(1, 301)
        ],
    }
    new_orders = [make_bronze_row(f"n{i}") for i in range(500)]
    incoming_rows = [
        make_bronze_row("o1"),
        make_bronze_row("o300", order_status="unavailable"),
        *new_orders,
    ]
    for spec, rows in {**existing_tables, BRONZE_ORDERS: incoming_rows}.items():
        add_file(tmp_path, spec, rows)
    monkeypatch.setattr(
        runtime, "shared_folder", lambda _: (tmp_path / "scratch").as_uri()
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        merged_table = queries.fact_incremental_merge(
            spark, str(tmp_path), f"{tmp_path}/shop"
        ).toArrow()

    expected_actions = (
        {1: "replaced"}
        | dict.fromkeys(range(2, 300), "untouched")
        | dict.fromkeys(range(301, 801), "inserted")
    )
    assert_rows_equal(
        merged_table.select(["order_sk", "action"]), expected_actions.items()
    )
    assert set(
        to_sorted_tuples(merged_table.select(["customer_id", "product_id"]))
    ) == {("c1", "p1")}
    gold = Store(spark, f"{tmp_path}/shop/gold")
    assert gold.read(DIM_REVIEW.name).count() == 1 + len(new_orders)
    assert gold.read(get_changes_table_name(FACT_ORDERS)).columns == [
        *FACT_ORDERS.columns,
        "earlier_month",
        "action",
    ]
    # Besides the orders, the two replaced or deleted keys are materialized once for the rewrite and once for the result.
    assert count_parquet_rows(tmp_path / "scratch") == len(incoming_rows) + 2 * 2


def test_summary_refresh_rewrites_only_affected_month_partitions(spark, gold):
    fact_df = make_df(
        spark, FACT_ORDERS, [fact_row(1, "2018-01-05"), fact_row(2, "2018-02-05")]
    )
    build_summary(fact_df, gold)
    (january_partition,) = (
        gold.release().tables[MONTHLY_SUMMARY].separate(["2018-01"])[0].folders
    )

    updates = [
        make_bronze_row("o2", "2019-01-01", order_purchase_timestamp=at("2018-03-05")),
        make_bronze_row("o2", "2019-01-02", order_purchase_timestamp=at("2018-04-05")),
    ]
    for update in updates:
        refresh_summary(make_df(spark, BRONZE_ORDERS, [update]), gold)
    assert january_partition in gold.release().tables[MONTHLY_SUMMARY].folders
    assert_rows_equal(
        gold.read(MONTHLY_SUMMARY),
        [("2018-01", "shipped", 1, 1), ("2018-04", "delivered", 1, 10)],
    )


def test_out_of_order_incremental_refreshes_match_full_rebuild(spark, tmp_path):
    january, february = (
        {"order_purchase_timestamp": at(day)} for day in ("2018-01-09", "2018-02-09")
    )
    batches = [
        [
            make_bronze_row("o2", "2019-01-02", **january),
            *[make_bronze_row("o3", "2019-01-02", **january)] * 2,
        ],
        [
            make_bronze_row("o4", "2019-01-03", **january),
            make_bronze_row("o5", "2019-01-03", order_status="unavailable"),
        ],
        [
            make_bronze_row("o2", "2019-01-01", **february),
            make_bronze_row("o5", "2019-01-01", **february),
        ],
    ]
    for batch_id, rows in [
        *enumerate([*batches, batches[0]]),
        ("all", sum(batches, [])),
    ]:
        add_file(tmp_path / str(batch_id), FACT_ORDERS, [fact_row(1, "2018-01-05")])
        add_file(tmp_path / str(batch_id), BRONZE_ORDERS, rows)
    for day in range(4):
        refreshed_df = queries.monthly_summary_refresh(
            spark, f"{tmp_path}/{day}", f"{tmp_path}/mart"
        )
    assert_rows_equal(
        refreshed_df, [("2018-01", "shipped", 1, 1), ("2018-01", "delivered", 3, 40)]
    )
    assert_rows_equal(
        refreshed_df, queries.monthly_summary_refresh(spark, f"{tmp_path}/all")
    )


def test_completed_erasure_purges_rows_from_all_data_files(spark, tmp_path):
    customer_ids = {1: "lapsed", 2: "returned", 3: "never bought"}
    tables = {
        BRONZE_ORDERS: [
            make_bronze_row(
                "o9", customer_id="returned", order_purchase_timestamp=at("2018-06-01")
            )
        ],
        CUSTOMER_STAGING: [
            {"customer_id": customer_id}
            for customer_id in ("lapsed", "lapsed", "Lapsed", None)
        ],
        DIM_CUSTOMER: [
            {"customer_sk": key, "customer_id": customer_id}
            for key, customer_id in customer_ids.items()
        ],
        DIM_REVIEW: [
            {"review_sk": review_sk, "order_id_nk": order_id}
            for review_sk, order_id in enumerate(("shared", "own", "unused"), 1)
        ],
        FACT_ORDERS: [
            fact_row(1, "2017-01-01"),
            fact_row(2, "2017-12-31 23:59:59", review_sk=2),
            fact_row(3, "2017-01-01", customer_sk=2),
            fact_row(4, "2017-01-01", customer_sk=99, review_sk=99),
        ],
    }
    for spec, rows in tables.items():
        add_file(tmp_path, spec, rows)
    erasure_args = (spark, str(tmp_path), f"{tmp_path}/copies")
    for _ in range(2):
        remaining = {
            key
            for _, key, _ in to_sorted_tuples(queries.customer_erasure(*erasure_args))
        }
        assert remaining == {
            "returned",
            "Lapsed",
            None,
            "never bought",
            "shared",
            "unused",
            "o3",
            "o4",
        }
        assert count_parquet_rows(tmp_path / "copies") == 9

    with pytest.raises(IncompleteErasureError) as exc_info:
        queries.customer_erasure(*erasure_args, cutoff=at("2019-01-01"))
    for folder_uri in exc_info.value.folders:
        shutil.rmtree(urlsplit(folder_uri).path)
    remaining = queries.customer_erasure(*erasure_args, cutoff=at("2019-01-01"))
    assert remaining.count() == count_parquet_rows(tmp_path / "copies") == 5
