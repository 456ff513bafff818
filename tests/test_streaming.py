"""Tests for streaming jobs, covering incremental file ingestion and crash recovery."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starmart.catalog import load_reference_sql
from starmart.sources import store as stores
from starmart.sources.exports import EXPORT_NAMES, stream_export
from starmart.sources.store import Store
from starmart.streaming import queries, sinks
from starmart.streaming.layers import stream_to_silver
from starmart.tables import (
    API_RESPONSES,
    BRONZE_ORDERS,
    CUSTOMER_STAGING,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    SILVER_TABLES,
)
from tests.support import (
    add_file,
    assert_rows_equal,
    at,
    make_bronze_row,
    to_dicts,
    read_export_table,
    count_parquet_rows,
    run_sql,
    to_sorted_tuples,
)


@pytest.fixture
def feed(spark, awkward_copy, tmp_path, monkeypatch):
    """Run a job after each of three input batches, injecting a crash just before one publish and just after another."""
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    original_publish = Store.publish

    def crash_before_publish(store, tables, notes=None):
        raise OSError("made-up crash")

    def crash_after_publish(store, tables, notes=None):
        original_publish(store, tables, notes)
        raise OSError("made-up crash")

    def run_batches(job) -> list:
        for spec in (DIM_CUSTOMER, DIM_PRODUCT):
            add_file(data_dir, spec, read_export_table(awkward_copy, spec))
        results = []
        for batch_index, failing_publish in enumerate(
            (None, crash_after_publish, crash_before_publish)
        ):
            for spec in (API_RESPONSES, BRONZE_ORDERS, CUSTOMER_STAGING):
                path = Path(
                    awkward_copy,
                    f"{EXPORT_NAMES[spec]}.parquet",
                    f"part-{batch_index}.parquet",
                )
                add_file(data_dir, spec, pq.read_table(path))
            if failing_publish:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up crash"
                ):
                    patch.setattr(Store, "publish", failing_publish)
                    job(spark, str(data_dir), output_dir)
            results.append(job(spark, str(data_dir), output_dir))
        return results

    return run_batches


@pytest.mark.parametrize(
    "job",
    [
        queries.stream_order_status,
        queries.stream_daily_sales,
        queries.stream_key_violations,
        queries.stream_address_change_alerts,
    ],
)
def test_result_matches_reference_sql_despite_batching_and_crashes(
    feed, awkward_copy, job
):
    assert_rows_equal(
        feed(job)[-1], run_sql(awkward_copy, load_reference_sql(job.__name__))
    )


def test_streamed_silver_matches_full_reload(spark, feed, awkward_copy, tmp_path):
    feed(queries.stream_silver_load)
    for spec, df in (
        Store(spark, f"{tmp_path}/output/silver").read_together(SILVER_TABLES).items()
    ):
        assert_rows_equal(
            df, run_sql(awkward_copy, load_reference_sql(f"silver_{spec.name}"))
        )


def test_bronze_ingest_deduplicates_responses_across_batches(spark, feed, awkward_copy):
    assert_rows_equal(
        feed(queries.stream_bronze_ingest)[-1],
        queries.stream_bronze_ingest(spark, awkward_copy),
    )


def test_customer_upsert_keeps_latest_record_and_preserves_surrogate_keys(
    feed, awkward_copy
):
    results = feed(queries.stream_customer_upsert)
    latest_customers = run_sql(awkward_copy, load_reference_sql("newest_customers"))
    assert_rows_equal(
        results[-1].drop("customer_sk"), latest_customers.drop_columns("customer_sk")
    )

    snapshots = [read_export_table(awkward_copy, DIM_CUSTOMER), *results]
    key_maps = [
        {row["customer_id"]: row["customer_sk"] for row in to_dicts(snapshot)}
        for snapshot in snapshots
    ]
    for previous, current in zip(key_maps, key_maps[1:]):
        assert previous.items() <= current.items()
        assert len(set(current.values())) == len(current)
        assert all(
            current[customer_id] > max(previous.values())
            for customer_id in current.keys() - previous.keys()
        )


def test_customer_upsert_writes_only_changed_rows_for_sparse_updates(spark, tmp_path):
    add_file(
        tmp_path,
        DIM_CUSTOMER,
        [{"customer_sk": key, "customer_id": f"c{key}"} for key in range(1, 10_001)],
    )
    for city in ("lima", "quito"):
        updates = [
            {"customer_id": f"c{key}", "customer_city": city}
            for key in range(1, 10_001, 100)
        ]
        add_file(
            tmp_path,
            CUSTOMER_STAGING,
            [row | {"ingestion_timestamp": at("2019-01-01")} for row in updates],
        )
        dim_customer_df = queries.stream_customer_upsert(
            spark, str(tmp_path), f"{tmp_path}/shop"
        )
    assert_rows_equal(
        dim_customer_df.groupBy("customer_city").count(),
        [("quito", 100), (None, 9_900)],
    )
    assert count_parquet_rows(tmp_path / "shop/gold/dim_customer") == 10_000 + 2 * 100


def test_writes_only_changed_conflicts_despite_clock_skew(spark, tmp_path, monkeypatch):
    def make_row(customer_number: int, city: str, day: str) -> dict:
        return make_bronze_row(
            "o1", day, customer_id=f"c{customer_number}", customer_city=city
        )

    batches_by_processing_time = {
        "2030-01-01": [
            make_row(i, city, "2019-01-05")
            for i in range(5000)
            for city in ("lima", "quito")
        ],
        "2020-01-01": [
            make_row(1, "lima", "2019-01-02"),
            make_row(2, "lima", "2019-01-09"),
        ],
    }
    for processing_time, rows in batches_by_processing_time.items():
        monkeypatch.setattr(
            F, "current_timestamp", lambda: F.lit(processing_time).cast("timestamp")
        )
        add_file(tmp_path, BRONZE_ORDERS, rows)
        row_count_before = count_parquet_rows(tmp_path / "output/key_conflicts")
        conflicts_df = queries.stream_key_violations(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    assert_rows_equal(
        conflicts_df.groupBy("first_seen").count(),
        [(at("2019-01-02"), 1), (at("2019-01-05"), 4999)],
    )
    assert count_parquet_rows(tmp_path / "output/key_conflicts") == row_count_before + 1


def test_malformed_bodies_and_invalid_records_are_quarantined(spark, tmp_path):
    # The malformed response bodies are synthetic test data.
    bodies = [
        "<html>",
        '{"dados": []}',
        '{"dados": [{"order_id": "o1"}, {"price": "x"}]}',
    ]
    response = {
        "pull_id": 1,
        "attempt": 1,
        "fetched_at": at("2019-01-01"),
        "status": 200,
    }
    add_file(
        tmp_path,
        API_RESPONSES,
        [
            {**response, "page": page, "body": body}
            for page, body in enumerate(bodies, 1)
        ],
    )
    bronze_df = queries.stream_bronze_ingest(spark, str(tmp_path), f"{tmp_path}/output")
    assert to_sorted_tuples(bronze_df.select("order_id")) == [("o1",)]
    quarantine_df = Store(spark, f"{tmp_path}/output/bronze").read("orders_quarantine")
    assert_rows_equal(
        quarantine_df.select("page", "position", "record_json"),
        [(1, None, "<html>"), (3, 1, '{"price":"x"}')],
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    for _ in range(2):
        add_file(tmp_path, BRONZE_ORDERS, [make_bronze_row("o1")])
    silver_store = Store(spark)
    bronze_stream = stream_export(
        spark, str(tmp_path), BRONZE_ORDERS, files_per_batch=1
    )
    query = stream_to_silver(bronze_stream, silver_store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(tmp_path, BRONZE_ORDERS, [make_bronze_row("o2", customer_id="c2")])
        # The first call may return based on a directory listing that started before the file arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    row_counts = {
        spec.name: df.count()
        for spec, df in silver_store.read_together(SILVER_TABLES).items()
    }
    assert row_counts == {"customers": 2, "products": 1, "reviews": 2, "orders": 3}


def test_stream_fails_to_restart_when_checkpoint_is_missing(spark, sample_dir):
    silver_store = Store(spark)
    silver_store.publish({}, {"follow_batch": 4})
    with pytest.raises(RuntimeError, match="is gone"):
        stream_to_silver(stream_export(spark, sample_dir, BRONZE_ORDERS), silver_store)


def test_missing_source_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.stream_order_status(spark, f"{tmp_path}/nowhere")


def test_duplicates_are_partially_aggregated_before_shuffle(spark, tmp_path, capsys):
    add_file(tmp_path, BRONZE_ORDERS, [make_bronze_row("o1")] * 100)
    query = stream_to_silver(
        stream_export(spark, str(tmp_path), BRONZE_ORDERS), Store(spark)
    )
    query.awaitTermination()
    query.explain()
    assert re.search(
        r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_min",
        capsys.readouterr().out,
    )


def test_appended_folders_are_compacted_by_size_tier(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "FOLDERS_PER_MERGE", 2)
    store = Store(spark, str(tmp_path))
    folder_counts = []
    for i in range(5):
        store.publish(
            sinks.append_to_tables(
                store, store.write_all({"log": spark.range(i, i + 1)})
            )
        )
        folder_counts.append(len(store.release().tables["log"].folders))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert to_sorted_tuples(store.read("log")) == list(zip(range(5)))
