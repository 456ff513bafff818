"""Tests for table publishing and the scratch storage used for intermediate results."""

from __future__ import annotations

import shutil
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from starmart.runtime import run_concurrently, materialize, scratch_scope, shared_folder
from starmart.sources import store as stores
from starmart.sources.files import Folder
from starmart.sources.store import Store
from starmart.tables import SILVER_CUSTOMERS, SILVER_PRODUCTS
from tests.support import assert_rows_equal, columns, make_df, to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, f"{tmp_path}/a store")


def test_writes_are_not_visible_until_published_atomically(spark, store):
    store.replace("left", spark.range(1))
    snapshot_df = store.read("left")
    staged_tables = store.write_all({"left": spark.range(2), "right": spark.range(3)})
    assert list(store.release().tables) == ["left"] and store.read("left").count() == 1

    store.publish(staged_tables)
    assert [
        df.count() for df in (snapshot_df, store.read("left"), store.read("right"))
    ] == [1, 2, 3]


def test_republishing_earlier_release_rolls_back_table(spark, store):
    for row_count in (1, 2, 3):
        store.replace("numbers", spark.range(row_count))
    store.publish(store.release(1).tables)
    assert store.read("numbers").count() == 1
    assert (
        store.superseded_folders(keep=2) == store.release(2).tables["numbers"].folders
    )


def test_copied_store_reads_from_new_location(spark, store, tmp_path):
    store.replace("numbers", spark.range(3))
    copied_df = Store(
        spark, shutil.copytree(tmp_path / "a store", f"{tmp_path}/elsewhere")
    ).read("numbers")
    assert copied_df.count() == 3 and all(
        "/elsewhere/" in path for path in copied_df.inputFiles()
    )


def test_ensure_tables_creates_only_missing_tables_with_declared_schema(spark, store):
    store.replace(
        SILVER_CUSTOMERS.name, make_df(spark, SILVER_CUSTOMERS, [{"customer_id": "c1"}])
    )
    for _ in range(2):
        store.ensure_tables([SILVER_CUSTOMERS, SILVER_PRODUCTS])
    assert store.release().number == 2
    assert store.read(SILVER_CUSTOMERS.name).count() == 1
    assert store.read(SILVER_PRODUCTS.name).dtypes == list(
        SILVER_PRODUCTS.columns.items()
    )


def test_separate_splits_table_by_partition_value(spark, store):
    df = columns(
        spark, [("2018-01", 1), ("2018-02", 2), (None, 3)], month="string", amount="int"
    )
    selected, remaining = store.write_parts("sales", df, "month").separate(
        ["2018-02", None]
    )
    assert_rows_equal(selected.read(spark), [("2018-02", 2), (None, 3)])
    assert to_sorted_tuples(remaining.read(spark)) == [("2018-01", 1)]


def test_partitions_from_multiple_writes_are_readable_as_one_table_and_view(
    spark, store
):
    rows = [("2018-01", 1), (None, 2), ("2018-01", 3)]
    first_df, second_df = (
        columns(spark, batch, month="string", amount="int")
        for batch in (rows[:2], rows[2:])
    )
    table = store.write_parts("sales", first_df, "month").extended(
        store.write_parts("sales", second_df, "month")
    )
    store.publish({"sales": table})
    assert_rows_equal(store.read("sales"), rows)
    assert_rows_equal(spark.sql(store.release().tables["sales"].as_sql(spark)), rows)


def test_deltas_are_merged_on_read_and_compacted_together_then_into_base(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "FOLDERS_PER_MERGE", 2)
    store.replace("stock", spark.range(20_000).selectExpr("id", "0 AS amount"))
    expected = dict.fromkeys(range(20_000), 0)
    delta_counts = []
    for amount, ids in enumerate(
        [range(5, 7), range(6, 8), range(19_999, 20_001), range(7, 30_000)], 1
    ):
        updates_df = spark.range(ids.start, ids.stop, numPartitions=1).selectExpr(
            "id", f"{amount} AS amount"
        )
        table = store.write_delta(
            "stock", store.release().tables["stock"], updates_df, ["id"]
        )
        store.publish({"stock": table})
        expected |= dict.fromkeys(ids, amount)
        assert (
            dict(store.read("stock").collect())
            == dict(spark.sql(table.as_sql(spark)).collect())
            == expected
        )
        assert store.read("stock").count() == len(expected)
        delta_counts.append(len(table.deltas))
    assert delta_counts == [1, 1, 2, 0]


def test_create_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("1.json", {"writer": 1})
    with pytest.raises(FileExistsError):
        folder.create_json("1.json", {"writer": 2})
    assert folder.read_json("1.json") == {"writer": 1}


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        path = Path(urlsplit(scoped_df.inputFiles()[0]).path)
        assert (
            path.is_relative_to(urlsplit(shared_folder(spark)).path) and path.exists()
        )
    assert not path.exists()
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        conf={},
        sparkContext=Mock(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        ),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_folder(mock_spark) == "hdfs:///shared/starmart-app"
