"""End-to-end CLI tests, from recorded API responses to reports."""

from __future__ import annotations

import logging

import pyarrow.parquet as pq
import pytest

from starmart.catalog import discover_queries
from starmart.cli import EXIT_REJECTED, main
from starmart.plans.warehouse import Warehouse
from tests.support import to_sorted_tuples


@pytest.fixture(autouse=True)
def usual_log_level(spark):
    yield
    logging.getLogger("starmart").setLevel(logging.NOTSET)


def test_loaded_warehouse_supports_sql_and_named_queries(sample_dir, tmp_path, caplog):
    warehouse_dir = f"{tmp_path}/shop"
    assert (
        main(
            [
                "run",
                "--warehouse",
                warehouse_dir,
                "--api",
                f"{sample_dir}/api_pages.parquet",
                "--on-error",
                "stop",
            ]
        )
        == 0
    )
    for message in (
        "pulls ended early",
        "Bronze holds",
        "pass the status filter",
        "Silver rows",
    ):
        assert message in caplog.text

    totals_sql = "SELECT count(*) AS n, sum(price) AS revenue FROM gold.fact_orders JOIN gold.dim_review USING (review_sk)"
    assert (
        main(
            [
                "sql",
                "--warehouse",
                warehouse_dir,
                "--save",
                f"{tmp_path}/totals",
                totals_sql,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "query",
                "star_state_category",
                "--data",
                warehouse_dir,
                "--save",
                f"{tmp_path}/sales",
            ]
        )
        == 0
    )
    sales = pq.read_table(tmp_path / "sales").to_pydict()
    assert to_sorted_tuples(pq.read_table(tmp_path / "totals")) == [
        (sum(sales["order_count"]), sum(sales["revenue"]))
    ]
    assert main(["query", "layer_reconciliation", "--data", warehouse_dir]) == 0


def test_incomplete_pull_is_rejected_by_default(spark, sample_dir, tmp_path):
    assert (
        main(
            [
                "bronze",
                "--warehouse",
                str(tmp_path),
                "--api",
                f"{sample_dir}/api_pages.parquet",
            ]
        )
        == EXIT_REJECTED
    )
    assert not Warehouse(spark, str(tmp_path)).bronze.release().tables


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
