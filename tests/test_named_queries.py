"""Compare named queries with their reference SQL, where available, and run all of them on empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest

from starmart.catalog import discover_queries, load_reference_sql_by_query
from starmart.sources.exports import EXPORT_NAMES
from tests.awkward_data import write_edge_case_tables
from tests.support import (
    add_file,
    assert_tables_equal,
    large_table_plans,
    get_executed_plan,
    run_sql,
)

QUERIES = discover_queries()
SQL_BY_QUERY = load_reference_sql_by_query()

# Expected row counts for reports that return a fixed set of rows, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "bronze_cast_losses": 8,
    "bronze_column_profile": 26,
    "api_schema_drift": 25,
    "silver_load": 4,
    "stream_silver_load": 4,
    "layer_row_counts": 5,
    "star_reload_diff": 4,
    "warehouse_restart": 8,
    "warehouse_run": 9,
}


@contextmanager
def running_side_by_side(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run the queries for a class's selected tests concurrently; serial execution would leave most cores idle."""

    def run_query(name: str) -> pa.Table:
        result_df = QUERIES[name](spark, data_dir)
        plan = get_executed_plan(result_df)
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )
        return result_df.toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {name: pool.submit(run_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, sample_dir):
        with running_side_by_side(request, spark, sample_dir) as results:
            yield results

    @pytest.mark.parametrize("name", SQL_BY_QUERY)
    def test_matches_reference_sql(self, results, sample_dir, name):
        assert_tables_equal(
            results[name].result(), run_sql(sample_dir, SQL_BY_QUERY[name])
        )


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, awkward_copy):
        with large_table_plans(spark), running_side_by_side(
            request, spark, awkward_copy
        ) as results:
            yield results

    @pytest.mark.parametrize("name", SQL_BY_QUERY)
    def test_matches_reference_sql(self, results, awkward_copy, name):
        assert_tables_equal(
            results[name].result(), run_sql(awkward_copy, SQL_BY_QUERY[name])
        )


class TestExtremeTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def extreme_dir(tmp_path_factory) -> str:
        directory = tmp_path_factory.mktemp("extreme")
        write_edge_case_tables(directory)
        return str(directory)

    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, extreme_dir):
        with running_side_by_side(request, spark, extreme_dir) as results:
            yield results

    @pytest.mark.parametrize("name", SQL_BY_QUERY)
    def test_matches_reference_sql(self, results, extreme_dir, name):
        assert_tables_equal(
            results[name].result(), run_sql(extreme_dir, SQL_BY_QUERY[name])
        )


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, tmp_path_factory):
        directory = tmp_path_factory.mktemp("empty")
        for spec in EXPORT_NAMES:
            add_file(directory, spec, [])
        with running_side_by_side(request, spark, str(directory)) as results:
            yield results

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_expected_row_count(self, results, name):
        assert results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
