"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmart.operators import skew
from starmart.sources.exports import EXPORT_NAMES
from starmart.tables import TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

at = datetime.fromisoformat


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    rows = list(rows)
    assert all(row.keys() <= spec.columns.keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]) -> DataFrame:
    rows = list(rows)
    if not rows:
        return spark.read.schema(spec.schema).parquet()
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def columns(spark: SparkSession, rows: Iterable[Sequence], **schema: str) -> DataFrame:
    """Build a DataFrame from tuples, with the schema given as ``name=type`` keyword arguments."""
    return make_df(
        spark,
        TableSpec("rows", schema),
        (dict(zip(schema, row, strict=True)) for row in rows),
    )


def add_file(
    data_dir: Path, spec: TableSpec, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Atomically add a Parquet part file to a table in ``data_dir``."""
    table_dir = data_dir / f"{EXPORT_NAMES[spec]}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(spec, rows)
    # A running stream must never read a partial file. Write with an underscore prefix, which it ignores, then rename.
    filename = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, table_dir / f"_{filename}")
    (table_dir / f"_{filename}").rename(table_dir / filename)


def read_export_table(data_dir: Path | str, spec: TableSpec) -> pa.Table:
    return pq.read_table(f"{data_dir}/{EXPORT_NAMES[spec]}.parquet")


def run_sql(data_dir: Path | str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the exports in ``data_dir`` and any additional ``tables``."""
    with duckdb.connect() as conn:
        for name in EXPORT_NAMES.values():
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        for name, table in tables.items():
            conn.register(name, table)
        return pa.table(conn.sql(sql))


def to_dicts(rows: DataFrame | pa.Table) -> list[dict]:
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by their values."""
    if isinstance(rows, (DataFrame, pa.Table)):
        rows = to_dicts(rows)
    return sorted(
        (tuple(row.values() if isinstance(row, dict) else row) for row in rows),
        key=_sort_key,
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans on small test data, sampling every row for hot key detection.

    Also sets a non-default time zone and disables ANSI mode to verify that results depend on neither.
    """
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, overrides), patch.object(skew, "PROBE_FRACTION", 1.0):
        yield


def make_bronze_row(
    order_id: str | None, ingested_at: str = "2019-01-01", **values
) -> dict:
    """Build a bronze row with valid defaults, which ``values`` can override."""
    defaults = {
        "customer_id": "c1",
        "product_id": "p1",
        "order_status": "delivered",
        "price": 10.0,
    }
    return {
        "order_id": order_id,
        "ingestion_timestamp": at(ingested_at),
        **defaults,
        **values,
    }


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_scan_metrics(rows: DataFrame, table_name: str) -> tuple[int, int]:
    """Run a query and return the number of files and rows read by its scan of the ``table_name`` directory."""
    with settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows.collect()
    leaves = rows._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    (scan,) = (
        scan
        for scan in scans
        if f"/{table_name}/" in scan.relation().location().rootPaths().head().toString()
    )
    return (
        scan.metrics().apply("numFiles").value(),
        scan.metrics().apply("numOutputRows").value(),
    )


def count_parquet_rows(directory: Path | str) -> int:
    """Count the rows in all Parquet files under ``directory``, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(directory).rglob("*.parquet")
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
