"""Readers for a data directory, which holds each feed and exported star schema table as ``NAME.parquet``.

An export can be a file or a folder. A warehouse root is also a valid data directory, in which case its
published bronze and gold tables are read instead of the exports.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import Folder
from starmart.sources.store import Store
from starmart.tables import (
    API_RESPONSES,
    BRONZE_ORDERS,
    CUSTOMER_STAGING,
    GOLD_TABLES,
    ORDER_RECORDS,
    TableSpec,
)

EXPORT_NAMES = {
    API_RESPONSES: "api_pages",
    ORDER_RECORDS: "order_records",
    BRONZE_ORDERS: "orders_raw",
    CUSTOMER_STAGING: "customer_staging",
    **{spec: f"dw_{spec.name}" for spec in GOLD_TABLES},
}

_LAYER_BY_TABLE = {
    API_RESPONSES: "bronze",
    BRONZE_ORDERS: "bronze",
    **dict.fromkeys(GOLD_TABLES, "gold"),
}
_FILES_PER_BATCH = 1000


def export_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a table's export in the data directory."""
    return f"{data_dir}/{EXPORT_NAMES[spec]}.parquet"


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read Parquet files with the declared schema, without schema inference."""
    return spark.read.schema(spec.schema).parquet(path)


def get_published_store(spark: SparkSession, data_dir: str, layer: str) -> Store | None:
    """Return a layer's store if ``data_dir`` is a warehouse that has published it, otherwise None."""
    return (
        Store(spark, f"{data_dir}/{layer}")
        if Folder(spark, data_dir).exists(f"{layer}/_releases")
        else None
    )


def read_export(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read one table from the data directory."""
    store = spec in _LAYER_BY_TABLE and get_published_store(
        spark, data_dir, _LAYER_BY_TABLE[spec]
    )
    if store:
        return store.read(spec.name).selectExpr(*spec.columns)
    return read_table(spark, export_path(data_dir, spec), spec)


def read_exports(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Read multiple tables from the data directory."""
    return {spec: read_export(spark, data_dir, spec) for spec in specs}


def read_missing_exports(
    store: Store, data_dir: str, specs: Iterable[TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Read the given tables from the data directory, skipping those already in the store."""
    existing = store.release().tables
    return read_exports(
        store.spark, data_dir, [spec for spec in specs if spec.name not in existing]
    )


def seed_store(store: Store, data_dir: str, *specs: TableSpec) -> Store:
    """Copy any missing tables in ``specs`` from the data directory into the store, and return the store."""
    store.seed(read_missing_exports(store, data_dir, specs))
    return store


def stream_table(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of Parquet files as a stream with the declared schema."""
    # By default Spark ignores files over a week older than the newest one, which could drop late-arriving files.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(spec.schema).parquet(path)


def stream_export(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int = _FILES_PER_BATCH,
) -> DataFrame:
    """Read one table from the data directory as a file stream."""
    # Streaming a single file requires a glob. Spark accepts globs with no matches, so check that the path exists.
    if not Folder(spark, data_dir).exists(f"{EXPORT_NAMES[spec]}.parquet"):
        raise FileNotFoundError(export_path(data_dir, spec))
    return stream_table(
        spark, f"{data_dir}/{{{EXPORT_NAMES[spec]}.parquet}}", spec, files_per_batch
    )
