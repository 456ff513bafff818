"""A Parquet table store that follows the write-audit-publish pattern.

Every write goes to a new folder. A *release* is a small JSON manifest that lists each table's
folders, and readers use the latest release. A job can therefore validate its output and then
publish several tables atomically; if it fails before publishing, readers see none of its writes.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.columns import with_purchase_calendar
from starmart.runtime import run_concurrently, estimate_input_bytes, new_scratch_path
from starmart.sources.files import Folder
from starmart.sources.stored_table import (
    REVISION,
    WRITE,
    StoredTable,
    drop_external_table,
)
from starmart.tables import DATED_FACT, FACT_ORDERS, PURCHASE_MONTH, TableSpec

FOLDERS_PER_MERGE = 32

# Compact deltas into the base table once they exceed this fraction of its size. The volume of changes between
# rewrites is then proportional to the table size, so the amortized cost per changed row is constant.
MAX_DELTA_FRACTION = 0.5

_TABLE = "table"


# Tables written by a job, keyed by the name they will be published under.
WrittenTables = dict[str, StoredTable]


@dataclass(frozen=True)
class Release:
    """A published snapshot of a store. ``notes`` carry over to later releases until overwritten."""

    number: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


def tables_from_json(content: Mapping[str, Mapping], root: str) -> WrittenTables:
    """Deserialize table metadata produced by ``tables_to_json``."""
    return {name: StoredTable.from_json(table, root) for name, table in content.items()}


def tables_to_json(tables: Mapping[str, StoredTable], root: str) -> dict[str, dict]:
    """Serialize each table's metadata with ``StoredTable.to_json``."""
    return {name: table.to_json(root) for name, table in tables.items()}


class Store:
    """The tables of one layer or mart under ``root``. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the store at ``root``, or create one in the cluster's shared folder if it is omitted."""
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "store")).path
        self._releases = Folder(spark, f"{self.root}/_releases")

    def release(self, number: int | None = None) -> Release:
        """Return the given release (default: the latest), or an empty one if nothing has been published."""
        file_name = (
            _release_file_name(number)
            if number
            else self._releases.last_name("[0-9]*.json")
        )
        if file_name is None:
            return Release()
        manifest = self._releases.read_json(file_name)
        tables = tables_from_json(manifest["tables"], self.root)
        return Release(int(file_name.removesuffix(".json")), tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self._read(self.release(), name)

    def read_together(self, specs: Iterable[TableSpec]) -> dict[TableSpec, DataFrame]:
        """Read multiple tables from the same release."""
        release = self.release()
        return {spec: self._read(release, spec.name) for spec in specs}

    def _read(self, release: Release, name: str) -> DataFrame:
        if name not in release.tables:
            raise LookupError(f"No table {name} has been published in {self.root}")
        return release.tables[name].read(self.spark)

    def write(self, name: str, rows: DataFrame) -> StoredTable:
        """Write rows to a new folder, without publishing them."""
        folder = self._new_folder(name)
        rows.write.parquet(folder)
        return StoredTable(get_schema_ddl(rows), [folder])

    def write_all(self, tables: Mapping[str, DataFrame]) -> WrittenTables:
        """Write multiple tables concurrently with ``write``."""
        written = run_concurrently(
            self.spark,
            [partial(self.write, name, rows) for name, rows in tables.items()],
        )
        return dict(zip(tables, written))

    def write_parts(
        self, name: str, rows: DataFrame, partition: str, cluster: bool = True
    ) -> StoredTable:
        """Write rows partitioned by ``partition``, so each partition can be read or replaced independently.

        Partition values must be simple strings that need no escaping, such as months. ``cluster`` repartitions
        the rows into equal-sized ranges first, so each partition's file count scales with its size.
        """
        folder = self._new_folder(name, f"{WRITE}=")
        salt = F.xxhash64(*rows.columns)
        (rows.repartitionByRange(partition, salt) if cluster else rows).write.parquet(
            folder, partitionBy=partition
        )
        return StoredTable(
            get_schema_ddl(rows), self._subfolders(folder, f"{partition}=*"), partition
        )

    def write_table(
        self, spec: TableSpec, rows: DataFrame, in_time_order: bool = False
    ) -> StoredTable:
        """Write rows in their table's layout. The fact table gets a date key and is partitioned by purchase month."""
        if spec is not FACT_ORDERS:
            return self.write(spec.name, rows)
        dated_df = with_purchase_calendar(rows.selectExpr(*spec.columns))
        return self.write_parts(
            spec.name, dated_df, PURCHASE_MONTH, cluster=not in_time_order
        )

    def write_tables(self, tables: Mapping[TableSpec, DataFrame]) -> WrittenTables:
        """Write multiple tables concurrently with ``write_table``."""
        written = run_concurrently(
            self.spark,
            [partial(self.write_table, spec, rows) for spec, rows in tables.items()],
        )
        return {spec.name: table for spec, table in zip(tables, written)}

    def write_delta(
        self, name: str, target: StoredTable, rows: DataFrame, key: Sequence[str]
    ) -> StoredTable:
        """Upsert ``rows`` into ``target`` by ``key`` and return the updated table.

        Only ``rows`` are written, as a merge-on-read delta. The table is rewritten once its deltas
        exceed ``MAX_DELTA_FRACTION`` of the base size.
        """
        revision = F.lit(self.release().number + 1).cast("bigint")
        delta = self.write(f"{name}/deltas", rows.withColumn(REVISION, revision))
        deltas = self.merge_folders(f"{name}/deltas", target.changes.extended(delta))
        updated = replace(target, key=list(key), deltas=deltas.folders, greatest={})
        base = StoredTable(target.schema, target.folders)
        if estimate_input_bytes(
            deltas.read(self.spark)
        ) <= MAX_DELTA_FRACTION * estimate_input_bytes(base.read(self.spark)):
            return updated
        return self.write(name, updated.read(self.spark))

    def write_buckets(
        self, name: str, rows: DataFrame, key: Sequence[str], buckets: int
    ) -> StoredTable:
        """Write rows bucketed and sorted by ``key``, as a catalog table named after ``name`` and this store."""
        folder = self._new_folder(name)
        catalog_name = f"{name}_{zlib.crc32(self.root.encode()):08x}"
        drop_external_table(self.spark, catalog_name)
        writer = (
            rows.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
        )
        writer.saveAsTable(catalog_name, "parquet", path=folder)
        return StoredTable(
            get_schema_ddl(rows),
            [folder],
            key=list(key),
            buckets=buckets,
            catalog_name=catalog_name,
        )

    def merge_folders(
        self,
        name: str,
        table: StoredTable,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> StoredTable:
        """Compact a table's newest ``FOLDERS_PER_MERGE`` folders into one if they share a compaction level.

        Compaction is tiered, so ``compact`` rewrites each row only a logarithmic number of times.
        """
        older = table.folders[:-FOLDERS_PER_MERGE]
        newest = table.folders[-FOLDERS_PER_MERGE:]
        levels = {_get_compaction_level(folder) for folder in newest}
        if len(newest) < FOLDERS_PER_MERGE or len(levels) > 1:
            return table
        rows = compact(StoredTable(table.schema, newest).read(self.spark))
        merged = self.write(f"{name}/merged-{levels.pop() + 1}", rows)
        return self.merge_folders(
            name, StoredTable(table.schema, older).extended(merged), compact
        )

    def write_mixed(
        self, name: str, rows: DataFrame, table_col: Column, schemas: Mapping[str, str]
    ) -> WrittenTables:
        """Write rows for multiple tables in a single pass, so they are computed only once.

        ``table_col`` names each row's target table. Each table gets its own folder and its schema from ``schemas``.
        """
        folder = self._new_folder(name)
        rows.withColumn(_TABLE, table_col).write.parquet(folder, partitionBy=_TABLE)
        return {
            table_name: StoredTable(
                schema, self._subfolders(folder, f"{_TABLE}={table_name}")
            )
            for table_name, schema in schemas.items()
        }

    def _new_folder(self, name: str, prefix: str = "") -> str:
        return f"{self.root}/{name}/{prefix}{uuid.uuid4().hex}"

    def _subfolders(self, folder: str, pattern: str) -> list[str]:
        return [
            f"{folder}/{name}" for name in Folder(self.spark, folder).names(pattern)
        ]

    def publish(
        self, tables: Mapping[str, StoredTable], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Publish ``tables`` atomically in a new release, leaving other tables unchanged."""
        current = self.release()
        manifest = {
            "tables": tables_to_json({**current.tables, **tables}, self.root),
            "notes": {**current.notes, **(notes or {})},
        }
        self._releases.create_json(_release_file_name(current.number + 1), manifest)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Write and publish one table, and return a DataFrame over the written files."""
        table = self.write(name, rows)
        self.publish({name: table})
        return table.read(self.spark)

    def ensure_tables(self, specs: Iterable[TableSpec]) -> None:
        """Publish an empty table with the declared schema for each spec not yet in the store."""
        existing = self.release().tables
        if missing := {
            spec.name: _empty_table(spec) for spec in specs if spec.name not in existing
        }:
            self.publish(missing)

    def seed(self, tables: Mapping[TableSpec, DataFrame]) -> None:
        """Publish a copy of each table as the initial state for later jobs."""
        if tables:
            self.publish(self.write_tables(tables))

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """List the folders that still exist but are referenced only by releases older than the latest ``keep``."""
        releases = (
            self.release(number) for number in range(1, self.release().number + 1)
        )
        referenced = [
            {
                path
                for table in release.tables.values()
                for path in table.folders + table.deltas
            }
            for release in releases
        ]
        superseded = set().union(*referenced[:-keep]) - set().union(*referenced[-keep:])
        return sorted(
            path for path in superseded if Folder(self.spark, path).exists("")
        )


def get_schema_ddl(rows: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)


def _empty_table(spec: TableSpec) -> StoredTable:
    return (
        StoredTable(DATED_FACT.schema, partition=PURCHASE_MONTH)
        if spec is FACT_ORDERS
        else StoredTable(spec.schema)
    )


def _get_compaction_level(folder: str) -> int:
    match = re.search(r"/merged-(\d+)/\w+$", folder)
    return int(match[1]) if match else 0


def _release_file_name(number: int) -> str:
    return f"{number:012d}.json"
