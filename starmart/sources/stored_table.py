"""Storage layout metadata and read logic for stored tables."""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import sql_text

# Each write to a partitioned table gets a partition-style folder name, so multiple writes can be read in one scan.
WRITE = "write"
REVISION = "_revision"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a written table: its schema and data folders.

    If ``partition`` is set, each folder holds one value of that column, which enables partition pruning.
    Rows in ``deltas`` are upserted by ``key`` on read. ``greatest`` holds the high-water mark of each key
    column and is set only after the keys have been validated as unique. If ``buckets`` is set, the table's
    single folder is bucketed by ``key`` and read through the catalog table ``catalog_name``.
    """

    schema: str
    folders: list[str] = field(default_factory=list)
    partition: str | None = None
    key: list[str] = field(default_factory=list)
    deltas: list[str] = field(default_factory=list)
    greatest: dict[str, int] = field(default_factory=dict)
    buckets: int = 0
    catalog_name: str | None = None

    @classmethod
    def from_json(cls, content: Mapping, root: str) -> StoredTable:
        """Deserialize metadata produced by ``to_json``, resolving paths against ``root``."""
        paths = {
            name: [f"{root}/{folder}" for folder in content.get(name, ())]
            for name in ("folders", "deltas")
        }
        return cls(**{**content, **paths})

    def to_json(self, root: str) -> dict:
        """Serialize the metadata with paths relative to ``root``, so the store can be moved or copied."""
        content = {name: value for name, value in asdict(self).items() if value}
        for name in content.keys() & {"folders", "deltas"}:
            content[name] = [
                posixpath.relpath(folder, root) for folder in content[name]
            ]
        return content

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its stored schema and merge any deltas. A table with no files reads as empty."""
        base_df = self._read_folders(spark)
        if not self.deltas:
            return base_df
        changes_df = self.changes.read(spark)
        latest_df = changes_df.groupBy(*self.key).agg(
            F.max_by(F.struct(*base_df.columns), REVISION).alias("row")
        )
        return (
            base_df.join(changes_df, self.key, "left_anti")
            .select(*base_df.columns)
            .union(latest_df.select("row.*"))
        )

    @property
    def changes(self) -> StoredTable:
        """All rows of the ``deltas``, each with the revision that wrote it."""
        return StoredTable(f"{self.schema}, {REVISION} bigint", self.deltas)

    def as_sql(self, spark: SparkSession) -> str:
        """Return a SQL query equivalent to ``read``, for use in a view definition."""
        dtypes = dict(StoredTable(self.schema).read(spark).dtypes)
        columns = ", ".join(f"`{name}`" for name in dtypes)
        selects = [
            f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS `{name}`' for name, dtype in dtypes.items())} WHERE false"
        ]
        for folder in self.folders:
            partition_expr = f"CAST(nullif('{_parse_partition_value(folder)}', '{_NULL_PARTITION}') AS {dtypes.get(self.partition)})"
            selects.append(
                f"SELECT {columns.replace(f'`{self.partition}`', partition_expr)} FROM parquet.`{folder}`"
            )
        if not self.deltas:
            return " UNION ALL ".join(selects)
        changes_sql = " UNION ALL ".join(
            f"SELECT {columns}, {REVISION} FROM parquet.`{folder}`"
            for folder in self.deltas
        )
        key_columns = ", ".join(self.key)
        return f"""
            SELECT {columns} FROM ({" UNION ALL ".join(selects)}) LEFT ANTI JOIN ({changes_sql}) USING ({key_columns})
            UNION ALL
            SELECT inline(array(max_by(struct({columns}), {REVISION}))) FROM ({changes_sql}) GROUP BY {key_columns}"""

    def extended(self, other: StoredTable) -> StoredTable:
        """Return a copy with ``other`` appended and the keys marked unvalidated. The partitioning must match."""
        if other.partition != self.partition:
            raise ValueError(
                f"Rows partitioned by {other.partition} do not fit a table by {self.partition}"
            )
        return replace(self, folders=[*self.folders, *other.folders], greatest={})

    def separate(
        self, values: Collection[str | None]
    ) -> tuple[StoredTable, StoredTable]:
        """Split the table into the partitions matching ``values`` and the remaining partitions."""
        partition_values = {
            _NULL_PARTITION if value is None else value for value in values
        }
        matching = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]
        remaining = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in partition_values
        ]
        return replace(self, folders=matching), replace(self, folders=remaining)

    def _read_folders(self, spark: SparkSession) -> DataFrame:
        if self.buckets:
            return self._registered(spark)
        if not (self.partition and self.folders):
            return spark.read.schema(self.schema).parquet(*self.folders)
        base_path = posixpath.dirname(posixpath.dirname(self.folders[0]))
        reader = spark.read.schema(f"{self.schema}, {WRITE} string").option(
            "basePath", base_path
        )
        return reader.parquet(*self.folders).select(
            *StoredTable(self.schema).read(spark).columns
        )

    def _registered(self, spark: SparkSession) -> DataFrame:
        """Register the table in the catalog and read it, since Spark only gets bucketing metadata from there."""
        key_columns = ", ".join(self.key)
        drop_external_table(spark, self.catalog_name)
        spark.sql(f"""CREATE TABLE {self.catalog_name} ({self.schema}) USING parquet
                CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self.buckets} BUCKETS
                LOCATION {sql_text(self.folders[0])}""")
        return spark.table(self.catalog_name)


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists and is external. Its data files are not deleted."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {name}")


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
