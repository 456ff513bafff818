"""Orchestrate the bronze, silver and gold loads, and resume interrupted runs."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.pages import OnError
from starmart.plans.bronze import load_bronze
from starmart.plans.gold import (
    load_fact_and_publish,
    enforce_gold_constraints,
    write_dimensions,
)
from starmart.plans.publishing import get_quarantine_table_name, read_written_tables
from starmart.plans.silver import load_silver
from starmart.runtime import (
    new_scratch_path,
    scratch_scope,
    union_all,
    run_with_retries,
)
from starmart.sources.files import Folder
from starmart.sources.store import (
    Store,
    WrittenTables,
    tables_from_json,
    tables_to_json,
)
from starmart.tables import (
    BRONZE_ORDERS,
    GOLD_TABLES,
    LAYERS,
    SILVER_ORDERS,
    SILVER_TABLES,
    DECIMAL_TOTAL_TYPE,
)

log = logging.getLogger(__name__)


class Warehouse:
    """The bronze, silver and gold stores under a common root directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, which defaults to a new path in the cluster's shared directory."""
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "warehouse")).path
        self.layers = {layer: Store(spark, f"{self.root}/{layer}") for layer in LAYERS}
        self.bronze, self.silver, self.gold = self.layers.values()

    def ensure_tables(self) -> None:
        """Create any missing layers and tables. New tables are empty and use their declared schemas."""
        for layer, specs in LAYERS.items():
            self.layers[layer].ensure_tables(specs)

    def register_views(self) -> None:
        """Register the currently published tables as ``<layer>.<table>`` catalog views for SQL and reporting tools."""
        for layer, store in self.layers.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            for name, table in store.release().tables.items():
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {layer}.{name} AS {table.as_sql(self.spark)}"
                )

    def inventory(self) -> DataFrame:
        """Return the loaded and quarantined row counts for each of the nine tables."""
        count_dfs = []
        for layer, specs in LAYERS.items():
            tables = self.layers[layer].release().tables
            for spec in specs:
                labels = (f"'{layer}' AS layer", f"'{spec.name}' AS table_name")
                count_dfs.append(
                    tables[spec.name]
                    .read(self.spark)
                    .selectExpr(*labels, "count(*) AS kept", "0L AS aside")
                )
                if quarantine := tables.get(get_quarantine_table_name(spec)):
                    count_dfs.append(
                        quarantine.read(self.spark).selectExpr(
                            *labels, "0L AS kept", "count(*) AS aside"
                        )
                    )
        agg_exprs = [
            F.expr("sum(kept) AS row_count"),
            F.expr("sum(aside) AS quarantined"),
        ]
        return union_all(count_dfs).groupBy("layer", "table_name").agg(*agg_exprs)

    def control_totals(self) -> DataFrame:
        """Return the row count, maximum surrogate key and price total (fact only) of each published gold table."""
        return union_all(
            df.selectExpr(
                f"'{spec.name}' AS table_name",
                "count(*) AS row_count",
                f"max({spec.surrogate_key}) AS max_key",
                f"CAST({'coalesce(sum(price), 0)' if 'price' in spec.columns else 'NULL'} AS {DECIMAL_TOTAL_TYPE}) AS price_total",
            )
            for spec, df in self.gold.read_together(GOLD_TABLES).items()
        )


class Reload:
    """A resumable full reload of a warehouse.

    Each completed stage saves a checkpoint listing its output tables, and the next stage reads only those.
    Restarting with the same ``run_id`` skips completed stages and reuses the original run time.
    A ``strict`` run raises ``ConstraintViolation`` instead of quarantining rows. With
    ``latest_only``, silver keeps only the latest state of each key.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_time: datetime,
        run_id: str | None = None,
        retries: int = 1,
        strict: bool = False,
        latest_only: bool = False,
    ):
        self.warehouse = warehouse
        self.run_id = run_id or uuid.uuid4().hex
        self.retries = retries
        self.strict = strict
        self.latest_only = latest_only
        self._journal = Folder(warehouse.spark, f"{warehouse.root}/_runs/{self.run_id}")
        if not self._journal.exists("run.json"):
            self._journal.create_json("run.json", {"run_time": run_time.isoformat()})
        self.run_time = datetime.fromisoformat(
            self._journal.read_json("run.json")["run_time"]
        )
        warehouse.ensure_tables()

    def from_api(
        self, fetch: Callable[[], DataFrame], on_error: OnError = "stop"
    ) -> None:
        """Reload all three layers. ``fetch`` returns the API responses and is skipped if bronze already completed."""
        bronze = self._stage(
            "bronze",
            lambda: load_bronze(
                fetch(), self.warehouse.bronze, self.run_time, on_error
            ),
        )
        self.from_bronze(bronze[BRONZE_ORDERS.name].read(self.warehouse.spark))

    def from_bronze(self, bronze: DataFrame, stop_before_fact: bool = False) -> None:
        """Reload silver and gold. With ``stop_before_fact``, write the dimensions and defer the rest to a restart."""
        gold = self.warehouse.gold
        written = self._stage(
            "silver",
            lambda: load_silver(bronze, self.warehouse.silver, self.latest_only),
        )
        silver = read_written_tables(self.warehouse.spark, written, SILVER_TABLES)
        if self.strict:
            enforce_gold_constraints(silver, gold)
        dimensions = self._stage(
            "dimensions", lambda: write_dimensions(silver, gold, self.run_time)
        )
        if not stop_before_fact:
            self._stage(
                "fact",
                lambda: load_fact_and_publish(
                    silver[SILVER_ORDERS], dimensions, gold, self.run_time
                ),
            )

    def _stage(self, name: str, action: Callable[[], WrittenTables]) -> WrittenTables:
        checkpoint_file = f"{name}.json"
        if self._journal.exists(checkpoint_file):
            log.info("Run %s finished stage %s earlier", self.run_id, name)
            return tables_from_json(
                self._journal.read_json(checkpoint_file), self.warehouse.root
            )
        with scratch_scope():
            written = run_with_retries(
                f"Stage {name} of run {self.run_id}", action, self.retries
            )
        self._journal.create_json(
            checkpoint_file, tables_to_json(written, self.warehouse.root)
        )
        return written
