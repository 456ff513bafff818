"""Gold layer: full reload of the star schema from silver, with surrogate keys and enforced constraints."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import (
    project_rename,
    add_ingestion_timestamp,
    to_decimal,
)
from starmart.operators.constraints import (
    NULL_KEY,
    REPEATED_KEY,
    check_not_null,
    check_unique,
    raise_on_violations,
    with_table_name,
    split_null_and_hot_keys,
)
from starmart.operators.keys import (
    lookup_surrogate_keys,
    sorted_surrogate_keys,
    assign_surrogate_keys_where_unique,
)
from starmart.operators.rows import count_rows_by_table
from starmart.plans.dates import write_dates
from starmart.plans.publishing import (
    QUARANTINE_COLUMNS,
    validate_and_publish,
    get_quarantine_table_name,
    select_quarantined_rows,
    read_written_tables,
    with_quarantine_columns,
)
from starmart.runtime import run_concurrently, materialize, union_all
from starmart.sources.store import Store, WrittenTables, get_schema_ddl
from starmart.sources.stored_table import StoredTable
from starmart.tables import (
    DIM_DATE,
    DIMENSIONS,
    DECIMAL_TYPE,
    FACT_ORDERS,
    GOLD_TABLES,
    PURCHASE_TIMESTAMP,
    SILVER_ORDERS,
    SILVER_SOURCE,
    INGESTION_TIMESTAMP,
    TableSpec,
)

log = logging.getLogger(__name__)

VIOLATIONS = "violations"

Tables = Mapping[TableSpec, DataFrame]


def conform_to_gold(entity: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename the natural key and cast decimal columns so that silver rows match the gold schema."""
    renamed_df = entity.withColumnRenamed(
        SILVER_SOURCE[spec].natural_key, spec.natural_key
    )
    return to_decimal(renamed_df, spec.of_type(DECIMAL_TYPE))


def validate_orders(orders: DataFrame, dimensions: Tables) -> DataFrame:
    """Add dimension keys and a rejection ``reason`` (null if valid). Hot order IDs must be removed beforehand."""
    counted_df = orders.selectExpr(
        "*", "count(*) OVER (PARTITION BY order_id) AS copies"
    )
    # Look up reviews first, while the rows are still partitioned by order ID.
    joined_df = lookup_surrogate_keys(
        counted_df, {spec: dimensions[spec] for spec in reversed(DIMENSIONS)}
    )
    reason = F.expr(
        f"IF(copies > 1, '{REPEATED_KEY}', {missing_dimension_reason_sql(FACT_ORDERS.foreign_keys)})"
    )
    return joined_df.withColumn("reason", reason).drop("copies")


def missing_dimension_reason_sql(foreign_keys: Sequence[str]) -> str:
    """Build the SQL for an order's rejection reason from one column per dimension, each null when unmatched."""
    cases = (
        f"WHEN {key} IS NULL THEN 'no_{spec.name.removeprefix('dim_')}'"
        for spec, key in zip(DIMENSIONS, foreign_keys)
    )
    return f"CASE {' '.join(cases)} END"


def write_dimension(
    entity: DataFrame, spec: TableSpec, gold: Store, run_time: datetime
) -> WrittenTables:
    """Write a dimension and its quarantine table without publishing them. Surrogate keys start at 1."""
    source_spec = SILVER_SOURCE[spec]
    candidates_df, invalid_keys_df = split_null_and_hot_keys(
        entity, source_spec.natural_key
    )
    keyed_df = assign_surrogate_keys_where_unique(
        candidates_df, source_spec.natural_key, spec.surrogate_key
    )
    flagged_df = keyed_df.selectExpr(
        "*", f"IF({spec.surrogate_key} IS NULL, '{REPEATED_KEY}', NULL) AS reason"
    )
    validated_df = with_quarantine_columns(
        union_all([flagged_df, invalid_keys_df], fill_missing=True),
        spec,
        source_spec.columns,
    )

    output_df = add_ingestion_timestamp(
        conform_to_gold(validated_df, spec), run_time
    ).selectExpr(*spec.columns, *QUARANTINE_COLUMNS)
    target_table = F.expr(
        f"IF(reason IS NULL, '{spec.name}', '{get_quarantine_table_name(spec)}')"
    )
    schemas = {
        spec.name: spec.schema,
        get_quarantine_table_name(spec): get_schema_ddl(
            output_df.selectExpr(*QUARANTINE_COLUMNS)
        ),
    }
    return gold.write_mixed(spec.name, output_df, target_table, schemas)


def write_fact(
    orders: DataFrame, dimensions: Tables, gold: Store, run_time: datetime
) -> WrittenTables:
    """Write the fact table and its quarantine table without publishing them.

    Surrogate keys are assigned from 1 in purchase timestamp order. The same sort, applied only to valid rows,
    also clusters each month's rows into a small number of files.
    """
    candidates_df, invalid_keys_df = split_null_and_hot_keys(
        orders, FACT_ORDERS.natural_key
    )
    validated_df = materialize(validate_orders(candidates_df, dimensions))
    rejected_df = select_quarantined_rows(
        validated_df.selectExpr(*invalid_keys_df.columns).unionByName(invalid_keys_df),
        FACT_ORDERS,
    )

    def write_valid_orders() -> StoredTable:
        valid_df = validated_df.where("reason IS NULL").drop(
            "reason", "customer_id", "product_id", INGESTION_TIMESTAMP
        )
        keyed_df = sorted_surrogate_keys(
            valid_df, [PURCHASE_TIMESTAMP, "order_id"], FACT_ORDERS.surrogate_key
        )
        return gold.write_table(
            FACT_ORDERS,
            add_ingestion_timestamp(conform_to_gold(keyed_df, FACT_ORDERS), run_time),
            in_time_order=True,
        )

    table_names = (FACT_ORDERS.name, get_quarantine_table_name(FACT_ORDERS))
    return dict(
        zip(
            table_names,
            run_concurrently(
                gold.spark,
                [write_valid_orders, partial(gold.write, table_names[1], rejected_df)],
            ),
        )
    )


def write_dimensions(silver: Tables, gold: Store, run_time: datetime) -> WrittenTables:
    """Write the three dimensions concurrently without publishing them (first phase of a reload)."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "Silver rows: %s",
            dict(
                count_rows_by_table(
                    {spec.name: df for spec, df in silver.items()}
                ).collect()
            ),
        )
    jobs = [
        partial(write_dimension, silver[SILVER_SOURCE[spec]], spec, gold, run_time)
        for spec in DIMENSIONS
    ]
    return {
        name: table
        for written in run_concurrently(gold.spark, jobs)
        for name, table in written.items()
    }


def load_fact_and_publish(
    orders: DataFrame, dimensions: WrittenTables, gold: Store, run_time: datetime
) -> WrittenTables:
    """Write the fact table, then validate and publish the whole star schema (second phase of a reload)."""
    written = dimensions | write_fact(
        orders, read_written_tables(gold.spark, dimensions, DIMENSIONS), gold, run_time
    )
    if DIM_DATE.name in gold.release().tables:
        written |= write_dates(gold, written[FACT_ORDERS.name].read(gold.spark))
    validate_and_publish(gold, written, GOLD_TABLES)
    return written


def load_gold(silver: Tables, gold: Store, run_time: datetime) -> WrittenTables:
    """Reload the star schema, quarantining rows with null or duplicate keys and orders missing a dimension row."""
    return load_fact_and_publish(
        silver[SILVER_ORDERS], write_dimensions(silver, gold, run_time), gold, run_time
    )


def load_dimension(
    entity: DataFrame, spec: TableSpec, gold: Store, run_time: datetime
) -> DataFrame:
    """Reload and return a dimension that no fact rows reference. Surrogate keys restart at 1."""
    fact_table = gold.release().tables.get(FACT_ORDERS.name)
    if fact_table and fact_table.folders:
        raise ValueError(
            f"New keys in {spec.name} would break the published fact; reload the whole star instead"
        )
    written = write_dimension(entity, spec, gold, run_time)
    validate_and_publish(gold, written, [spec])
    return written[spec.name].read(gold.spark)


def find_silver_violations(silver: Tables) -> DataFrame:
    """Report the gold constraints that the silver data would violate if loaded as is.

    Silver entities and orders are derived from the same source rows, so an order's foreign key is missing
    exactly when the corresponding natural key is null. The check therefore needs no join.
    """
    reports = [
        with_table_name(
            spec.name,
            check_unique(
                conform_to_gold(silver[source_spec], spec),
                [spec.natural_key],
                primary=True,
            ),
        )
        for spec, source_spec in SILVER_SOURCE.items()
    ]
    key_mapping = {
        SILVER_SOURCE[spec].natural_key: spec.surrogate_key for spec in DIMENSIONS
    }
    fk_violations_df = check_not_null(
        project_rename(silver[SILVER_ORDERS], key_mapping), FACT_ORDERS.foreign_keys
    )
    return union_all([*reports, with_table_name(FACT_ORDERS.name, fk_violations_df)])


def enforce_gold_constraints(silver: Tables, gold: Store) -> None:
    """Overwrite ``violations`` with ``find_silver_violations`` output; raise ``ConstraintViolation`` if non-empty."""
    raise_on_violations(gold.replace(VIOLATIONS, find_silver_violations(silver)))


def load_gold_strict(silver: Tables, gold: Store, run_time: datetime) -> WrittenTables:
    """Reload the star schema only if every silver row is valid; a failed validation leaves it unchanged."""
    enforce_gold_constraints(silver, gold)
    return load_gold(silver, gold, run_time)


def build_quarantine_report(gold: Store) -> DataFrame:
    """Count the rows quarantined by the latest reload, by table and reason."""
    tables = gold.release().tables
    quarantine_dfs = (
        tables[get_quarantine_table_name(spec)]
        .read(gold.spark)
        .select("table_name", "reason")
        for spec in GOLD_TABLES
    )
    return (
        union_all(quarantine_dfs)
        .groupBy("table_name", "reason")
        .agg(F.expr("count(*) AS row_count"))
    )


def preview_quarantine_report(silver: Tables) -> DataFrame:
    """Compute what ``build_quarantine_report`` would return after a reload from ``silver``, using only key columns."""
    dimensions, reports = {}, []
    for spec in DIMENSIONS:
        counts_df = materialize(
            silver[SILVER_SOURCE[spec]].groupBy(SILVER_SOURCE[spec].natural_key).count()
        )
        counts_df = counts_df.toDF("key", "row_count")
        reason_sql = f"CASE WHEN key IS NULL THEN '{NULL_KEY}' WHEN row_count > 1 THEN '{REPEATED_KEY}' END"
        dimensions[spec] = counts_df.where(f"{reason_sql} IS NULL").toDF(
            spec.natural_key, spec.surrogate_key
        )
        reports.append(
            with_table_name(
                spec.name, counts_df.selectExpr(f"{reason_sql} AS reason", "row_count")
            )
        )
    candidates_df, invalid_keys_df = split_null_and_hot_keys(
        silver[SILVER_ORDERS], FACT_ORDERS.natural_key
    )
    for orders in (validate_orders(candidates_df, dimensions), invalid_keys_df):
        reports.append(
            with_table_name(
                FACT_ORDERS.name, orders.selectExpr("reason", "1L AS row_count")
            )
        )
    rejected_df = union_all(reports).where("reason IS NOT NULL")
    return rejected_df.groupBy("table_name", "reason").agg(
        F.expr("sum(row_count) AS row_count")
    )
