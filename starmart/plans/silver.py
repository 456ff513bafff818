"""Silver layer: drop unavailable orders and split bronze into customers, products, reviews and orders.

Entities are deduplicated on all columns, so a key with two sets of attributes keeps both rows.
Silver reports these duplicate keys and leaves conflict handling to gold.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import (
    drop_nan_scores,
    exclude_status,
    fill_missing_text,
    project_rename,
)
from starmart.operators.rows import (
    select_distinct,
    get_max_per_key,
    deduplicate_latest_load,
)
from starmart.sources.store import Store, WrittenTables
from starmart.tables import (
    BRONZE_ORDERS,
    SILVER_ORDERS,
    SILVER_REVIEWS,
    SILVER_TABLES,
    INGESTION_TIMESTAMP,
    TableSpec,
)

log = logging.getLogger(__name__)

REVIEW_TEXT_COLUMNS = ("review_comment_title", "review_comment_message")


def select_entity_columns(
    bronze: DataFrame, spec: TableSpec, *extra_cols: str
) -> DataFrame:
    """Select a silver table's columns from bronze, followed by ``extra_cols``.

    Strips the ``product_`` prefix from product measurement columns and fills in missing review text.
    """
    column_map = {
        (name if name in BRONZE_ORDERS.columns else f"product_{name}"): name
        for name in (*spec.columns, *extra_cols)
    }
    df = project_rename(bronze, column_map)
    return fill_missing_text(df, REVIEW_TEXT_COLUMNS) if spec is SILVER_REVIEWS else df


def silver_table(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Build one silver table. Only orders keep duplicate rows, since each may be a separate line item."""
    df = select_entity_columns(exclude_status(bronze), spec)
    return df if spec is SILVER_ORDERS else select_distinct(df, list(spec.columns))


def build_silver_tables(
    bronze: DataFrame, latest_only: bool = False
) -> dict[TableSpec, DataFrame]:
    """Build all four silver tables without writing them."""
    build_table = latest_silver_table if latest_only else silver_table
    return {spec: build_table(bronze, spec) for spec in SILVER_TABLES}


def latest_silver_table(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Build a silver table in which later loads supersede earlier ones instead of conflicting with them.

    Each entity keeps its latest row, with ties broken by the greatest attribute values. Each order keeps the
    distinct rows of its latest load, so only orders with multiple distinct items still have duplicate keys.
    Rows with a null key supersede nothing and are passed through for gold to quarantine.
    """
    key = spec.natural_key
    valid_df = bronze.where(f"{key} IS NOT NULL AND order_status IS NOT NULL")
    if spec is SILVER_ORDERS:
        latest_df = exclude_status(
            deduplicate_latest_load(select_entity_columns(valid_df, spec), key)
        )
    else:
        history_df = select_entity_columns(
            exclude_status(valid_df), spec, INGESTION_TIMESTAMP
        )
        latest_df = get_max_per_key(
            history_df, [key], [INGESTION_TIMESTAMP, *spec.attributes]
        ).drop(INGESTION_TIMESTAMP)
    return latest_df.unionByName(silver_table(bronze.where(f"{key} IS NULL"), spec))


def load_silver(
    bronze: DataFrame, silver_store: Store, latest_only: bool = False
) -> WrittenTables:
    """Write the four silver tables and publish them together. Each write reads only the bronze columns it needs."""
    written = silver_store.write_tables(build_silver_tables(bronze, latest_only))
    silver_store.publish(written)
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%d bronze rows pass the status filter",
            written[SILVER_ORDERS.name].read(silver_store.spark).count(),
        )
    return written


def reviews_with_score(bronze: DataFrame) -> DataFrame:
    """Build the silver reviews table, excluding reviews with no score."""
    return silver_table(drop_nan_scores(bronze), SILVER_REVIEWS)


def orders_without_score(bronze: DataFrame) -> DataFrame:
    """Return IDs of orders with no scored review, which gold cannot load when using ``reviews_with_score``."""
    valid_df = exclude_status(bronze).where("order_id IS NOT NULL")
    score_counts_df = valid_df.groupBy("order_id").agg(
        F.expr("count(nanvl(review_score, NULL)) AS scores")
    )
    return score_counts_df.where("scores = 0").drop("scores")
