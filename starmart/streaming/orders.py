"""Streaming aggregations over bronze orders: current order status and daily sales per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.money import sum_amounts
from starmart.operators.columns import exclude_status, to_decimal
from starmart.operators.joins import lookup_join
from starmart.operators.star import StarSchema
from starmart.runtime import materialize
from starmart.sources.store import Store, WrittenTables
from starmart.streaming.distinct import deduplicate_stream, aggregate_updated_groups
from starmart.streaming.sinks import append_to_tables, publish_batches
from starmart.tables import (
    DIM_PRODUCT,
    INGESTION_TIMESTAMP,
    TIMESTAMP_TYPE,
    DECIMAL_TOTAL_TYPE,
    TableSpec,
)

STATUS_LOG = TableSpec(
    "order_status_log",
    {
        "order_id": "string",
        "order_status": "string",
        "first_status": "string",
        "first_seen": TIMESTAMP_TYPE,
        "last_seen": TIMESTAMP_TYPE,
        "loads": "bigint",
    },
)
DAILY_SALES = TableSpec(
    "daily_sales",
    {
        "purchase_date": "date",
        "product_category_name": "string",
        "sale_count": "bigint",
        "revenue": DECIMAL_TOTAL_TYPE,
    },
)


def track_order_status(
    bronze_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Track each order's first status, latest status and load count.

    State is keyed by order and load, so state rows stay a fixed size even for frequently updated orders.
    Each micro-batch writes only the orders it updated. Use ``get_current_order_statuses`` to merge those
    rows with earlier ones on read.
    """
    store.ensure_tables([STATUS_LOG])
    valid_df = bronze_df.where("order_id IS NOT NULL AND order_status IS NOT NULL")
    updates_df = aggregate_updated_groups(
        valid_df,
        ["order_id", INGESTION_TIMESTAMP],
        F.expr("max(order_status) AS order_status"),
    ).selectExpr(
        "order_id",
        "order_status",
        "order_status AS first_status",
        f"{INGESTION_TIMESTAMP} AS first_seen",
        f"{INGESTION_TIMESTAMP} AS last_seen",
        "IF(is_new, 1, 0) AS loads",
    )

    def write_batch(batch_df: DataFrame) -> WrittenTables:
        return append_to_tables(
            store,
            store.write_all({STATUS_LOG.name: _aggregate_order_statuses(batch_df)}),
            compact=_aggregate_order_statuses,
        )

    return publish_batches(
        updates_df, store, "order_status", write_batch, trigger_interval
    )


def get_current_order_statuses(store: Store) -> DataFrame:
    """Return the current status row for each order processed by ``track_order_status``."""
    return _aggregate_order_statuses(store.read(STATUS_LOG.name))


def _aggregate_order_statuses(sightings: DataFrame) -> DataFrame:
    """Return each order's earliest and latest status, breaking timestamp ties by the maximum status value."""
    return sightings.groupBy("order_id").agg(
        F.expr("max(struct(last_seen, order_status)).order_status AS order_status"),
        F.expr(
            "max(struct(TIMESTAMP_NTZ '1970-01-01' - first_seen, first_status)).first_status AS first_status"
        ),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("sum(loads) AS loads"),
    )


def track_daily_sales(
    bronze_df: DataFrame,
    star: StarSchema,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally aggregate sales by purchase date and category, deduplicating re-sent items."""
    store.ensure_tables([DAILY_SALES])
    items_df = exclude_status(bronze_df).where(
        "order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL"
    )
    sales_df = to_decimal(items_df, ["price"]).select(
        "order_id", "product_id", "order_purchase_timestamp", "price"
    )
    categories_df = star.members(DIM_PRODUCT, "product_category_name").drop(
        "product_sk"
    )

    def write_batch(batch_df: DataFrame) -> WrittenTables:
        product_sales_df = batch_df.groupBy(
            F.expr("to_date(order_purchase_timestamp) AS purchase_date"), "product_id"
        ).agg(F.expr("count(*) AS sale_count"), sum_amounts("price").alias("revenue"))
        enriched_df = lookup_join(
            materialize(product_sales_df), categories_df, ["product_id"]
        )
        daily_sales_df = (
            store.read(DAILY_SALES.name)
            .unionByName(enriched_df.drop("product_id"))
            .groupBy("purchase_date", "product_category_name")
            .agg(
                F.expr("sum(sale_count) AS sale_count"),
                sum_amounts("revenue").alias("revenue"),
            )
        )
        return {DAILY_SALES.name: store.write(DAILY_SALES.name, daily_sales_df)}

    return publish_batches(
        deduplicate_stream(sales_df),
        store,
        "daily_sales",
        write_batch,
        trigger_interval,
    )
