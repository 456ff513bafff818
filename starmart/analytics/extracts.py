"""Star schema extracts: denormalized or bucketed for reporting, and sampled for development."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import year_month
from starmart.operators.skew import detect_hot_keys
from starmart.operators.star import REVIEW_PIECE, StarSchema
from starmart.runtime import run_concurrently
from starmart.sources.store import Store
from starmart.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REVIEW,
    DIMENSIONS,
    FACT_ORDERS,
    PURCHASE_MONTH,
)

WIDE_ORDERS = "orders_wide"


def denormalize_orders(star: StarSchema) -> DataFrame:
    """Join orders to their customer, product and review attributes, omitting surrogate keys and load timestamps."""
    dim_cols = [
        "customer_id",
        *DIM_CUSTOMER.attributes,
        "product_id",
        *DIM_PRODUCT.attributes,
        *DIM_REVIEW.attributes,
    ]
    orders = star.attach(star.orders, *dim_cols).withColumn(
        "purchase_month", year_month("order_purchase_timestamp")
    )
    return orders.selectExpr(
        "order_id", "purchase_month", *FACT_ORDERS.attributes, *dim_cols
    )


def export_wide_orders(star: StarSchema, mart: Store) -> DataFrame:
    """Overwrite the wide orders table, partitioned by purchase month, and return the written table."""
    mart.publish(
        {
            WIDE_ORDERS: mart.write_parts(
                WIDE_ORDERS, denormalize_orders(star), PURCHASE_MONTH
            )
        }
    )
    return mart.read(WIDE_ORDERS)


def bucket_star(star: StarSchema, target: Store, num_buckets: int) -> None:
    """Overwrite the star schema in ``target`` with a copy whose fact and review tables are bucketed on the same keys.

    There are as many reviews as orders, so their join is the most expensive in the schema. Bucketing removes its
    shuffle. Hot review keys are salted to spread their orders across buckets, and the review row is replicated
    for each salt value.
    """
    bucket_keys = [DIM_REVIEW.surrogate_key, REVIEW_PIECE]
    num_salts = detect_hot_keys(star.orders, bucket_keys[:1]).piece_count()
    salted_tables = {
        FACT_ORDERS.name: star.dated_orders.withColumn(
            REVIEW_PIECE, F.pmod(F.hash(FACT_ORDERS.surrogate_key), num_salts)
        ),
        DIM_REVIEW.name: star.reviews.withColumn(
            REVIEW_PIECE, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    }
    write_tasks = [
        partial(target.write_buckets, name, df, bucket_keys, num_buckets)
        for name, df in salted_tables.items()
    ]
    unbucketed_tables = target.write_tables(
        {spec: star.table(spec) for spec in (DIM_CUSTOMER, DIM_PRODUCT)}
    )
    target.publish(
        unbucketed_tables
        | dict(zip(salted_tables, run_concurrently(target.spark, write_tasks)))
    )


def sample_star(
    star: StarSchema, target: Store, rate: float = 0.1, seed: int = 42
) -> StarSchema:
    """Publish a sample of about ``rate`` of the customers, with all their orders and the referenced dimension rows.

    Sampling hashes the seed and the customer key, so it is deterministic regardless of the fact table's layout.
    """
    normalized_hash = F.expr(
        f"shiftrightunsigned(xxhash64({seed}L, customer_sk), 11) / {2**53}"
    )
    fact = target.write_table(FACT_ORDERS, star.orders.where(normalized_hash < rate))
    orders = fact.read(target.spark)
    dimensions = {
        spec.name: star.table(spec).join(
            orders.select(spec.surrogate_key).distinct(),
            spec.surrogate_key,
            "left_semi",
        )
        for spec in DIMENSIONS
    }
    target.publish({FACT_ORDERS.name: fact, **target.write_all(dimensions)})
    return StarSchema.from_store(target)
