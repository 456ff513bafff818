"""Reports exposed as named queries over a data directory.

Queries that persist their result write to ``output``, which defaults to a new path in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import (
    baskets,
    cities,
    customers,
    delivery,
    extracts,
    products,
    reviews,
    sales,
    sketches,
)
from starmart.operators.star import BUCKETED, StarSchema, query_star_schema
from starmart.runtime import new_scratch_path, get_shuffle_partitions
from starmart.sources.exports import read_export
from starmart.sources.store import Store
from starmart.tables import BRONZE_ORDERS, FACT_ORDERS


def star_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, freight and mean review score by customer state and product category."""
    return sales.aggregate_sales_by_state_and_category(StarSchema.open(spark, data_dir))


def star_sales_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an OLAP cube of sales by state, category and year, including subtotals."""
    return Store(spark, output).replace(
        "sales_cube", sales.build_sales_cube(StarSchema.open(spark, data_dir))
    )


def star_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and distinct customers per day, week, month and year."""
    return sales.build_calendar_rollup(StarSchema.open(spark, data_dir))


def star_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with month-over-month and year-over-year growth and year-to-date totals."""
    return sales.compute_monthly_growth(StarSchema.open(spark, data_dir))


def star_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's daily orders, trailing 7-day revenue and trailing 28-day active customers."""
    return sales.compute_rolling_sales(StarSchema.open(spark, data_dir))


def star_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and year."""
    return products.rank_top_products(StarSchema.open(spark, data_dir))


def star_product_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes."""
    return products.classify_products_abc(StarSchema.open(spark, data_dir))


def star_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose price is an outlier for the product."""
    return products.find_price_outliers(StarSchema.open(spark, data_dir))


def star_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5."""
    return customers.compute_rfm_scores(StarSchema.open(spark, data_dir))


def star_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention by first-purchase cohort."""
    return customers.compute_cohort_retention(StarSchema.open(spark, data_dir))


def star_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time in days and the late delivery rate by state and month."""
    return delivery.compute_delivery_performance(StarSchema.open(spark, data_dir))


def star_fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped and delivered orders, with the mean duration of each stage."""
    return delivery.compute_fulfilment_funnel(StarSchema.open(spark, data_dir))


def star_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered and overdue orders per state and day."""
    return delivery.compute_open_backlog(StarSchema.open(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions between loads, with the mean hours spent in the previous status."""
    return delivery.compute_status_transitions(
        read_export(spark, data_dir, BRONZE_ORDERS)
    )


def star_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay."""
    return reviews.aggregate_scores_by_delay(StarSchema.open(spark, data_dir))


def star_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's score distribution, count of reviews with comments and mean response time."""
    return reviews.summarize_reviews(StarSchema.open(spark, data_dir))


def review_terms_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by the terms used in review messages."""
    return reviews.aggregate_scores_by_term(StarSchema.open(spark, data_dir).reviews)


def star_wide_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the star schema as one denormalized table partitioned by purchase month."""
    return extracts.export_wide_orders(
        StarSchema.open(spark, data_dir), Store(spark, output)
    )


def star_bucketed_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a star schema bucketed for a shuffle-free order-review join, and return its scores by order status.

    Later sessions can pass ``output`` as the data directory of a star schema query.
    """
    output_dir = output or new_scratch_path(spark, "star")
    extracts.bucket_star(
        StarSchema.open(spark, data_dir),
        Store(spark, f"{output_dir}/{BUCKETED}"),
        get_shuffle_partitions(spark),
    )
    star = StarSchema.open(spark, output_dir)
    return query_star_schema(
        star, ["order_status"], ["order_count", "scored_orders", "mean_score"]
    )


def star_consistent_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rate: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a star schema of randomly sampled customers with all their orders, and return its fact table's keys."""
    sampled = extracts.sample_star(
        StarSchema.open(spark, data_dir), Store(spark, output), rate, seed
    )
    return sampled.orders.selectExpr(*FACT_ORDERS.keys, *FACT_ORDERS.foreign_keys)


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with their lift."""
    return baskets.compute_product_pair_lift(
        read_export(spark, data_dir, BRONZE_ORDERS)
    )


def product_purchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the product co-purchase graph."""
    return baskets.find_copurchase_components(
        read_export(spark, data_dir, BRONZE_ORDERS)
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent category itemsets from customer purchase histories."""
    return baskets.mine_category_itemsets(StarSchema.open(spark, data_dir))


def city_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to its canonical form."""
    return cities.build_city_spelling_map(StarSchema.open(spark, data_dir).customers)


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a customer sketch per state and month, and use the sketches to estimate distinct counts at four grains."""
    customer_sketches = sketches.build_customer_sketches(
        read_export(spark, data_dir, BRONZE_ORDERS)
    )
    return sketches.estimate_distinct_customers(
        Store(spark, output).replace("customer_sketches", customer_sketches)
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per state."""
    return sketches.estimate_delivery_quantiles(StarSchema.open(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, customers and cities that appear in about 1% or more of bronze rows."""
    bronze = read_export(spark, data_dir, BRONZE_ORDERS)
    return sketches.find_frequent_values(
        bronze, ["product_id", "customer_id", "customer_city"]
    )
