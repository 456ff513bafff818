"""Customer analytics: purchase activity, RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import sum_amounts
from starmart.operators.days import get_date_range, to_sql_date_literal
from starmart.operators.star import StarSchema
from starmart.operators.windows import quantile, with_cumulative_counts
from starmart.runtime import materialize_if_large
from starmart.tables import DECIMAL_TOTAL_TYPE

# The metric behind each score, signed so that higher is always better.
_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "order_count",
    "m_score": "revenue",
}


def aggregate_customer_activity(star: StarSchema, monetary_agg: Column) -> DataFrame:
    """Compute recency in days (as of the latest purchase overall), order count and ``monetary_agg`` per customer."""
    _, max_date = get_date_range(star.purchases, "purchase_date")
    return star.purchases.groupBy("customer_sk").agg(
        F.expr(
            f"datediff({to_sql_date_literal(max_date)}, max(purchase_date)) AS recency_days"
        ),
        F.expr("count(*) AS order_count"),
        monetary_agg,
    )


def compute_rfm_scores(star: StarSchema) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 using exact quintiles.

    A customer outranks at least k/5 of all customers if and only if their metric exceeds the k-th quintile.
    Twelve quintile boundaries therefore determine all scores, which avoids a global sort of the customers.
    """
    customers = materialize_if_large(
        aggregate_customer_activity(star, sum_amounts("price").alias("revenue"))
    )
    stack_args = ", ".join(
        f"'{score}', CAST({metric} AS {DECIMAL_TOTAL_TYPE})"
        for score, metric in _RFM_METRICS.items()
    )
    histogram = (
        customers.selectExpr(f"stack(3, {stack_args}) AS (score, merit)")
        .groupBy("score", "merit")
        .count()
    )
    quintiles = F.array(*(quantile("merit", k, 5) for k in range(1, 5)))
    bounds = dict(
        with_cumulative_counts(histogram, ["score"], "merit", "count")
        .groupBy("score")
        .agg(quintiles)
        .collect()
    )
    score_exprs = (
        " + ".join(
            ["1", *(f"IF({metric} > {bound}, 1, 0)" for bound in bounds.get(score, []))]
        )
        + f" AS {score}"
        for score, metric in _RFM_METRICS.items()
    )
    return customers.selectExpr("*", *score_exprs)


def compute_cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    # Pre-aggregate by customer and month to keep window partitions small, even for customers with many orders.
    monthly = star.purchases.groupBy(
        "customer_sk", F.expr("trunc(purchase_date, 'month') AS month")
    ).agg(F.expr("sum(price) AS revenue"))
    cohorts = (
        monthly.selectExpr(
            "*", "min(month) OVER (PARTITION BY customer_sk) AS cohort_month"
        )
        .groupBy("cohort_month", "month")
        .agg(F.expr("count(*) AS customers"), sum_amounts("revenue").alias("revenue"))
    )
    return cohorts.selectExpr(
        "*", "max(customers) OVER (PARTITION BY cohort_month) AS cohort_size"
    ).selectExpr(
        "cohort_month",
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS months_later",
        "customers",
        "cohort_size",
        "customers / cohort_size AS retention",
        "revenue",
    )
