"""Delivery performance and order fulfilment metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import cast_to_total
from starmart.functions.times import exact_seconds_between, mean_hours, year_month
from starmart.operators.days import get_date_range, fill_missing_days
from starmart.operators.star import StarSchema
from starmart.operators.windows import SplitWindow, quantile, with_cumulative_counts
from starmart.runtime import materialize_if_large
from starmart.tables import INGESTION_TIMESTAMP

# One entry per fulfilment stage: (count column, duration column, start timestamp column, end timestamp column).
_FUNNEL_STAGES = (
    ("approved", "approval_hours", "order_purchase_timestamp", "order_approved_at"),
    ("shipped", "handling_hours", "order_approved_at", "order_delivered_carrier_date"),
    (
        "delivered",
        "transit_hours",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
)


def compute_delivery_performance(star: StarSchema) -> DataFrame:
    """Compute late deliveries and mean, median and p90 delivery days per state and purchase month."""
    delivered = star.purchases.where(
        "order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL"
    ).withColumn("purchase_month", year_month("purchase_date"))
    group_keys = ["customer_state", "purchase_month"]
    histogram = (
        star.attach(delivered, "customer_state")
        .groupBy(
            *group_keys,
            F.expr("datediff(order_delivered_customer_date, purchase_date) AS days"),
        )
        .agg(
            F.expr("count(*) AS orders"),
            F.expr(
                "count_if(datediff(order_delivered_customer_date, order_estimated_delivery_date) > 0) AS overdue"
            ),
        )
    )
    return (
        with_cumulative_counts(histogram, group_keys, "days", "orders", bounded=True)
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(orders) AS delivered"),
            F.expr("sum(overdue) AS late"),
            F.expr("sum(overdue) / sum(orders) AS late_share"),
            F.expr("sum(days * orders) / sum(orders) AS mean_days"),
            quantile("days", 1, 2).alias("median_days"),
            quantile("days", 9, 10).alias("p90_days"),
        )
    )


def compute_fulfilment_funnel(star: StarSchema) -> DataFrame:
    """Compute each fulfilment stage's order count and mean duration in hours, per category and purchase month.

    Negative durations are data errors and are excluded from the mean.
    """
    orders = star.attach(star.purchases, "product_category_name")
    durations = {
        duration_col: exact_seconds_between(start, end)
        for _, duration_col, start, end in _FUNNEL_STAGES
    }
    return orders.groupBy(
        "product_category_name", year_month("purchase_date").alias("purchase_month")
    ).agg(
        F.expr("count(*) AS purchased"),
        *(
            F.expr(f"count({end}) AS {count_col}")
            for count_col, _, _, end in _FUNNEL_STAGES
        ),
        *(
            mean_hours(F.when(seconds >= 0, seconds)).alias(duration_col)
            for duration_col, seconds in durations.items()
        ),
    )


def compute_open_backlog(star: StarSchema) -> DataFrame:
    """Compute the open order count, overdue order count and open order value per state and day.

    Each order emits a delta on the days it opens, becomes overdue and closes. Running sums of the
    deltas give the daily backlog without exploding to one row per order and day.
    """
    non_canceled = star.purchases.where("order_status IS DISTINCT FROM 'canceled'")
    intervals = non_canceled.selectExpr(
        "customer_sk",
        "coalesce(price, 0) AS amount",
        "purchase_date AS opens",
        "to_date(order_delivered_customer_date) AS closes",
        "date_add(to_date(order_estimated_delivery_date), 1) AS due",
    ).where("closes IS NULL OR closes > opens")
    overdue_flag = "IF(due IS NOT NULL AND (closes IS NULL OR closes > due), 1, 0)"
    deltas = star.attach(intervals, "customer_state").selectExpr(
        "customer_state",
        f"""inline(array(
              struct(opens AS day, 1 AS open, 0 AS overdue, amount AS value),
              struct(greatest(due, opens) AS day, 0 AS open, {overdue_flag} AS overdue, 0 AS value),
              struct(closes AS day, -1 AS open, -{overdue_flag} AS overdue, -amount AS value)))""",
    )
    daily_deltas = deltas.groupBy("customer_state", "day").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in ("open", "overdue", "value"))
    )
    day_window = Window.partitionBy("customer_state").orderBy("day")
    backlog = fill_missing_days(
        daily_deltas, ["customer_state"], *get_date_range(non_canceled, "purchase_date")
    ).select(
        "customer_state",
        "day",
        F.sum("open").over(day_window).alias("open_orders"),
        F.sum("overdue").over(day_window).alias("overdue_orders"),
        cast_to_total(F.sum("value").over(day_window)).alias("open_value"),
    )
    return backlog.where("open_orders > 0")


def compute_status_transitions(bronze: DataFrame) -> DataFrame:
    """Count order status transitions between loads, with the mean hours observed in the previous status."""
    valid_rows = bronze.where("order_id IS NOT NULL AND order_status IS NOT NULL")
    status_history = valid_rows.groupBy("order_id", INGESTION_TIMESTAMP).agg(
        F.expr("max(order_status) AS to_status")
    )
    transitions = (
        SplitWindow.over(
            materialize_if_large(status_history), ["order_id"], [INGESTION_TIMESTAMP]
        )
        .with_previous("from_status", "to_status")
        .where("to_status IS DISTINCT FROM from_status")
        .with_previous("since", INGESTION_TIMESTAMP)
        .result()
    )
    return (
        transitions.where("from_status IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            F.expr("count(*) AS transitions"),
            mean_hours(exact_seconds_between("since", INGESTION_TIMESTAMP)).alias(
                "mean_hours"
            ),
        )
    )
