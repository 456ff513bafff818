"""Sales aggregations by state, category and time. All orders are included, regardless of status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import cast_to_total, sum_amounts
from starmart.operators.days import get_date_range, fill_missing_days
from starmart.operators.star import StarSchema, query_star_schema

_PERIOD_START_EXPRS = {
    "day": "{}",
    "week": "trunc({}, 'week')",
    "month": "trunc({}, 'month')",
    "year": "trunc({}, 'year')",
}


def aggregate_sales_by_state_and_category(star: StarSchema) -> DataFrame:
    """Aggregate orders, revenue, freight and review scores by customer state and product category."""
    measures = ["order_count", "revenue", "freight", "scored_orders", "mean_score"]
    return query_star_schema(
        star, ["customer_state", "product_category_name"], measures
    )


def build_sales_cube(star: StarSchema) -> DataFrame:
    """Build a sales cube. ``rolled_up`` is a bitmask of the rolled-up dimensions: state (4), category (2), year (1).

    Each customer has one state, so distinct customer counts are additive across states. Only the four grouping
    sets that include state are computed from the fact table; the other four are rolled up from them.
    """
    orders = star.attach(star.orders, "customer_state", "product_category_name")
    state = "customer_state"
    category = "product_category_name"
    year = "purchase_year"
    by_state = (
        orders.selectExpr("*", "year(order_purchase_timestamp) AS purchase_year")
        .groupingSets(
            [[state, category, year], [state, category], [state, year], [state]],
            state,
            category,
            year,
        )
        .agg(
            F.expr("CAST(grouping_id() AS int) AS level"),
            F.expr("count(*) AS order_count"),
            F.expr("count(DISTINCT customer_sk) AS customers"),
            F.expr("sum(price) AS revenue"),
            F.expr("sum(freight_value) AS freight"),
        )
    )
    expanded = by_state.selectExpr("*", "explode(array(level, level + 4)) AS rolled_up")
    return expanded.groupBy(
        "rolled_up",
        F.expr(f"IF(rolled_up < 4, {state}, NULL) AS {state}"),
        category,
        year,
    ).agg(
        F.expr("sum(order_count) AS order_count"),
        F.expr("sum(customers) AS customers"),
        sum_amounts("revenue").alias("revenue"),
        sum_amounts("freight").alias("freight"),
    )


def build_calendar_rollup(star: StarSchema) -> DataFrame:
    """Aggregate sales and distinct customers per day, week (starting Monday), month and year.

    A customer is counted only on their first purchase day in each period. This makes the distinct counts
    additive, so all four grains are rolled up from one small daily aggregate.
    """
    daily_sales = _aggregate_daily_customer_sales(star).selectExpr(
        "*", "lag(day) OVER (PARTITION BY customer_sk ORDER BY day) AS before"
    )
    first_purchase_counts = (
        F.expr(
            f"count_if(before IS NULL OR before < {start_expr.format('day')}) AS new_in_{grain}"
        )
        for grain, start_expr in _PERIOD_START_EXPRS.items()
    )
    sums = (
        F.expr(f"sum({name}) AS {name}")
        for name in ("order_count", "priced", "revenue", "freight")
    )
    period_structs = ", ".join(
        f"struct('{grain}' AS grain, {start_expr.format('day')} AS period_start, new_in_{grain} AS customers)"
        for grain, start_expr in _PERIOD_START_EXPRS.items()
    )
    return (
        daily_sales.groupBy("day")
        .agg(*sums, *first_purchase_counts)
        .selectExpr("*", f"inline(array({period_structs}))")
        .groupBy("grain", "period_start")
        .agg(
            F.expr("sum(order_count) AS order_count"),
            F.expr("sum(customers) AS customers"),
            sum_amounts("revenue").alias("revenue"),
            sum_amounts("freight").alias("freight"),
            F.expr(
                "try_divide(CAST(sum(revenue) AS double), sum(priced)) AS mean_price"
            ),
        )
    )


def compute_monthly_growth(star: StarSchema) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year growth and year-to-date totals."""
    by_product = star.purchases.groupBy(
        "product_sk", F.expr("trunc(purchase_date, 'month') AS month_start")
    ).agg(F.expr("sum(price) AS revenue"))
    monthly = (
        star.attach_to_totals(by_product, "product_category_name")
        .groupBy("product_category_name", "month_start")
        .agg(sum_amounts("revenue").alias("revenue"))
    )
    month_window = Window.partitionBy("product_category_name").orderBy(
        F.expr("year(month_start) * 12 + month(month_start)")
    )
    ytd_window = Window.partitionBy(
        "product_category_name", F.year("month_start")
    ).orderBy("month_start")
    comparisons = monthly.withColumns(
        {
            "previous_month": cast_to_total(
                F.sum("revenue").over(month_window.rangeBetween(-1, -1))
            ),
            "previous_year": cast_to_total(
                F.sum("revenue").over(month_window.rangeBetween(-12, -12))
            ),
            "year_to_date": cast_to_total(F.sum("revenue").over(ytd_window)),
        }
    )
    growth_template = (
        "try_divide(CAST(revenue - previous_{0} AS double), previous_{0}) AS {0}_growth"
    )
    return comparisons.selectExpr(
        "*", growth_template.format("month"), growth_template.format("year")
    )


def compute_rolling_sales(star: StarSchema) -> DataFrame:
    """Compute order count, trailing 7-day revenue and trailing 28-day distinct customers per state and day.

    Each purchase starts an active interval that ends after 28 days or at the customer's next purchase, if sooner.
    A running sum of interval starts and ends gives exact distinct counts without exploding to one row per day.
    """
    next_purchase = "lead(day) OVER (PARTITION BY customer_sk ORDER BY day)"
    intervals = _aggregate_daily_customer_sales(star).selectExpr(
        "*", f"least(date_add(day, 28), {next_purchase}) AS lapses"
    )
    events = star.attach_to_totals(intervals, "customer_state").selectExpr(
        "customer_state",
        "inline(array(struct(day, order_count, revenue, 1 AS joined),"
        " struct(lapses AS day, 0 AS order_count, 0 AS revenue, -1 AS joined)))",
    )
    daily = events.groupBy("customer_state", "day").agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("order_count", "revenue", "joined")
        )
    )
    day_window = Window.partitionBy("customer_state").orderBy("day")
    return fill_missing_days(
        daily, ["customer_state"], *get_date_range(star.purchases, "purchase_date")
    ).select(
        "customer_state",
        "day",
        "order_count",
        cast_to_total(F.sum("revenue").over(day_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        F.sum("joined").over(day_window).alias("customers_28d"),
    )


def _aggregate_daily_customer_sales(star: StarSchema) -> DataFrame:
    """Aggregate sales to at most one row per customer and calendar day, regardless of order volume."""
    return star.purchases.groupBy("customer_sk", F.expr("purchase_date AS day")).agg(
        F.expr("count(*) AS order_count"),
        F.expr("count(price) AS priced"),
        F.expr("sum(price) AS revenue"),
        F.expr("sum(freight_value) AS freight"),
    )
