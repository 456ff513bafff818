"""Product analytics: revenue rankings, ABC classification and price outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import cast_to_total, sum_amounts
from starmart.operators.joins import lookup_join
from starmart.operators.star import StarSchema
from starmart.operators.windows import SplitWindow, quantile, with_cumulative_counts
from starmart.runtime import materialize_if_large


def rank_top_products(star: StarSchema, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per category and year, with their revenue share."""
    yearly = star.purchases.groupBy(
        "product_sk", F.expr("year(purchase_date) AS purchase_year")
    ).agg(F.expr("count(*) AS order_count"), sum_amounts("price").alias("revenue"))
    matched = star.attach_to_totals(
        yearly, "product_id", "product_category_name"
    ).where("product_id IS NOT NULL")
    sales = materialize_if_large(matched).selectExpr(
        "*", "struct(purchase_year, product_category_name) AS market"
    )

    # Filtering on the row number lets Spark apply the top-N limit within each task before the shuffle.
    ranked = sales.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY market ORDER BY revenue DESC, product_id) AS place",
    )
    market_totals = sales.groupBy("market").agg(
        F.expr("sum(revenue) AS market_revenue")
    )
    return (
        ranked.where(f"place <= {top_n}")
        .join(market_totals, "market")
        .selectExpr(
            "purchase_year",
            "product_category_name",
            "place",
            "product_id",
            "order_count",
            "revenue",
            "try_divide(CAST(revenue AS double), market_revenue) AS revenue_share",
        )
    )


def classify_products_abc(star: StarSchema) -> DataFrame:
    """Rank all products by revenue and classify them: A for the first 80% of revenue, B the next 15%, C the rest."""
    product_revenue = (
        star.orders.where("price > 0")
        .groupBy("product_sk")
        .agg(F.expr("sum(price) AS revenue"))
    )
    products = star.products.join(product_revenue, "product_sk", "left").select(
        "product_id", cast_to_total("revenue").alias("revenue")
    )
    ranked = (
        SplitWindow.over(
            products.selectExpr("*", "-revenue AS descending"),
            [],
            ["descending", "product_id"],
        )
        .with_running_sum("place", F.lit(1))
        .with_running_sum("cumulative", "revenue")
        .with_total("overall", "revenue")
        .result()
    )
    abc_class = F.expr("""
        CASE
          WHEN (cumulative - revenue) * 100 < overall * 80 THEN 'A'
          WHEN (cumulative - revenue) * 100 < overall * 95 THEN 'B'
          ELSE 'C'
        END AS abc_class""")
    cumulative_revenue = cast_to_total("cumulative").alias("cumulative_revenue")
    return ranked.select(
        "product_id", "place", "revenue", cumulative_revenue, abc_class
    )


def find_price_outliers(
    star: StarSchema, min_orders: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Find orders priced more than ``iqr_multiplier`` interquartile ranges outside their product's exact quartiles."""
    priced_orders = star.orders.where("price IS NOT NULL").selectExpr(
        "order_id", "product_sk", "price"
    )
    cumulative_counts = with_cumulative_counts(
        priced_orders.groupBy("product_sk", "price").count(),
        ["product_sk"],
        "price",
        "count",
    )
    quartiles = (
        cumulative_counts.where(f"group_size >= {min_orders}")
        .groupBy("product_sk")
        .agg(
            quantile("price", 1, 4).alias("lower_quartile"),
            quantile("price", 3, 4).alias("upper_quartile"),
        )
    )
    margin = f"{iqr_multiplier} * (upper_quartile - lower_quartile)"
    return (
        lookup_join(
            priced_orders, materialize_if_large(quartiles), ["product_sk"], "inner"
        )
        .where(
            f"price < lower_quartile - {margin} OR price > upper_quartile + {margin}"
        )
        .selectExpr(*priced_orders.columns, "lower_quartile", "upper_quartile")
    )
