"""Market basket analysis, per order or across a customer's purchase history."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import exclude_status
from starmart.operators.components import build_group_edges, with_connected_component
from starmart.operators.joins import lookup_join, lookup_join_all
from starmart.operators.star import StarSchema
from starmart.operators.windows import with_group_aggregates
from starmart.runtime import (
    materialize,
    materialize_if_large,
    get_shuffle_partitions,
    union_all,
)

_PRODUCTS_PER_TILE = 1000


def compute_product_pair_lift(
    bronze: DataFrame, tile_products: int = _PRODUCTS_PER_TILE
) -> DataFrame:
    """Compute the co-occurrence count and lift of every pair of products that share an order."""
    items = materialize(_select_order_lines(bronze).distinct())
    basket_sizes = materialize_if_large(
        items.groupBy("order_id").agg(F.expr("count(*) AS size"))
    )
    pair_counts = materialize_if_large(
        _count_pair_cooccurrences(items, basket_sizes, tile_products)
    )
    order_counts = materialize_if_large(items.groupBy("product_id").count())
    pair_stats = lookup_join_all(
        pair_counts,
        {
            f"product_{side}": order_counts.toDF(f"product_{side}", f"orders_{side}")
            for side in "ab"
        },
    )
    lift_expr = f"CAST(together AS double) * {basket_sizes.count()} / (CAST(orders_a AS double) * orders_b) AS lift"
    return pair_stats.selectExpr(
        "product_a", "product_b", "together", "orders_a", "orders_b", lift_expr
    )


def _count_pair_cooccurrences(
    items: DataFrame, basket_sizes: DataFrame, tile_products: int
) -> DataFrame:
    """Count the baskets containing each product pair, generating only pairs that appear in the result.

    Large baskets are split into tiles to avoid skew. Each pair of tiles is a separate join key,
    so the self-join of a single basket can be distributed across tasks.
    """
    tile_counts = basket_sizes.where("size > 1").selectExpr(
        "order_id", f"ceil(size / {tile_products}) AS tiles"
    )
    tiled_items = lookup_join(items, tile_counts, ["order_id"], "inner").selectExpr(
        "order_id",
        "product_id",
        "pmod(xxhash64(product_id), tiles) AS own",
        "explode(sequence(0, tiles - 1)) AS other",
    )
    join_keys = ["order_id", "tile_a", "tile_b"]
    num_partitions = get_shuffle_partitions(items.sparkSession)
    left = tiled_items.toDF("order_id", "product_a", "tile_a", "tile_b").repartition(
        num_partitions, *join_keys
    )
    right = tiled_items.toDF("order_id", "product_b", "tile_b", "tile_a")
    pairs = left.join(right, join_keys).where("product_a < product_b")
    return pairs.groupBy("product_a", "product_b").agg(F.expr("count(*) AS together"))


def find_copurchase_components(bronze: DataFrame) -> DataFrame:
    """Find each product's connected component in the co-purchase graph, identified by its smallest product id."""
    order_lines = _select_order_lines(bronze)
    edges = build_group_edges(order_lines, ["order_id"], "product_id")
    products = materialize_if_large(
        with_connected_component(
            order_lines.select("product_id").distinct(), "product_id", edges
        )
    )
    components = with_group_aggregates(
        products, ["component"], group_id="min(product_id)", group_size="count(*)"
    )
    return components.drop("component")


def mine_category_itemsets(
    star: StarSchema, min_customers: int = 5, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Mine frequent category itemsets of any size that meet both ``min_customers`` and ``min_support``.

    A customer's basket holds distinct categories, so its size is bounded by the number of categories. Each iteration
    extends the itemsets by one category. A row holds a frequent prefix, a basket suffix and a customer count, so
    baskets with the same suffix collapse into one row, and the rows of one itemset are distributed across tasks.
    """
    orders = star.attach(star.orders, "product_category_name").where(
        "product_category_name IS NOT NULL"
    )
    baskets = orders.groupBy("customer_sk").agg(
        F.sort_array(F.collect_set("product_category_name")).alias("rest")
    )
    empty_itemset = F.array().cast("array<string>").alias("items")
    frontier = materialize(
        baskets.groupBy(empty_itemset, "rest").agg(F.expr("count(*) AS customers"))
    )
    (total_customers,) = frontier.selectExpr("coalesce(sum(customers), 0)").first()
    min_count = max(min_customers, math.ceil(total_customers * min_support))
    support_count = F.expr("sum(customers) AS customers")

    levels = []
    while not levels or not levels[-1].isEmpty():
        extended = frontier.selectExpr(
            "*", "posexplode(rest) AS (place, item)"
        ).selectExpr(
            "array_append(items, item) AS items",
            "slice(rest, place + 2, size(rest)) AS rest",
            "customers",
        )
        candidates = materialize(extended.groupBy("items", "rest").agg(support_count))
        levels.append(
            materialize(
                candidates.groupBy("items")
                .agg(support_count)
                .where(f"customers >= {min_count}")
            )
        )
        frontier = lookup_join(
            candidates, levels[-1].select("items"), ["items"], "left_semi"
        )
    return union_all(levels).selectExpr(
        "array_join(items, '|') AS categories",
        "size(items) AS set_size",
        "customers",
        f"try_divide(customers, {total_customers}) AS support",
    )


def _select_order_lines(bronze: DataFrame) -> DataFrame:
    return exclude_status(bronze).select("order_id", "product_id").dropna()
