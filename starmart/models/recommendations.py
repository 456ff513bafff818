"""Item-to-item product recommendations based on transitions between consecutive purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.days import to_sql_date_literal
from starmart.operators.joins import lookup_join, lookup_join_all
from starmart.operators.keys import sorted_surrogate_keys
from starmart.operators.rows import explode_range
from starmart.operators.star import StarSchema
from starmart.operators.windows import SplitWindow
from starmart.runtime import materialize, materialize_if_large, union_all

# Pseudo-count added to each product's transition total, which keeps
# the few transitions of a rare product from outweighing overall popularity.
_PRIOR_TRANSITIONS = 20

_FIRST_DEPTH = 8


def recommend_products(star: StarSchema, cutoff: date, count: int = 10) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer with a purchase before ``cutoff``.

    A product's score is its share of all purchases plus its highest transition weight from any product the
    customer owns. Each ranked list is scanned only while it can still change the customer's result (the threshold
    algorithm; Fagin, Lotem and Naor, 2003), so the result is exact even though most products are never scored.
    """
    train_df = star.purchases.where(f"purchase_date < {to_sql_date_literal(cutoff)}")
    owned = materialize(
        train_df.groupBy("customer_sk", "product_sk").agg(
            F.expr("min(order_purchase_timestamp) AS bought_at")
        )
    )
    popularity = _rank_by_popularity(owned)
    neighbours = materialize(_rank_by_transition_score(owned, popularity))
    # For a customer who owns k products, at most k of the most popular ones are excluded.
    depths = materialize_if_large(
        owned.groupBy("customer_sk").agg(F.expr(f"count(*) + {count} AS depth"))
    )
    top_k = lookup_join(
        explode_range(depths, "1", "depth", "rank"), popularity, ["rank"], "inner"
    )

    # Each iteration quadruples the scan depth for the lists that are still active.
    active_lists = owned.selectExpr("customer_sk", "product_sk AS source")
    prev_depth = 0
    depth = _FIRST_DEPTH
    while True:
        entries = neighbours.where(f"rank > {prev_depth} AND rank <= {depth}")
        top_k = materialize(
            _best_unowned(
                [top_k, lookup_join(active_lists, entries, ["source"], "inner")],
                owned,
                count,
            )
        )
        active_lists = materialize(
            _filter_incomplete_lists(
                active_lists,
                neighbours.where(f"rank = {depth + 1}"),
                top_k.where(f"place = {count}"),
            )
        )
        if active_lists.isEmpty():
            return top_k.select("customer_sk", "place", "product_sk")
        prev_depth, depth = depth, 4 * depth


def _best_unowned(offers: list[DataFrame], owned: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` candidates with ``score`` and ``place``, excluding owned products."""
    dfs = [
        df.selectExpr("customer_sk", "product_sk", "score", "false AS is_owned")
        for df in offers
    ]
    dfs.append(
        owned.selectExpr("customer_sk", "product_sk", "0D AS score", "true AS is_owned")
    )
    candidates = (
        union_all(dfs)
        .groupBy("customer_sk", "product_sk")
        .agg(F.expr("max(score) AS score"), F.expr("bool_or(is_owned) AS is_owned"))
    )
    rank_expr = "row_number() OVER (PARTITION BY customer_sk ORDER BY score DESC, product_sk) AS place"
    return (
        candidates.where("NOT is_owned")
        .selectExpr("customer_sk", "product_sk", "score", rank_expr)
        .where(f"place <= {count}")
    )


def _filter_incomplete_lists(
    active_lists: DataFrame, next_entries: DataFrame, kth_results: DataFrame
) -> DataFrame:
    """Keep the lists whose next entry would outrank the customer's k-th result or fill an empty position."""
    heads = next_entries.selectExpr(
        "source", "struct(score, -product_sk AS tie) AS head"
    )
    thresholds = kth_results.selectExpr(
        "customer_sk", "struct(score, -product_sk AS tie) AS bar"
    )
    joined_df = lookup_join_all(
        active_lists, {"source": heads, "customer_sk": thresholds}
    )
    return joined_df.where("head IS NOT NULL AND (bar IS NULL OR head > bar)").select(
        "customer_sk", "source"
    )


def _rank_by_popularity(owned: DataFrame) -> DataFrame:
    """Return each product's share of purchases as ``score``, and its ``rank`` by that score."""
    buyer_counts = owned.groupBy("product_sk").agg(F.expr("-count(*) AS descending"))
    ranked_df = sorted_surrogate_keys(
        buyer_counts, ["descending", "product_sk"], "rank"
    )
    return ranked_df.selectExpr(
        "product_sk", "rank", f"try_divide(-descending, {owned.count()}) AS score"
    )


def _rank_by_transition_score(owned: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return the products purchased directly before or after each ``source``, with ``score`` and ``rank``.

    Only a customer's consecutive purchases form a transition, so transitions grow linearly, not quadratically.
    """
    customer_window = SplitWindow.over(
        owned, ["customer_sk"], ["bought_at", "product_sk"]
    )
    transitions = (
        customer_window.with_previous("before", "product_sk")
        .result()
        .where("before IS NOT NULL")
    )
    symmetric_pairs = transitions.selectExpr(
        "stack(2, before, product_sk, product_sk, before) AS (source, product_sk)"
    )
    pair_counts = materialize_if_large(
        symmetric_pairs.groupBy("source", "product_sk").agg(F.expr("count(*) AS steps"))
    )

    totals = pair_counts.groupBy("source").agg(F.expr("sum(steps) AS all_steps"))
    scored_df = lookup_join_all(
        pair_counts, {"source": totals, "product_sk": popularity.drop("rank")}
    ).selectExpr(
        "source",
        "product_sk",
        f"-(score + steps / (all_steps + {_PRIOR_TRANSITIONS})) AS descending",
    )
    rank_window = SplitWindow.over(
        materialize_if_large(scored_df), ["source"], ["descending", "product_sk"]
    )
    ranked_df = rank_window.with_running_sum("rank", F.lit(1)).result()
    return ranked_df.selectExpr("source", "rank", "product_sk", "-descending AS score")
