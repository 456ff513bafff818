"""Analytics on customer review scores and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import is_provided, extract_terms
from starmart.functions.times import exact_seconds_between, mean_hours
from starmart.operators.joins import lookup_join_all
from starmart.operators.star import StarSchema

VALID_SCORE = "review_score BETWEEN 1 AND 5"
_LOW_SCORE_COUNT = "count_if(review_score <= 2)"
_MEAN_SCORE = "CAST(sum(review_score) AS double) / count(*) AS mean_score"


def aggregate_scores_by_delay(star: StarSchema) -> DataFrame:
    """Aggregate review scores by days past the estimated delivery date; early deliveries have a negative delay."""
    delay = F.expr(
        "datediff(order_delivered_customer_date, order_estimated_delivery_date) AS delay_days"
    )
    return (
        star.attach(star.orders, "review_score")
        .where(VALID_SCORE)
        .groupBy(delay)
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr(_MEAN_SCORE),
            F.expr(f"{_LOW_SCORE_COUNT} / count(*) AS low_share"),
        )
    )


def summarize_reviews(star: StarSchema) -> DataFrame:
    """Compute the score distribution, count of reviews with a message and mean response hours per category."""
    # Reduce messages to a flag before the join to avoid shuffling their text.
    reviews = star.reviews.select(
        "review_sk",
        "review_score",
        is_provided("review_comment_message").alias("has_message"),
        exact_seconds_between(
            "CAST(review_creation_date AS timestamp_ntz)", "review_answer_timestamp"
        ).alias("waited"),
    )
    categories = star.products.select("product_sk", "product_category_name")
    orders = lookup_join_all(
        star.orders, {"product_sk": categories, "review_sk": reviews}
    )
    return orders.groupBy("product_category_name").agg(
        *(
            F.expr(f"count_if(review_score = {score}) AS score_{score}")
            for score in range(1, 6)
        ),
        F.expr("count_if(review_score NOT IN (1, 2, 3, 4, 5)) AS other_score"),
        F.expr("count_if(review_score IS NULL) AS unscored"),
        F.expr("count_if(has_message) AS with_message"),
        mean_hours(F.col("waited")).alias("mean_answer_hours"),
    )


def aggregate_scores_by_term(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Compute the review count, low-score count and mean score for each term in the review messages."""
    valid_reviews = reviews.where(VALID_SCORE).where(
        is_provided("review_comment_message")
    )
    review_terms = valid_reviews.select(
        "review_score",
        F.explode(F.array_distinct(extract_terms("review_comment_message"))).alias(
            "term"
        ),
    )
    return (
        review_terms.groupBy("term")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr(f"{_LOW_SCORE_COUNT} AS low_reviews"),
            F.expr(_MEAN_SCORE),
        )
        .where(f"reviews >= {min_reviews}")
    )
