"""Named queries that run each model against a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.models.demand import forecast_demand
from starmart.models.freight import fit_freight_tariffs
from starmart.models.late_delivery import predict_late_delivery_risk
from starmart.models.recommendations import recommend_products
from starmart.models.review_text import predict_review_scores
from starmart.models.review_topics import assign_dominant_topics
from starmart.models.segments import segment_customers
from starmart.operators.star import StarSchema

# Rows on or after this date are held out of training.
HOLDOUT_START = date(2018, 1, 1)


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return the late-delivery risk and actual outcome for each order purchased on or after ``cutoff``."""
    return predict_late_delivery_risk(StarSchema.open(spark, data_dir), cutoff)


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each state's freight tariff to product weight and volume."""
    return fit_freight_tariffs(StarSchema.open(spark, data_dir))


def review_score_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict a score from the text of each commented review outside the training set."""
    return predict_review_scores(StarSchema.open(spark, data_dir).reviews, cutoff)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant topic of each commented review."""
    return assign_dominant_topics(StarSchema.open(spark, data_dir).reviews)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(StarSchema.open(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Rank the top ten products for each customer, excluding those they purchased before ``cutoff``."""
    return recommend_products(StarSchema.open(spark, data_dir), cutoff)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders per category for the latest four weeks."""
    return forecast_demand(StarSchema.open(spark, data_dir))
