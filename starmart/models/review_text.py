"""Predict review scores from review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.analytics.reviews import VALID_SCORE
from starmart.functions.text import is_provided, extract_terms
from starmart.operators.days import to_sql_date_literal
from starmart.runtime import materialize

_NEUTRAL_SCORE = 3.0

# Feature hashing includes every word while keeping the model size independent of the vocabulary size.
_NUM_FEATURES = 1 << 18

# L2 regularization strength, as a pseudo-count of reviews in which each word had no effect.
_PRIOR_REVIEW_COUNT = 6


def predict_review_scores(reviews: DataFrame, cutoff: date) -> DataFrame:
    """Train on commented reviews created before ``cutoff`` and predict scores for all other commented reviews.

    The model is a ridge regression on binary bag-of-words features of the title and message, solved by L-BFGS.
    """
    tokenized_df = reviews.where(is_provided("review_comment_message")).select(
        "order_id_nk",
        "review_score",
        F.array_distinct(
            extract_terms(
                "concat_ws(' ', review_comment_title, review_comment_message)"
            )
        ).alias("words"),
        F.expr(
            f"coalesce({VALID_SCORE} AND review_creation_date < {to_sql_date_literal(cutoff)}, false) AS is_training"
        ),
    )
    tokenized_df = materialize(tokenized_df)
    train_df = tokenized_df.where("is_training")
    holdout_df = tokenized_df.where("NOT is_training")

    train_count, mean_score = train_df.selectExpr(
        "count(*)", "avg(double(review_score))"
    ).first()
    if train_count < 2:
        predictions_df = holdout_df.withColumn(
            "prediction", F.lit(mean_score or _NEUTRAL_SCORE)
        )
    else:
        vectorize = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ).transform
        ridge = LinearRegression(
            labelCol="review_score",
            regParam=_PRIOR_REVIEW_COUNT / train_count,
            standardization=False,
        )
        predictions_df = (
            ridge.setSolver("l-bfgs")
            .setTol(1e-4)
            .fit(vectorize(train_df))
            .transform(vectorize(holdout_df))
        )
    return predictions_df.selectExpr(
        "order_id_nk",
        "review_score",
        "least(greatest(prediction, 1), 5) AS predicted_score",
    )
