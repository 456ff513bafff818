"""Predict the probability of late delivery from features known at purchase time."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.days import to_sql_date_literal
from starmart.operators.joins import lookup_join
from starmart.operators.star import StarSchema
from starmart.runtime import materialize

# ln returns null for non-positive values, so they are treated as missing.
_FEATURE_EXPRS = {
    "promise": "ln(promised_days)",
    "weight": "IF(weight_g > 0, sqrt(weight_g), NULL)",
    "volume": "ln(length_cm) + ln(height_cm) + ln(width_cm)",
    "value": "ln(price)",
    "freight": "ln(freight_value)",
}
_FEATURE_COLUMNS = [*_FEATURE_EXPRS, *(f"{name}_unknown" for name in _FEATURE_EXPRS)]
_MIN_SPREAD = 1e-6

# Pseudo-count of orders that shrinks each state's intercept toward the global intercept.
_PRIOR_ORDERS = 3


def predict_late_delivery_risk(star: StarSchema, cutoff: date) -> DataFrame:
    """Train on orders purchased before ``cutoff`` and predict ``late_probability`` for those on or after it.

    Delivery time is modelled as log-logistic around a ridge regression, and the risk is the probability that
    it exceeds the promised time. Every delivered order contributes to the fit, not just the few late ones, and
    the normal equations solve it without iterating over the data. Coefficients are fitted on data centred by
    state, and per-state intercepts are joined from a lookup table, so the model scales to any number of states.
    """
    orders = materialize(_build_features(star))
    train_df = orders.where(
        f"purchase_date < {to_sql_date_literal(cutoff)} AND late IS NOT NULL"
    )
    holdout_df = orders.where(f"purchase_date >= {to_sql_date_literal(cutoff)}")

    train_count, late_count = train_df.selectExpr("count(*)", "count_if(late)").first()
    if late_count in (0, train_count):
        return holdout_df.select(
            "order_id",
            "late",
            F.lit((late_count + 1) / (train_count + 2)).alias("late_probability"),
        )

    mean_exprs = (
        F.avg(name).alias(f"mean_{name}") for name in (*_FEATURE_COLUMNS, "log_days")
    )
    state_stats = materialize(
        train_df.groupBy("state").agg(F.count("*").alias("orders"), *mean_exprs)
    )
    centred_exprs = (
        f"{name} - mean_{name} AS {name}" for name in (*_FEATURE_COLUMNS, "log_days")
    )
    centred_df = lookup_join(train_df, state_stats, ["state"]).selectExpr(
        *centred_exprs
    )
    regression = LinearRegression(labelCol="log_days", regParam=1e-3, solver="normal")
    model = regression.fit(
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features").transform(
            centred_df
        )
    )

    def build_dot_product(prefix: str) -> str:
        return " + ".join(
            f"{coef}D * {prefix}{name}"
            for coef, name in zip(model.coefficients, _FEATURE_COLUMNS)
        )

    intercepts = state_stats.selectExpr(
        "state", "orders", f"mean_log_days - ({build_dot_product('mean_')}) AS level"
    )
    (global_intercept,) = intercepts.selectExpr(
        "sum(level * orders) / sum(orders)"
    ).first()
    state_offset = f"coalesce((level - {global_intercept}D) * orders / (orders + {_PRIOR_ORDERS}), 0)"
    prediction = F.expr(
        f"{global_intercept}D + {state_offset} + {build_dot_product('')}"
    )
    predictions_df = lookup_join(holdout_df, intercepts, ["state"]).withColumn(
        "prediction", prediction
    )
    scale = (
        max(model.summary.rootMeanSquaredError, _MIN_SPREAD) * math.sqrt(3) / math.pi
    )
    margin_expr = "ln(greatest(promised_days, 0) + 1.5) - prediction"
    risk_expr = f"IF(promised_days IS NULL, {late_count / train_count}D, 1 / (1 + exp(({margin_expr}) / {scale}D)))"
    return predictions_df.selectExpr(
        "order_id", "late", f"{risk_expr} AS late_probability"
    )


def _build_features(star: StarSchema) -> DataFrame:
    orders = star.attach(
        star.purchases,
        "customer_state",
        "weight_g",
        "length_cm",
        "height_cm",
        "width_cm",
    )
    enriched_df = orders.selectExpr(
        "*", "datediff(order_estimated_delivery_date, purchase_date) AS promised_days"
    )
    return enriched_df.selectExpr(
        "order_id",
        "purchase_date",
        "promised_days",
        "datediff(order_delivered_customer_date, order_estimated_delivery_date) > 0 AS late",
        "ln(greatest(datediff(order_delivered_customer_date, purchase_date), 0) + 1) AS log_days",
        "concat('state ', coalesce(customer_state, '')) AS state",
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in _FEATURE_EXPRS.items()),
        *(
            f"int(({expr}) IS NULL) AS {name}_unknown"
            for name, expr in _FEATURE_EXPRS.items()
        ),
    )
