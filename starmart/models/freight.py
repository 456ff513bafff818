"""Estimate each state's freight tariff: a base fee, a price per kilogram and a price per litre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.star import StarSchema

_SIZE_COLUMNS = ("weight_g", "length_cm", "height_cm", "width_cm")

# Treat weight and volume as collinear if they are perfectly correlated up to floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_freight_tariffs(star: StarSchema, min_distinct_parcels: int = 10) -> DataFrame:
    """Regress freight on weight and volume by least squares for each state with enough distinct parcels.

    With two regressors the fit has a closed form in means and covariances, so one aggregation fits all states.
    Partial aggregation removes the skew, even if one state has a third of all orders.
    """
    orders = star.attach(
        star.orders.where("freight_value > 0"), "customer_state", *_SIZE_COLUMNS
    )
    # Multiply exactly before casting so that equal volumes give equal doubles, regardless of dimension order.
    volume_sql = "coalesce(double(try_multiply(length_cm * height_cm, width_cm)), double(length_cm) * height_cm * width_cm)"
    parcels = orders.where(
        " AND ".join(f"{column} > 0" for column in _SIZE_COLUMNS)
    ).selectExpr(
        "customer_state",
        "double(weight_g) / 1000 AS kg",
        f"{volume_sql} / 1000 AS litres",
        "double(freight_value) AS fee",
    )
    moments = parcels.groupBy("customer_state").agg(
        F.expr("count(*) AS order_count"),
        F.expr("count(DISTINCT kg, litres) AS parcels"),
        *(F.expr(f"avg({name}) AS mean_{name}") for name in ("kg", "litres", "fee")),
        *(F.expr(f"var_pop({name}) AS var_{name}") for name in ("kg", "litres", "fee")),
        *(
            F.expr(f"covar_pop({a}, {b}) AS {a}_{b}")
            for a, b in (("kg", "litres"), ("kg", "fee"), ("litres", "fee"))
        ),
    )
    solvable = moments.selectExpr(
        "*", "var_kg * var_litres - kg_litres * kg_litres AS determinant"
    ).where(
        f"parcels >= {min_distinct_parcels} AND determinant > {_COLLINEARITY_TOLERANCE} * var_kg * var_litres"
    )
    slopes = solvable.selectExpr(
        "*",
        "(kg_fee * var_litres - litres_fee * kg_litres) / determinant AS per_kg",
        "(litres_fee * var_kg - kg_fee * kg_litres) / determinant AS per_litre",
    )
    return slopes.selectExpr(
        "customer_state",
        "order_count",
        "mean_fee - per_kg * mean_kg - per_litre * mean_litres AS base_fee",
        "per_kg",
        "per_litre",
        "sqrt(greatest(var_fee - per_kg * kg_fee - per_litre * litres_fee, 0)) AS rmse",
    )
