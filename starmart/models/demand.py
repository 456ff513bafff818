"""Forecast daily orders per product category."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import median_low

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.days import get_date_range, to_sql_date_literal
from starmart.operators.star import StarSchema
from starmart.runtime import materialize

# Half-lives, in days, of the exponential weights used for the recent and baseline estimates.
_RECENT_HALF_LIFE = 7
_BASELINE_HALF_LIFE = 180

# A category's recent share outweighs its baseline share once it is based on this many orders (a 2% relative error).
_SHRINKAGE_ORDERS = 2500

# Measure growth at a four-week lag so that both days fall on the same weekday.
_GROWTH_DAYS = 28

# A day is a spike if its count exceeds twice the same-weekday median over this many weeks on either side,
# plus a margin that keeps random noise on low-volume days from being flagged.
_SPIKE_WEEKS = 3
_SPIKE_MARGIN = 10


def forecast_demand(star: StarSchema, horizon_days: int = 28) -> DataFrame:
    """Forecast the latest ``horizon_days`` from all earlier orders and return the forecasts alongside the actuals."""
    orders = star.attach(star.purchases, "product_category_name")
    daily_counts = orders.groupBy(
        "product_category_name", F.expr("purchase_date AS day")
    ).count()
    return forecast_daily_counts(materialize(daily_counts), horizon_days)


def forecast_daily_counts(daily_counts: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Compute the ``forecast_demand`` result from the order ``count`` per category and ``day``.

    The forecast is top-down: each category gets the day's total forecast times its share of the orders.
    Small categories therefore inherit the trend and weekly seasonality that are only clear in the total.
    """
    _, last_day = get_date_range(daily_counts, "day")
    start = last_day and last_day - timedelta(days=horizon_days - 1)
    training = daily_counts.where(f"day < {to_sql_date_literal(start)}")
    training, daily_totals = _dampen_spikes(
        training, dict(training.groupBy("day").sum("count").collect())
    )

    total_forecast_sql = ", ".join(
        f"{orders}D"
        for orders in _forecast_total_orders(daily_totals, start, horizon_days)
    )
    category_days = _estimate_category_shares(training, daily_totals).selectExpr(
        "*", f"posexplode(array({total_forecast_sql})) AS (ahead, shop_orders)"
    )
    forecast = category_days.selectExpr(
        f"struct(product_category_name, date_add({to_sql_date_literal(start)}, ahead) AS day) AS slot",
        "share * shop_orders AS forecast_orders",
    )
    actual = daily_counts.where(f"day >= {to_sql_date_literal(start)}").selectExpr(
        "struct(product_category_name, day) AS slot", "count"
    )
    return forecast.join(actual, "slot", "left").selectExpr(
        "slot.*", "coalesce(count, 0) AS actual_orders", "forecast_orders"
    )


def _dampen_spikes(
    training: DataFrame, daily_totals: dict[date, int]
) -> tuple[DataFrame, dict[date, float]]:
    """Scale down spikes in the category counts and daily totals, since a one-day sale does not predict other days."""
    adjusted_totals = {}
    for day, count in daily_totals.items():
        nearby_days = (
            day + timedelta(weeks=weeks)
            for weeks in range(-_SPIKE_WEEKS, _SPIKE_WEEKS + 1)
        )
        weekday_median = median_low(
            daily_totals[other_day]
            for other_day in nearby_days
            if other_day in daily_totals
        )
        adjusted_totals[day] = (
            weekday_median if count > 2 * weekday_median + _SPIKE_MARGIN else count
        )
    when_clauses = [
        f"WHEN {to_sql_date_literal(day)} THEN {adjusted_totals[day] / count}D"
        for day, count in daily_totals.items()
        if adjusted_totals[day] != count
    ]
    if when_clauses:
        training = training.withColumn(
            "count", F.expr(f"count * CASE day {' '.join(when_clauses)} ELSE 1 END")
        )
    return training, adjusted_totals


def _estimate_category_shares(
    training: DataFrame, daily_totals: dict[date, float]
) -> DataFrame:
    """Estimate each category's recent ``share`` of orders, shrunk toward its baseline share when volume is low."""
    last_day = max(daily_totals, default=None)

    def build_category_sum_sql(half_life: int) -> str:
        return f"sum(count * pow(0.5, datediff({to_sql_date_literal(last_day)}, day) / {half_life}))"

    def build_total_sql(half_life: int) -> str:
        return f"{sum(count * 0.5 ** ((last_day - day).days / half_life) for day, count in daily_totals.items())}D"

    baseline_share = f"{build_category_sum_sql(_BASELINE_HALF_LIFE)} / {build_total_sql(_BASELINE_HALF_LIFE)}"
    observed = build_category_sum_sql(_RECENT_HALF_LIFE)
    expected = f"{baseline_share} * {build_total_sql(_RECENT_HALF_LIFE)}"
    share = f"{baseline_share} * ({observed} + {_SHRINKAGE_ORDERS}) / ({expected} + {_SHRINKAGE_ORDERS}) AS share"
    return training.groupBy("product_category_name").agg(F.expr(share))


def _forecast_total_orders(
    daily_totals: dict[date, float], start: date | None, horizon_days: int
) -> list[float]:
    """Forecast total daily orders for ``horizon_days`` from ``start``, given the historical ``daily_totals``."""
    if not daily_totals:
        return [0.0] * horizon_days
    past_offsets = np.arange((min(daily_totals) - start).days, 0)
    future_offsets = np.arange(horizon_days)
    counts = np.array(
        [
            daily_totals.get(start + timedelta(days=int(offset)), 0)
            for offset in past_offsets
        ],
        dtype=float,
    )
    recent_weights = 0.5 ** (-past_offsets / _RECENT_HALF_LIFE)
    baseline_weights = 0.5 ** (-past_offsets / _BASELINE_HALF_LIFE)

    # Add-one smoothing keeps the weekday factors close to 1 when order volume is low.
    uniform_counts = np.average(counts, weights=baseline_weights) * np.bincount(
        past_offsets % 7, baseline_weights, 7
    )
    weekday_factors = (
        np.bincount(past_offsets % 7, counts * baseline_weights, 7) + 1
    ) / (uniform_counts + 1)
    seasonality = weekday_factors[past_offsets % 7]

    # The median is robust to the rise and fall around a seasonal peak.
    changes = (counts / seasonality)[_GROWTH_DAYS:] - (counts / seasonality)[
        :-_GROWTH_DAYS
    ]
    trend = np.median(changes) / _GROWTH_DAYS if len(changes) >= _GROWTH_DAYS else 0.0
    level = np.average(
        counts / seasonality - trend * past_offsets,
        weights=recent_weights * seasonality,
    )
    return (
        np.maximum(level + trend * future_offsets, 0)
        * weekday_factors[future_offsets % 7]
    ).tolist()
