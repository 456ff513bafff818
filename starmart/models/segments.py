"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.analytics.customers import aggregate_customer_activity
from starmart.functions.money import sum_amounts
from starmart.operators.star import StarSchema
from starmart.runtime import run_concurrently, materialize

_RFM_FEATURES = ("recency_days", "order_count", "spend")

# K-means can converge to a poor local optimum, so run it with several seeds and keep the lowest-cost model.
_NUM_INITIALIZATIONS = 3


def segment_customers(
    star: StarSchema, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers by k-means on standardized log RFM features. Segment 0 has the lowest spend."""
    customers = materialize(
        aggregate_customer_activity(
            star, sum_amounts(F.expr("IF(price > 0, price, NULL)")).alias("spend")
        )
    )
    stats_df = customers.selectExpr(
        *(
            f"struct(avg(ln(1 + {name})), stddev_pop(ln(1 + {name})))"
            for name in _RFM_FEATURES
        )
    )
    feature_stats = dict(zip(_RFM_FEATURES, stats_df.first()))
    if not any(stddev for _, stddev in feature_stats.values()):
        return customers.withColumn("segment", F.lit(0))

    standardized_exprs = ", ".join(
        f"(ln(1 + {name}) - {mean}D) / {stddev}D" if stddev else "0D"
        for name, (mean, stddev) in feature_stats.items()
    )
    features_df = customers.withColumn(
        "features", array_to_vector(F.expr(f"array({standardized_exprs})"))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed + i, maxIter=100, tol=0.005)
        for i in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        [partial(kmeans.fit, features_df) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroid_spend = [
        centroid[_RFM_FEATURES.index("spend")]
        for centroid in best_model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment_expr = f"int(array_position(array({', '.join(map(str, clusters_by_spend))}), prediction)) - 1 AS segment"
    return best_model.transform(features_df).selectExpr(
        *customers.columns, segment_expr
    )
