"""Test the models against holdout data, simple baselines and exact solutions."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.catalog import load_reference_sql
from starmart.models import queries, recommendations
from starmart.models.demand import forecast_demand, forecast_daily_counts
from starmart.models.freight import fit_freight_tariffs
from starmart.models.late_delivery import predict_late_delivery_risk
from starmart.models.queries import HOLDOUT_START
from starmart.models.recommendations import recommend_products
from starmart.models.review_text import predict_review_scores
from starmart.models.review_topics import assign_dominant_topics
from starmart.models.segments import segment_customers
from starmart.operators.star import StarSchema
from starmart.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REVIEW,
    FACT_ORDERS,
    GOLD_TABLES,
    NOT_PROVIDED,
)
from tests.support import (
    assert_rows_equal,
    at,
    columns,
    to_dicts,
    make_df,
    run_sql,
    to_sorted_tuples,
)


def star_orders(data_dir: str, condition: str = "true") -> list[dict]:
    return to_dicts(
        run_sql(
            data_dir, f"FROM ({load_reference_sql('star_orders')}) WHERE {condition}"
        )
    )


def build_star(spark, orders, customers=(), products=()) -> StarSchema:
    rows = {FACT_ORDERS: orders, DIM_CUSTOMER: customers, DIM_PRODUCT: products}
    return StarSchema.of(
        {spec: make_df(spark, spec, rows.get(spec, ())) for spec in GOLD_TABLES}
    )


def replace_fact_orders(star: StarSchema, orders_df) -> StarSchema:
    return StarSchema.of(
        {
            spec: orders_df if spec is FACT_ORDERS else star.table(spec)
            for spec in GOLD_TABLES
        }
    )


def test_late_orders_have_higher_risk_than_on_time_orders(spark, sample_dir):
    risks = to_sorted_tuples(queries.late_delivery_model(spark, sample_dir))
    holdout = star_orders(sample_dir, f"bought >= '{HOLDOUT_START}'")
    labeled_rows = [row for row in holdout if row["arrived"] and row["promised"]]
    labels = {row["order_id"]: row["arrived"] > row["promised"] for row in labeled_rows}
    assert_rows_equal(
        [row[:2] for row in risks],
        [(row["order_id"], labels.get(row["order_id"])) for row in holdout],
    )
    assert all(0 <= risk <= 1 for _, _, risk in risks)

    late, on_time = (
        np.array([risk for _, label, risk in risks if label is is_late])
        for is_late in (True, False)
    )
    roc_auc = (1 + np.sign(late[:, None] - on_time).mean()) / 2
    assert roc_auc >= 0.70


def test_holdout_delivery_dates_do_not_leak_into_risk(spark, sample_dir):
    star = StarSchema.open(spark, sample_dir)
    mask_expr = f"IF(order_purchase_timestamp < '{HOLDOUT_START}', order_delivered_customer_date, NULL)"
    masked_df = star.orders.withColumn(
        "order_delivered_customer_date", F.expr(mask_expr)
    )
    risks = [
        predict_late_delivery_risk(variant, HOLDOUT_START).drop("late")
        for variant in (star, replace_fact_orders(star, masked_df))
    ]
    assert_rows_equal(*risks)


def test_risk_is_constant_for_single_class_training_data(spark):
    delivery_dates = {
        "order_delivered_customer_date": at("2017-01-03"),
        "order_estimated_delivery_date": at("2018-03-01"),
    }
    orders = [
        {"order_purchase_timestamp": at(day), **delivery_dates}
        for day in ("2017-01-01", "2018-01-01", "2018-02-28")
    ]
    first, second = (
        row[2]
        for row in to_sorted_tuples(
            predict_late_delivery_risk(build_star(spark, orders), HOLDOUT_START)
        )
    )
    assert 0 < first == second < 1


def test_risk_model_distinguishes_states_at_high_cardinality(spark):
    customers = [
        {"customer_sk": state, "customer_state": f"s{state}"} for state in range(600)
    ]
    orders = [
        {
            "order_id": f"{state % 2}",
            "customer_sk": state,
            "order_purchase_timestamp": purchased_at,
            "order_estimated_delivery_date": purchased_at + timedelta(days=10),
            "order_delivered_customer_date": purchased_at
            + timedelta(days=(3, 25)[state % 2] + i % 3),
        }
        for state in range(600)
        for i, purchased_at in enumerate([at("2017-01-01")] * 8 + [at("2018-01-01")])
    ]
    risks_df = predict_late_delivery_risk(
        build_star(spark, orders, customers), HOLDOUT_START
    )
    assert_rows_equal(
        risks_df.selectExpr("order_id", "late_probability > 0.5").distinct(),
        [("0", False), ("1", True)],
    )


def test_tariffs_match_numpy_least_squares(spark, data_dir):
    parcels_by_state = defaultdict(list)
    numeric_cols = ("freight_value", "weight_g", "length_cm", "height_cm", "width_cm")
    for row in star_orders(
        data_dir, " AND ".join(f"{column} > 0" for column in numeric_cols)
    ):
        litres = row["length_cm"] * row["height_cm"] * row["width_cm"] / 1000
        parcels_by_state[row["customer_state"]].append(
            (1, row["weight_g"] / 1000, litres, row["freight_value"])
        )
    expected = {}
    for state, rows in parcels_by_state.items():
        matrix = np.array(rows, dtype=float)
        coefficients, rss, rank, _ = np.linalg.lstsq(matrix[:, :3], matrix[:, 3])
        if rank == 3 and len({row[1:3] for row in rows}) >= 10:
            expected[state] = pytest.approx(
                (len(rows), *coefficients, np.sqrt(rss[0] / len(rows)))
            )
    assert {
        row[0]: row[1:]
        for row in to_sorted_tuples(queries.freight_cost_model(spark, data_dir))
    } == expected


def test_collinear_features_produce_no_tariff(spark):
    sizes = {"height_cm": Decimal("3.3"), "width_cm": Decimal("0.7")}
    products = [
        {"product_sk": n, "weight_g": Decimal(n + 5), "length_cm": Decimal(n), **sizes}
        for n in range(1, 20)
    ]
    orders = [{"product_sk": n, "freight_value": Decimal(n)} for n in range(1, 20)]
    assert fit_freight_tariffs(build_star(spark, orders, products=products)).isEmpty()


def test_review_score_model_beats_mean_baseline(spark, data_dir):
    reviews = run_sql(
        data_dir, f"FROM dw_dim_review WHERE review_comment_message != '{NOT_PROVIDED}'"
    )
    reviews_by_order = {row["order_id_nk"]: row for row in to_dicts(reviews)}
    scores = {
        key: float(row["review_score"])
        for key, row in reviews_by_order.items()
        if 1 <= (row["review_score"] or 0) <= 5
    }
    train_keys = {
        key
        for key in scores
        if (reviews_by_order[key]["review_creation_date"] or date.max) < HOLDOUT_START
    }

    predictions = {
        key: value
        for key, _, value in to_sorted_tuples(
            queries.review_score_model(spark, data_dir)
        )
    }
    assert predictions.keys() == reviews_by_order.keys() - train_keys
    assert all(1 <= value <= 5 for value in predictions.values())
    actual, predicted = np.array(
        [(scores[key], predictions[key]) for key in scores.keys() - train_keys]
    ).T
    train_mean = np.mean([scores[key] for key in train_keys])
    assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(
        actual - train_mean
    )


def generate_synthetic_words(count: int) -> list[str]:
    return [
        "zz" + "".join(letters)
        for letters in islice(permutations("bcdfghjklmnpqrstvwx", 3), count)
    ]


def test_review_score_model_handles_large_vocabulary(spark):
    reviews = [
        {
            "review_comment_message": word,
            "review_score": Decimal(i % 5 + 1),
            "review_creation_date": day,
        }
        for i, word in enumerate(generate_synthetic_words(3000))
        for day in [date(2017, 1, 1)] * 20 + [date(2018, 1, 1)]
    ]
    predictions_df = predict_review_scores(
        make_df(spark, DIM_REVIEW, reviews), HOLDOUT_START
    )
    squared_errors = predictions_df.selectExpr(
        *(
            f"sum(pow(review_score - {prediction}, 2))"
            for prediction in ("predicted_score", 3)
        )
    ).first()
    assert np.sqrt(squared_errors[0] / squared_errors[1]) <= 0.4


def test_rare_words_in_large_vocabulary_map_to_correct_topic(spark):
    theme_by_word = {
        word: ("atraso", "defeito")[i % 2]
        for i, word in enumerate(generate_synthetic_words(3000))
    }
    reviews = [
        {"order_id_nk": theme, "review_comment_message": message}
        for word, theme in theme_by_word.items()
        for message in (word, f"{theme} {word}")
    ]
    topic_counts = to_sorted_tuples(
        assign_dominant_topics(make_df(spark, DIM_REVIEW, reviews), topics=2)
        .groupBy("order_id_nk", "topic")
        .count()
    )
    top_two = sorted(topic_counts, key=lambda row: -row[2])[:2]
    assert {topic for _, topic, _ in top_two} == {0, 1} and sum(
        count for *_, count in top_two
    ) >= 0.99 * len(reviews)


def test_review_score_defaults_to_three_without_training_data(spark):
    reviews_df = make_df(
        spark, DIM_REVIEW, [{"order_id_nk": "o1", "review_comment_message": "bom"}]
    )
    assert to_sorted_tuples(predict_review_scores(reviews_df, HOLDOUT_START)) == [
        ("o1", None, 3.0)
    ]


def test_topic_model_recovers_synthetic_themes(spark):
    # The review messages are synthetic test data.
    themes = {
        "late": "entrega atrasou prazo demora correio",
        "broken": "produto quebrado defeito peça troca",
    }
    rng = np.random.default_rng(3)
    reviews = [
        {
            "order_id_nk": theme,
            "review_comment_message": " de ".join(
                rng.choice(words.split(), 4, replace=False)
            ),
        }
        for theme, words in list(themes.items()) * 100
    ]
    review_without_words = {
        "order_id_nk": "wordless",
        "review_comment_message": "10/10 !!!",
    }
    topics_df = assign_dominant_topics(
        make_df(spark, DIM_REVIEW, [*reviews, review_without_words]), topics=2
    )
    labels = to_sorted_tuples(topics_df.select("order_id_nk", "topic_terms").distinct())
    assert [name for name, _ in labels] == ["broken", "late", "wordless"] and labels[
        -1
    ][1] is None
    assert all(
        set(terms.split()) == set(themes[name].replace("ç", "c").split())
        for name, terms in labels[:-1]
    )


def test_late_delivery_topic_is_found_from_text_alone(spark, large_dir):
    topic_assignments = queries.review_topics(spark, large_dir).toArrow()
    late_rate_sql = f"""
        SELECT avg((arrived > promised)::INT)
        FROM ({load_reference_sql("star_orders")}) JOIN tagged USING (order_id_nk)
        WHERE topic IS NOT NULL
        GROUP BY topic"""
    *other_rates, max_rate = sorted(
        rate
        for (rate,) in to_sorted_tuples(
            run_sql(large_dir, late_rate_sql, tagged=topic_assignments)
        )
    )
    assert len(other_rates) == 5 and max_rate > 3 * max(other_rates)


def test_identical_reviews_share_one_topic(spark):
    reviews_df = make_df(
        spark,
        DIM_REVIEW,
        [{"order_id_nk": "o1", "review_comment_message": "Ótimo"}] * 5,
    )
    assert (
        to_sorted_tuples(assign_dominant_topics(reviews_df).select("topic_terms"))
        == [("otimo",)] * 5
    )


def test_segments_form_five_compact_clusters(spark, data_dir):
    rows = to_sorted_tuples(queries.customer_segments(spark, data_dir))
    rfm_sql = f"""
        SELECT customer_sk, max(max(bought)) OVER () - max(bought), count(*), sum(greatest(price, 0))
        FROM ({load_reference_sql("star_orders")}) WHERE bought IS NOT NULL GROUP BY customer_sk"""
    assert_rows_equal([row[:4] for row in rows], run_sql(data_dir, rfm_sql))

    features, segments = np.log1p(
        np.array([row[1:4] for row in rows], dtype=float)
    ), np.array([row[4] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_segmentation_handles_fewer_distinct_customers_than_segments(spark):
    purchase_fields = {"order_purchase_timestamp": at("2018-01-01")}
    orders = [
        {"customer_sk": key, "price": Decimal(price), **purchase_fields}
        for key, price in enumerate((5, 5, 900))
    ]
    segments_df = segment_customers(build_star(spark, orders)).select(
        "customer_sk", "segment"
    )
    assert to_sorted_tuples(segments_df) == [(0, 0), (1, 0), (2, 1)]


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, large_dir
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for row in star_orders(large_dir, "bought IS NOT NULL"):
        (train_purchases if row["bought"] < HOLDOUT_START else holdout_purchases)[
            row["customer_sk"]
        ].add(row["product_sk"])
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_customer = defaultdict(dict)
    for customer, rank, product in to_sorted_tuples(
        queries.product_recommendations(spark, large_dir)
    ):
        recs_by_customer[customer][rank] = product
    assert recs_by_customer.keys() == train_purchases.keys()
    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        recommended = set(recs_by_customer[customer].values())
        assert sorted(recs_by_customer[customer]) == list(range(1, 11))
        assert len(recommended - products) == 10 and recommended <= buyer_counts.keys()
        baseline = [
            product
            for product in best_sellers[: 10 + len(products)]
            if product not in products
        ][:10]
        hits += bool(holdout_purchases[customer] & recommended)
        baseline_hits += bool(holdout_purchases[customer] & set(baseline))
    assert hits > baseline_hits


def test_recommends_remaining_products_when_customer_purchased_almost_all(
    spark, as_if_large
):
    purchases = [*((1, product) for product in range(60)), (2, 60), (2, 61)]
    purchase_fields = {"order_purchase_timestamp": at("2017-01-01")}
    star = build_star(
        spark,
        [
            {"customer_sk": customer, "product_sk": product, **purchase_fields}
            for customer, product in purchases
        ],
    )
    recommended = to_sorted_tuples(
        recommend_products(star, HOLDOUT_START).select("customer_sk", "product_sk")
    )
    assert recommended[:2] == [(1, 60), (1, 61)] and len(recommended) == 12


def test_candidate_search_stops_early_without_changing_results_for_heavy_buyer(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    baskets = [
        range(150),
        *(rng.choice(200, 40, replace=False).tolist() for _ in range(300)),
    ]
    orders = [
        {
            "customer_sk": customer,
            "product_sk": item,
            "order_purchase_timestamp": at("2017-01-01") + timedelta(days=day),
        }
        for customer, items in enumerate(baskets)
        for day, item in enumerate(items)
    ]
    star = build_star(spark, orders)
    original_best_unowned = recommendations._best_unowned
    results = []
    candidate_counts = Counter()

    def best_unowned_spy(candidates, *args):
        candidate_counts[len(results)] += (
            candidates[-1].where("customer_sk = 0").count()
        )
        return original_best_unowned(candidates, *args)

    monkeypatch.setattr(recommendations, "_best_unowned", best_unowned_spy)
    for initial_depth in (1, 200):
        monkeypatch.setattr(recommendations, "_FIRST_DEPTH", initial_depth)
        results.append(to_sorted_tuples(recommend_products(star, HOLDOUT_START)))
    assert results[0] == results[1] and candidate_counts[0] < candidate_counts[1] / 10


def assert_beats_seasonal_naive_baseline(
    rows: list[tuple], daily_counts: Counter
) -> None:
    horizon_start = max(day for _, day in daily_counts) - timedelta(days=27)
    categories = {category for category, day in daily_counts if day < horizon_start}
    expected_keys = [
        (category, horizon_start + timedelta(days=offset))
        for category in categories
        for offset in range(28)
    ]
    assert_rows_equal(
        [row[:3] for row in rows], [(*key, daily_counts[key]) for key in expected_keys]
    )
    assert all(0 <= forecast < np.inf for *_, forecast in rows)
    baseline = [
        daily_counts[
            category, horizon_start + timedelta(days=(day - horizon_start).days % 7 - 7)
        ]
        for category, day, _, _ in rows
    ]
    actual, forecast = np.array([row[2:] for row in rows]).T
    assert ((actual - forecast) ** 2).sum() <= 0.8 * ((actual - baseline) ** 2).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    daily_counts = Counter(
        (row["product_category_name"], row["bought"])
        for row in star_orders(data_dir, "bought IS NOT NULL")
    )
    assert_beats_seasonal_naive_baseline(
        to_sorted_tuples(queries.category_demand_forecast(spark, data_dir)),
        daily_counts,
    )


@pytest.mark.parametrize("one_day_sale", [0, 500_000_000])
def test_forecast_tracks_trend_in_high_volume_low_noise_series(spark, one_day_sale):
    rng = np.random.default_rng(5)
    weekday_factors = (1.3, 1.2, 1.1, 1.0, 1.0, 0.6, 0.8)
    daily_counts = Counter()
    for offset in range(700):
        day = date(2016, 7, 1) + timedelta(days=offset)
        mean_orders = (
            (1_000_000 + 2_000 * offset)
            * weekday_factors[day.weekday()]
            * (1.5 if day.month == 11 else 1)
        )
        daily_counts.update(
            {
                (category, day): int(rng.poisson(mean_orders * share))
                for category, share in (("toys", 0.9), (None, 0.1))
            }
        )
    daily_counts["toys", date(2017, 11, 24)] += one_day_sale
    rows = [(*key, count) for key, count in daily_counts.items()]
    daily_df = columns(
        spark, rows, product_category_name="string", day="date", count="bigint"
    )
    assert_beats_seasonal_naive_baseline(
        to_sorted_tuples(forecast_daily_counts(daily_df)), daily_counts
    )


def test_horizon_orders_do_not_leak_into_forecast(spark, sample_dir):
    star = StarSchema.open(spark, sample_dir)
    last_date = max(
        row["bought"] for row in star_orders(sample_dir, "bought IS NOT NULL")
    )
    doubled_df = star.orders.unionByName(
        star.orders.where(
            f"datediff(DATE '{last_date}', order_purchase_timestamp) < 28"
        )
    )
    assert_rows_equal(
        *(
            forecast_demand(variant).drop("actual_orders")
            for variant in (star, replace_fact_orders(star, doubled_df))
        )
    )
