"""Tests for model performance on held-out data and for data leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from marketloom.learning import queries
from tests.comparing import assert_rows_equal, collect_sorted_rows, run_sql
from tests.marketplace import at, make_customer, order

EXAMPLES_SQL = """
    select
        order_id,
        order_purchase_timestamp < '2023-09-01' as is_past,
        date_diff('day', order_purchase_timestamp, order_delivered_customer_date) as days,
        order_delivered_customer_date > order_estimated_delivery_date as is_delayed
    from (select distinct * from raw_orders)
    qualify count(*) over (partition by order_id) = 1 and order_id is not null
        and order_status = 'delivered' and days is not null and is_delayed is not null
"""

BASKETS_SQL = """
    select min(order_purchase_timestamp) < '2023-09-01', list(distinct product_id)
    from raw_order_items join raw_orders using (order_id)
    where product_id is not null and order_purchase_timestamp is not null
    group by order_id
"""


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_late_delivery_model_meets_min_auc_on_holdout(spark, large_dir):
    predictions = queries.late_delivery_model(spark, large_dir).toPandas()
    assert len(predictions) >= 2000
    assert compute_roc_auc(predictions.risk, predictions.is_delayed) >= 0.68


def test_delivery_days_model_beats_median_baseline_on_holdout(spark, large_dir):
    median = np.median(
        [
            days
            for _, is_train, days, _ in run_sql(EXAMPLES_SQL, large_dir)[1]
            if is_train
        ]
    )
    predictions = queries.delivery_days_model(spark, large_dir).toPandas()
    mae = (predictions.actual_days - predictions.predicted_days).abs().mean()
    assert mae <= 0.9 * (predictions.actual_days - median).abs().mean()


def test_scores_all_holdout_rows_despite_missing_features(spark, odd_dir):
    holdout_rows = [row for row in run_sql(EXAMPLES_SQL, odd_dir)[1] if not row[1]]
    risk_predictions = queries.late_delivery_model(spark, odd_dir).collect()
    days_predictions = queries.delivery_days_model(spark, odd_dir).collect()
    assert holdout_rows and all(0 <= row.risk <= 1 for row in risk_predictions)
    assert all(np.isfinite(row.predicted_days) for row in days_predictions)
    assert_rows_equal(
        (row[:2] for row in risk_predictions),
        ((row[0], row[3]) for row in holdout_rows),
    )
    assert_rows_equal(
        (row[:2] for row in days_predictions),
        ((row[0], row[2]) for row in holdout_rows),
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, folder_of):
    def predict_risks(holdout_delivery_days):
        rng = random.Random(1)
        orders = []
        for day in range(300):
            delivery_days = (
                rng.randint(1, 8 + day % 2 * 8) if day < 243 else holdout_delivery_days
            )
            orders.append(
                order(
                    f"o{day}",
                    f"c{day % 2}",
                    "delivered",
                    day,
                    day + delivery_days,
                    day + 10,
                )
            )
        customers = [make_customer("c0", "u", "AA"), make_customer("c1", "u", "BB")]
        data_dir = folder_of(raw_orders=orders, raw_customers=customers)
        return dict(
            queries.late_delivery_model(spark, data_dir)
            .select("order_id", "risk")
            .collect()
        )

    assert predict_risks(1) == pytest.approx(predict_risks(40), abs=1e-6)


def test_review_text_model_meets_min_auc_on_holdout(spark, large_dir):
    predictions = queries.review_text_model(spark, large_dir).toPandas()
    assert len(predictions) >= 1000
    assert compute_roc_auc(predictions.risk, predictions.is_low) >= 0.85


def test_review_text_model_normalizes_text_without_truncating(spark, folder_of):
    # These reviews are synthetic.
    train_reviews = [("1", "p\u00e9ssimo atraso"), ("5", "muito bom"), ("4", "bom")] * 5
    holdout_texts = [
        "p\u00e9ssimo atraso",
        " PE\u0301SSIMO \n\t Atraso",
        "x " * 20_000 + "atraso",
        "x",
        "",
    ]
    reviews = [(*review, 0) for review in train_reviews] + [
        ("3", text, 300) for text in holdout_texts
    ]
    rows = [
        (f"r{index}", "o", score, None, text, str(at(day)), None)
        for index, (score, text, day) in enumerate(reviews)
    ]
    predictions_df = queries.review_text_model(spark, folder_of(raw_order_reviews=rows))
    original, variant, padded, filler, empty = (
        row[-1] for row in collect_sorted_rows(predictions_df)
    )
    assert original == variant > 0.5
    assert padded > filler and 0 <= empty <= 1


def test_recommendations_match_brute_force_ranking(spark, odd_dir):
    baskets = [
        products for is_train, products in run_sql(BASKETS_SQL, odd_dir)[1] if is_train
    ]
    popularity = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    candidates_by_product = defaultdict(list)
    for (product, candidate), count in pair_counts.items():
        candidates_by_product[product].append(
            (-count, -popularity[candidate], candidate)
        )
    expected = [
        (product, rank, candidate)
        for product, candidates in candidates_by_product.items()
        for rank, (_, _, candidate) in enumerate(sorted(candidates)[:5], start=1)
    ]
    assert_rows_equal(
        queries.product_recommendations(spark, odd_dir).drop("score").collect(),
        expected,
    )


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_dir):
    baskets = run_sql(BASKETS_SQL, large_dir)[1]
    recommendations = defaultdict(set)
    for row in queries.product_recommendations(spark, large_dir).collect():
        recommendations[row.product_id].add(row.recommended_id)
    popularity = Counter(
        product for is_train, basket in baskets if is_train for product in basket
    )
    best_sellers = dict(popularity.most_common(5))
    holdout_pairs = (
        pair
        for is_train, basket in baskets
        if not is_train
        for pair in permutations(basket, 2)
    )
    covered_pairs = [
        (first, second) for first, second in holdout_pairs if first in recommendations
    ]
    hits = sum(second in recommendations[first] for first, second in covered_pairs)
    assert len(covered_pairs) >= 5000
    assert hits >= 2 * sum(second in best_sellers for _, second in covered_pairs)


@pytest.mark.parametrize(
    "model",
    [
        queries.late_delivery_model,
        queries.delivery_days_model,
        queries.review_text_model,
    ],
)
def test_model_returns_finite_predictions_without_training_data(spark, odd_dir, model):
    predictions = [
        row[-1] for row in model(spark, odd_dir, cutoff="2000-01-01").collect()
    ]
    assert predictions and np.isfinite(predictions).all()
