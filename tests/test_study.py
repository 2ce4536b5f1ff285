"""Tests for customer clustering against a single-node k-means reference implementation."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marketloom.functions.segments import ACTIVE, AT_RISK, LOST, SEGMENTS, VIP
from marketloom.models.staging import Staging
from marketloom.operators import kmeans
from marketloom.plans.study import run_study
from marketloom.sources.tables import Warehouse
from marketloom.study import queries
from marketloom.study.clusters import CustomerClusters, summarize_clusters
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.marketplace import to_decimal, make_customer, order, make_payment, update

RFM_SCHEMA = (
    "customer_unique_id string, recency int, frequency bigint, monetary decimal(18,2)"
)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def standardize_features(customers):
    points = customers[["recency", "monetary"]].to_numpy(float)
    return (points - points.mean(axis=0)) / points.std(axis=0)


def distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def moved(points, centroids):
    labels = distances(points, centroids).argmin(axis=1)
    clusters = (points[labels == cluster_id] for cluster_id in range(len(centroids)))
    return np.array(
        [
            members.mean(axis=0) if len(members) else prev
            for members, prev in zip(clusters, centroids)
        ]
    )


def compute_best_inertia(points, k):
    rng = np.random.default_rng(0)
    inertias = []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(40):
            centroids = moved(points, centroids)
        inertias.append(distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def segment_by_rules(customers, vip_monetary, active_days, at_risk_days):
    monetary, recency = (
        customers[name].to_numpy(float) for name in ("monetary", "recency")
    )
    conditions = [
        monetary >= float(vip_monetary),
        recency <= active_days,
        recency <= at_risk_days,
    ]
    return np.select(conditions, [VIP, ACTIVE, AT_RISK], LOST)


def make_customer_clusters(spark, points):
    rows = [
        (str(n), recency, 1, to_decimal(monetary))
        for n, (recency, monetary) in enumerate(points)
    ]
    return CustomerClusters(spark.createDataFrame(rows, RFM_SCHEMA).checkpoint())


def test_elbow_reports_accurate_metrics_and_near_optimal_inertia(spark, data):
    points = standardize_features(
        queries.rfm_exploratory(spark, data).dropna().toPandas()
    )
    fits = (
        queries.kmeans_elbow(spark, data)
        .toPandas()
        .sort_values("cluster_id")
        .groupby("k")
    )
    assert list(fits.groups) == list(range(2, 11))
    assert fits.inertia.first().is_monotonic_decreasing
    for k, fit in fits:
        sq_distances = distances(points, fit[["recency_z", "monetary_z"]].to_numpy())
        assert list(fit.customers) == list(
            np.bincount(sq_distances.argmin(axis=1), minlength=k)
        )
        assert list(fit.inertia) == pytest.approx([sq_distances.min(axis=1).sum()] * k)
        assert fit.inertia.iloc[0] <= 1.1 * compute_best_inertia(points, k)


def test_segments_converge_and_are_named_by_cluster_means(spark, data):
    customers = (
        queries.kmeans_segments(spark, data).toPandas().astype({"monetary": float})
    )
    points = standardize_features(customers)
    labels = customers.cluster_id.to_numpy()
    sq_distances = distances(
        points, np.array([points[labels == n].mean(axis=0) for n in range(4)])
    )
    assert np.mean(sq_distances.argmin(axis=1) == labels) >= 0.99
    assert sq_distances[
        np.arange(len(labels)), labels
    ].sum() <= 1.05 * compute_best_inertia(points, 4)

    means = customers.groupby("segment")[["recency", "monetary"]].mean()
    assert means.monetary.idxmax() == VIP
    assert list(means.drop(VIP).sort_values("recency").index) == [ACTIVE, AT_RISK, LOST]


def test_refinement_matches_twenty_lloyd_iterations(spark, data):
    customers = queries.rfm_exploratory(spark, data).dropna().toPandas()
    points = standardize_features(customers)
    initial_labels = segment_by_rules(customers, 500, 180, 365)
    segment_names = np.unique(initial_labels)
    centroids = np.array(
        [points[initial_labels == name].mean(axis=0) for name in segment_names]
    )
    for _ in range(20):
        final_labels = segment_names[distances(points, centroids).argmin(axis=1)]
        centroids = moved(points, centroids)
    expected = [
        (*pair, count)
        for pair, count in Counter(zip(initial_labels, final_labels)).items()
    ]
    assert_rows_equal(queries.kmeans_refine_segments(spark, data).collect(), expected)


def test_fitted_thresholds_score_close_to_grid_search_optimum(spark, data):
    customers = queries.segment_threshold_fit(spark, data).toPandas()
    (fitted_thresholds,) = set(
        zip(customers.vip_monetary, customers.active_days, customers.at_risk_days)
    )
    customers = customers.astype({"monetary": float})
    cluster_labels = customers.cluster_segment.to_numpy(str)

    def compute_agreement(*thresholds):
        return np.mean(segment_by_rules(customers, *thresholds) == cluster_labels)

    days = np.unique(np.quantile(customers.recency, np.linspace(0, 1, 25)))
    amounts = np.quantile(customers.monetary, np.linspace(0.7, 1, 20))
    best_grid_score = max(
        compute_agreement(vip, *limits)
        for vip in amounts
        for limits in combinations(days, 2)
    )
    assert list(customers.rule_segment) == list(
        segment_by_rules(customers, *fitted_thresholds)
    )
    assert compute_agreement(*fitted_thresholds) >= max(
        best_grid_score - 0.02, compute_agreement(500, 180, 365)
    )


def test_cluster_count_does_not_exceed_distinct_points(spark):
    clusters = make_customer_clusters(spark, [(1, 5), (2, 5), (3, 5), (None, 7)] * 4)
    fits = clusters.fit(range(2, 6))
    assert list(fits) == [2, 3]
    assert fits[3].inertia == pytest.approx(0)
    assert clusters.segments(fits).isEmpty()


@pytest.mark.parametrize("monetary", [12.12, 63.98])
def test_constant_feature_is_standardized_to_zero(spark, monetary):
    customers_df = make_customer_clusters(
        spark, [(recency, monetary) for recency in range(27)]
    ).customers
    assert {row.monetary_z for row in customers_df.collect()} == {0}


def test_extreme_outlier_does_not_collapse_other_clusters(spark):
    clusters = make_customer_clusters(
        spark, [(1, 0.01), (1, 0.02), (1, 0.03)] * 50 + [(1, 10**12)]
    )
    sizes = Counter(row.segment for row in clusters.segments().collect())
    assert sizes == {VIP: 1, ACTIVE: 50, AT_RISK: 50, LOST: 50}


@pytest.mark.parametrize(
    "query",
    [
        queries.kmeans_elbow,
        queries.kmeans_cluster_summary,
        queries.kmeans_refine_segments,
        queries.segment_threshold_fit,
        queries.segment_model_scoring,
    ],
)
def test_empty_input_returns_no_clusters(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_study_summary_matches_output_tables(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    summary = (
        run_study(Staging.open(spark, odd_dir), warehouse)
        .toPandas()
        .set_index("segment")
    )
    assert set(summary.index) == set(SEGMENTS)
    for segment, members in (
        warehouse.read("study_segments").toPandas().groupby("segment")
    ):
        means = members[["recency", "frequency", "monetary"]].astype(float).mean()
        assert list(summary.loc[segment]) == pytest.approx(
            [len(members), *means], abs=0.051
        )

    expected_counts = {
        "profile": 25,
        "coverage": 1,
        "rfm_statistics": 3,
        "rfm_histograms": 130,
        "elbow": 54,
    }
    expected_counts |= {"segment_counts": 4, "segment_sample": summary.customers.sum()}
    assert {
        name: warehouse.read(f"study_{name}").count() for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize("few_tasks", [0, 64])
def test_all_initializations_converge_on_full_data_before_model_selection(
    spark, monkeypatch, few_tasks
):
    pass_results = []
    original_lloyd_pass = kmeans.lloyd_pass

    def record_lloyd_pass(*args):
        pass_results.append(original_lloyd_pass(*args))
        return pass_results[-1]

    monkeypatch.setattr(kmeans, "lloyd_pass", record_lloyd_pass)
    monkeypatch.setattr(kmeans, "_FEW_TASKS", few_tasks)
    points = np.random.default_rng(1).integers(1, 500, (80, 2)).tolist()
    best_fit = make_customer_clusters(spark, points).fit([4])[4]
    scaled_points = (points - np.mean(points, axis=0)) / np.std(points, axis=0)
    inertias = []
    for initial_fit in pass_results[0]:
        centroids = initial_fit.centres
        for _ in range(100):
            centroids = moved(scaled_points, centroids)
        inertias.append(distances(scaled_points, centroids).min(axis=1).sum())
    assert len(inertias) == 10 and best_fit.inertia == pytest.approx(min(inertias))


def test_logs_warning_when_kmeans_does_not_converge(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    assert make_customer_clusters(spark, [(n, n * n) for n in range(200)]).fit([4])
    assert "had not settled" in caplog.text


def test_exact_ties_are_rounded_half_even(spark):
    rounded = {
        "100.15": 100.2,
        "100.25": 100.2,
        "100.85": 100.8,
        "-0.35": -0.4,
        "100.26": 100.3,
    }
    rows = [
        (value, days, 1, to_decimal(value)) for value in rounded for days in (1, 2, 2)
    ]
    segments_df = spark.createDataFrame(
        rows, RFM_SCHEMA.replace("customer_unique_id", "segment")
    )
    expected = sorted((value, 3, 1.7, 1.0, mean) for value, mean in rounded.items())
    assert collect_sorted_rows(summarize_clusters(segments_df)) == expected


def make_four_cluster_tables() -> dict[str, list[tuple]]:
    """Build raw tables with eight buyers in four clusters, well separated by purchase day and amount."""
    purchases = [(0, 10), (2, 10.3), (300, 10), (302, 10), (598, 10), (600, 10)]
    purchases += [(599, 900), (599, 902)]
    return {
        "raw_orders": [
            order(f"o{n}", f"c{n}", bought=day) for n, (day, _) in enumerate(purchases)
        ],
        "raw_customers": [make_customer(f"c{n}", f"u{n}") for n in range(9)],
        "raw_order_payments": [
            make_payment(f"o{n}", amount) for n, (_, amount) in enumerate(purchases)
        ],
    }


def test_summarizes_four_well_separated_clusters(spark, folder_of):
    assert collect_sorted_rows(
        queries.kmeans_cluster_summary(spark, folder_of(**make_four_cluster_tables()))
    ) == [
        (ACTIVE, 2, 2.0, 1.0, 10.0),
        (AT_RISK, 2, 300.0, 1.0, 10.0),
        (LOST, 2, 600.0, 1.0, 10.2),
        (VIP, 2, 2.0, 1.0, 901.0),
    ]


def test_saved_model_scores_updated_customers_with_training_scale(
    spark, folder_of, tmp_path
):
    tables = make_four_cluster_tables()
    train_rfm = queries.rfm_exploratory(spark, folder_of(**tables)).toPandas()
    train_std = train_rfm[["recency", "monetary"]].to_numpy(float).std(axis=0)
    tables["raw_order_payments"].append(make_payment("o8", 2000))
    updated_orders = [order("o8", "c8", bought=610), order("o0", "c0", "canceled")]
    tables["order_updates"] = [
        update(n, 611, row) for n, row in enumerate(updated_orders)
    ]

    scored_df = queries.segment_model_scoring(spark, folder_of(**tables), str(tmp_path))
    vip_distance, lost_distance = (
        float(np.hypot(*(delta / train_std))) for delta in ([1, 1099], [9, 0.15])
    )
    expected = [
        ("u8", 1, 2000, True, VIP, 2.0, 901.0, vip_distance),
        ("u1", 609, to_decimal(10.3), False, LOST, 600.0, 10.15, lost_distance),
    ]
    assert_rows_equal(
        scored_df.where("customer_unique_id IN ('u0', 'u1', 'u8')").collect(), expected
    )

    # A single order is not enough to fit clusters, so this run must use the saved model.
    rerun_dir = folder_of(**{**tables, "raw_orders": []})
    assert_rows_equal(
        queries.segment_model_scoring(spark, rerun_dir, str(tmp_path)).collect(),
        expected[:1],
    )
