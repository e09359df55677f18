"""Tests for the ML jobs, with predictive quality evaluated on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support import assert_same_rows, read_table, rows, run_sql
from tillroll import jobs

MODEL_JOBS = [
    jobs.predict_item_brand,
    jobs.predict_item_category,
    jobs.predict_receipt_rejection,
    jobs.score_receipt_anomalies,
    jobs.segment_users,
    jobs.recommend_brands,
]

PURCHASES_SQL = """
    SELECT DISTINCT user_id, brand_id, date_trunc('month', date_scanned) AS month
    FROM fact_receipt_items l
    JOIN fact_receipts r ON r._id = l.receipt_id JOIN dim_items i ON i._id = l.item_id
    WHERE user_id IS NOT NULL AND brand_id IS NOT NULL AND date_scanned IS NOT NULL"""

USER_FEATURES_SQL = """
    SELECT user_id,
        (SELECT max(date_scanned)::DATE FROM fact_receipts) - max(date_scanned)::DATE
            AS recency_days,
        count(*) AS receipt_count, coalesce(sum(total_spent), 0) AS total_spent
    FROM fact_receipts
    WHERE date_scanned IS NOT NULL AND user_id IN (SELECT _id FROM dim_users) GROUP BY user_id"""


@pytest.mark.parametrize("job", MODEL_JOBS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job, column, least_accuracy",
    [
        (jobs.predict_item_brand, "brand_id", 0.7),
        (jobs.predict_item_category, "category", 0.85),
    ],
)
def test_item_classifier_meets_min_accuracy_on_held_out_items(
    spark, large_sample_dir, job, column, least_accuracy
):
    items = job(spark, large_sample_dir).toPandas()
    labelled = items[items[column].fillna("") != ""]
    held_out = items[items.held_out]
    is_correct = held_out[column] == held_out[f"predicted_{column}"]

    assert len(items) == len(read_table(large_sample_dir, "dim_items"))
    assert (
        len(held_out)
        == labelled.held_out.sum()
        == pytest.approx(len(labelled) / 5, rel=0.1)
    )
    assert is_correct.mean() >= least_accuracy
    assert (
        held_out.confidence[is_correct].mean()
        > 2 * held_out.confidence[~is_correct].mean()
    )


def test_item_predictions_match_brute_force_scoring(spark, sample_dir):
    predictions = {
        row.item_id: row for row in jobs.predict_item_brand(spark, sample_dir).collect()
    }
    terms_by_item = {}
    label_counts_by_term = defaultdict(Counter)
    for item in read_table(sample_dir, "dim_items"):
        words = [
            word for word in (item["description"] or "").lower().split(" ") if word
        ]
        terms_by_item[item["_id"]] = {*words, *zip(words, words[1:])}
        if item["brand_id"] and not predictions[item["_id"]].held_out:
            for term in terms_by_item[item["_id"]]:
                label_counts_by_term[term][item["brand_id"]] += 1
    for item_id, item_terms in terms_by_item.items():
        scores = Counter()
        for label_counts in (label_counts_by_term[term] for term in item_terms):
            smoothed_total = label_counts.total() + 1
            scores.update(
                {
                    label: -np.log1p(-((n / smoothed_total) ** 2))
                    for label, n in label_counts.items()
                }
            )
        max_score = max(scores.values(), default=0)
        assert scores[predictions[item_id].predicted_brand_id] == pytest.approx(
            max_score, abs=1e-6
        )


def test_edge_case_items_are_assigned_labels_from_training_set(spark, awkward_dir):
    items = jobs.predict_item_category(spark, awkward_dir).toPandas()
    assert set(items.predicted_category) <= set(items[~items.held_out].category) - {
        None,
        "",
    }
    assert items.confidence.between(0, 1).all()


def test_held_out_labels_do_not_leak_and_case_and_whitespace_are_ignored(
    spark, make_data
):
    items = [
        {"_id": f"i{n}", "description": f"word{n} tea", "brand_id": f"b{n}"}
        for n in range(60)
    ]
    unlabelled_variants = [
        {"_id": f"t{n}", "description": f" WORD{n}   Tea "} for n in range(60)
    ]
    data_dir = make_data(dim_items=items + unlabelled_variants)
    predictions = (
        jobs.predict_item_brand(spark, data_dir).toPandas().set_index("item_id")
    )

    assert predictions.held_out.any()
    assert not set(predictions[predictions.held_out].brand_id) & set(
        predictions.predicted_brand_id
    )
    for n in range(60):
        assert (
            predictions.predicted_brand_id[f"t{n}"]
            == predictions.predicted_brand_id[f"i{n}"]
        )


def test_predictions_are_null_without_training_data(spark, make_data):
    data_dir = make_data(
        dim_items=[{"_id": "i", "description": "tea"}],
        fact_receipts=[
            {"_id": f"r{n}", "rewards_receipt_status": "FINISHED"} for n in range(9)
        ],
    )
    (item,) = jobs.predict_item_brand(spark, data_dir).collect()
    assert (item.held_out, item.predicted_brand_id, item.confidence) == (
        False,
        None,
        None,
    )
    scored_receipts = jobs.predict_receipt_rejection(spark, data_dir).collect()
    assert [receipt.rejection_probability for receipt in scored_receipts] == [None] * 9


def test_rejection_model_meets_min_roc_auc(spark, large_sample_dir):
    receipts = jobs.predict_receipt_rejection(spark, large_sample_dir).toPandas()
    held_out = receipts[receipts.held_out]
    is_rejected = held_out.rejected.astype(bool)
    mean_rank = held_out.rejection_probability.rank()[is_rejected].mean()
    area_under_roc = (mean_rank - (is_rejected.sum() + 1) / 2) / (~is_rejected).sum()

    assert len(receipts) == len(read_table(large_sample_dir, "fact_receipts"))
    assert held_out.rejected.notna().all()
    assert area_under_roc >= 0.78


def test_all_edge_case_receipts_are_scored(spark, awkward_dir):
    receipt_count = len(read_table(awkward_dir, "fact_receipts"))
    rejection_scores = jobs.predict_receipt_rejection(spark, awkward_dir).toPandas()
    anomalies = (
        jobs.score_receipt_anomalies(spark, awkward_dir).sort("anomaly_rank").toPandas()
    )

    assert rejection_scores.rejection_probability.between(0, 1).sum() == receipt_count
    assert list(anomalies.anomaly_rank) == list(range(1, receipt_count + 1))
    assert anomalies.anomaly_score.is_monotonic_decreasing


def test_injected_anomalies_rank_highest_with_expected_reason(spark, make_data):
    scan_date = datetime(2024, 5, 1)
    price = Decimal("5.00")
    receipts = {
        f"r{n}": {
            "_id": f"r{n}",
            "date_scanned": scan_date,
            "purchase_date": scan_date - timedelta(days=n % 3),
            "total_spent": price,
            "points_earned": price,
            "purchased_item_count": 1,
        }
        for n in range(300)
    }
    receipts["r1"]["purchase_date"] = scan_date - timedelta(days=1200)
    receipts["r2"]["points_earned"] = Decimal("90000.00")
    receipts["r3"]["purchased_item_count"] = 700
    line_defaults = {"final_price": price, "item_price": price, "quantity_purchased": 1}
    lines = [
        {"_id": f"l{receipt_id}", "receipt_id": receipt_id, **line_defaults}
        for receipt_id in receipts
    ]
    data_dir = make_data(
        fact_receipts=list(receipts.values()), fact_receipt_items=lines
    )

    top_anomalies = (
        jobs.score_receipt_anomalies(spark, data_dir)
        .where("anomaly_rank <= 3")
        .collect()
    )
    assert {receipt.receipt_id: receipt.main_reason for receipt in top_anomalies} == {
        "r1": "scan_lag",
        "r2": "points_against_total",
        "r3": "count_against_lines",
    }


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir", "awkward_dir"])
def test_segments_cluster_users_with_similar_features(spark, request, data):
    data_dir = request.getfixturevalue(data)
    segments_df = jobs.segment_users(spark, data_dir)
    assert_same_rows(
        rows(segments_df.drop("segment")), run_sql(data_dir, USER_FEATURES_SQL)
    )

    users = segments_df.toPandas()
    log_features = np.log1p(
        users[["recency_days", "receipt_count", "total_spent"]].astype(float).clip(0)
    )
    scaled_features = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).fillna(0)
    centroids = scaled_features.groupby(users.segment).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    unexplained_variance_ratio = (
        squared_distances[users.index, users.segment].sum()
        / (scaled_features.values**2).sum()
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert unexplained_variance_ratio <= 0.4


def test_segmentation_handles_single_user(spark, make_data):
    receipt = {"_id": "r", "user_id": "u", "date_scanned": datetime(2024, 5, 1)}
    data_dir = make_data(dim_users=[{"_id": "u"}], fact_receipts=[receipt])
    assert jobs.segment_users(spark, data_dir).collect() == [("u", 0, 1, 0, 0)]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_recommends_top_five_unpurchased_brands_in_score_order(spark, request, data):
    for recommendations, candidates, _ in collect_recommendations(
        spark, request.getfixturevalue(data)
    ):
        scores = [rec.score for rec in recommendations]
        assert [rec.place for rec in recommendations] == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert len({rec.brand_id for rec in recommendations} & set(candidates)) == len(
            recommendations
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


@pytest.mark.parametrize("data", ["sample_dir", "large_sample_dir"])
def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(
    spark, request, data
):
    hits = baseline_hits = 0
    for recommendations, candidates, held_out_brands in collect_recommendations(
        spark, request.getfixturevalue(data)
    ):
        hits += any(rec.brand_id in held_out_brands for rec in recommendations)
        baseline_hits += any(brand in held_out_brands for brand in candidates[:5])
    assert hits >= 0.9 * baseline_hits


def collect_recommendations(spark, data_dir):
    """Yield each user's recommendations, candidate brands and held-out brands.

    The latest month is held out. Candidates are brands the user had not purchased before that
    month, sorted by descending popularity.
    """
    purchases = run_sql(data_dir, PURCHASES_SQL)
    latest_month = max(purchase["month"] for purchase in purchases)
    train_brands = defaultdict(set)
    held_out_brands = defaultdict(set)
    recommendations = defaultdict(list)
    for purchase in purchases:
        split = held_out_brands if purchase["month"] == latest_month else train_brands
        split[purchase["user_id"]].add(purchase["brand_id"])
    for rec in jobs.recommend_brands(spark, data_dir).orderBy("place").collect():
        recommendations[rec.user_id].append(rec)
    buyer_counts = Counter(
        sorted(brand for brands in train_brands.values() for brand in brands)
    )

    assert recommendations.keys() <= train_brands.keys()
    for user_id, purchased_brands in train_brands.items():
        candidates = [
            brand
            for brand, _ in buyer_counts.most_common()
            if brand not in purchased_brands
        ]
        yield recommendations[user_id], candidates, held_out_brands[user_id]
