"""Evaluate each model on held-out data against a simple baseline."""

import numpy as np

from smeltery.queries import models, models_sql
from tests.comparing import collect_sorted_rows, run_sql


def test_freight_mae_beats_median_baseline(spark, sample_dir):
    result = models.freight_model(spark, sample_dir).toArrow().to_pandas()
    [(median,)] = collect_sorted_rows(
        run_sql(models_sql.EARLIER_MEDIAN_FREIGHT, sample_dir)
    )
    mae = (result.predicted_freight - result.freight_value).abs().mean()
    assert mae <= 0.6 * (median - result.freight_value).abs().mean()


def test_late_delivery_roc_auc_meets_threshold(spark, sample_dir):
    result = (
        models.late_delivery_model(spark, sample_dir).dropna().toArrow().to_pandas()
    )
    scores = result.late_probability.to_numpy()
    was_late = result.was_late.to_numpy()
    late_scores = scores[was_late]
    on_time_scores = scores[~was_late]
    roc_auc = (1 + np.sign(late_scores[:, None] - on_time_scores).mean()) / 2
    assert roc_auc >= 0.72


def test_category_accuracy_is_at_least_twice_majority_class_baseline(spark, sample_dir):
    result = models.category_imputation(spark, sample_dir).toArrow().to_pandas()
    train, test = (result[result.split_name == name] for name in ("train", "test"))
    accuracy = (test.predicted_category == test.category).mean()
    assert accuracy >= 2 * (test.category == train.category.mode()[0]).mean()


def test_segments_are_compact_and_assign_buyers_to_nearest_centroid(spark, sample_dir):
    result = models.buyer_segments(spark, sample_dir).toArrow().to_pandas()
    log_rfm = np.log1p(
        result[["recency_days", "order_count", "product_value"]].to_numpy(float)
    )
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    segments = result.segment.to_numpy()
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.36 * (features**2).sum()


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, large_dir):
    held_out_purchases = set(
        collect_sorted_rows(run_sql(models_sql.LATER_PURCHASES, large_dir))
    )

    def count_buyers_with_hits(recommendations):
        hits = held_out_purchases.intersection(
            collect_sorted_rows(recommendations, "customer_unique_id", "product_id")
        )
        return len({buyer for buyer, _ in hits})

    best_sellers = run_sql(models_sql.BEST_SELLERS_FOR_RETURNING_BUYERS, large_dir)
    assert (
        count_buyers_with_hits(models.product_recommendations(spark, large_dir))
        >= 1.15 * count_buyers_with_hits(best_sellers)
        > 0
    )
