"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from smeltery.functions.measures import finite_or_null
from smeltery.reports.buyers import BUYER_KEY, purchase_totals, with_recency
from smeltery.session import run_concurrently
from smeltery.tables.scratch import pinned

_MEASURES = ("recency_days", "order_count", "product_value")

# Grid cell width, in standard deviations.
_GRID_CELL_SIZE = 0.1

_NUM_INITIALIZATIONS = 4


def segment_buyers(
    facts: DataFrame, customers: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Assign each buyer a ``segment`` using k-means on the standardized ``ln(1 + x)`` of the RFM measures.

    Buyers are binned into a fine grid, and k-means runs on the weighted cells. The cost per iteration is
    thus independent of the number of buyers, making it cheap to try several initializations and keep the best.
    """
    buyers = with_recency(
        purchase_totals(facts, customers).filter(isnotnull(BUYER_KEY))
    )
    buyers = buyers.withColumn("product_value", greatest("product_value", lit(0.0)))
    buyers = buyers.select(BUYER_KEY, *_MEASURES)

    log_features = [
        log1p(coalesce(finite_or_null(name), lit(0.0))) for name in _MEASURES
    ]
    stats = buyers.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    scaled_features = [
        (value - (mean or 0.0)) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]

    cells = buyers.groupBy(
        *(floor(value / _GRID_CELL_SIZE) for value in scaled_features)
    ).agg(
        array_to_vector(array(*map(avg, scaled_features))).alias("features"),
        count("*").alias("buyers"),
    )
    with pinned(cells.select("features", "buyers"), "cells") as (cells, cell_count):
        if not cell_count:
            return buyers.withColumn("segment", lit(0))
        estimators = [
            KMeans(k=num_segments, weightCol="buyers", seed=seed, tol=1e-3)
            for seed in range(_NUM_INITIALIZATIONS)
        ]
        models = run_concurrently(
            facts.sparkSession,
            [partial(estimator.fit, cells) for estimator in estimators],
        )
    centroids = min(
        models, key=lambda model: model.summary.trainingCost
    ).clusterCenters()
    segment = _nearest_centroid(col("point"), centroids).alias("segment")
    return buyers.withColumn("point", array(*scaled_features)).select(
        *buyers.columns, segment
    )


def _nearest_centroid(point: Column, centroids: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centroid closest to ``point``."""
    candidates = []
    for index, centroid in enumerate(centroids):
        squared_distance = sum(
            F.pow(point[axis] - float(value), 2) for axis, value in enumerate(centroid)
        )
        candidates.append(
            struct(squared_distance.alias("distance"), lit(index).alias("number"))
        )
    return array_min(array(*candidates))["number"]
