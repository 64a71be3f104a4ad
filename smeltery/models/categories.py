"""Product category classification from listing attributes and physical measurements."""

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    log1p,
    pandas_udf,
    pmod,
    struct,
    try_divide,
    var_pop,
    xxhash64,
)

from smeltery.tables.scratch import materialize, pinned

MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Approximate number of categories sent to tasks at once. More categories require extra passes over the products.
CATEGORIES_PER_PASS = 1000

_LEAST_VARIANCE = 1e-3
_CHOICE = "struct<score: double, name: string>"


def suggest_categories(products: DataFrame, training: Column) -> DataFrame:
    """Train on the rows matching ``training`` and add a ``predicted_category`` to every product.

    The model is Gaussian naive Bayes on log-transformed measures, trained in a single aggregation.
    Variances are pooled across categories to keep rare ones stable, and missing measures are excluded
    from a product's score. The prediction is null only if no training row has a category.
    """
    log_features = [log1p(name) for name in MEASURES]
    category_stats = (
        products.where(training & isnotnull("product_category_name"))
        .groupBy(col("product_category_name").alias("name"))
        .agg(
            count("*").alias("products"),
            array(*map(avg, log_features)).alias("means"),
            array(*map(var_pop, log_features)).alias("variances"),
            array(*map(count, log_features)).alias("counts"),
        )
    )

    scored = products.withColumn("_best", lit(None).cast(_CHOICE))
    with pinned(category_stats, "categories") as (category_stats, num_categories):
        pooled_stats = category_stats.agg(
            _pooled_mean("means"), _pooled_mean("variances")
        ).first()
        num_passes = ceil(num_categories / CATEGORIES_PER_PASS)
        for pass_index in range(num_passes):
            candidates = category_stats.where(
                pmod(xxhash64("name"), num_passes) == pass_index
            ).collect()
            if candidates:
                prediction = _build_category_predictor(
                    sorted(candidates), pooled_stats
                )(struct(*log_features))
                scored = scored.withColumn("_best", greatest("_best", prediction))
            if pass_index < num_passes - 1:
                scored = materialize(scored, "scores")
    return scored.select(
        *products.columns, col("_best.name").alias("predicted_category")
    )


def _pooled_mean(name: str) -> Column:
    """Average a per-measure statistic across categories, weighted by their non-null counts."""
    values, counts = col(name), col("counts")
    means = [
        try_divide(F.sum(values[i] * counts[i]), F.sum(counts[i]))
        for i in range(len(MEASURES))
    ]
    return array(*(coalesce(mean, lit(0.0)) for mean in means)).alias(name)


def _build_category_predictor(
    categories: Sequence[Row], pooled_stats: Row
) -> Callable[[Column], Column]:
    """Build a pandas UDF that picks each product's highest-scoring category using two matrix multiplications."""
    means = np.array([category.means for category in categories], dtype=float)
    means = np.where(np.isnan(means), pooled_stats.means, means)
    weights = means / (np.array(pooled_stats.variances) + _LEAST_VARIANCE)
    names = np.array([category.name for category in categories], dtype=object)
    log_priors = np.log([category.products for category in categories])

    @pandas_udf(_CHOICE)
    def predict(log_features: pd.DataFrame) -> pd.DataFrame:
        values = log_features.fillna(0).to_numpy(float)
        not_null = log_features.notna().to_numpy(float)
        scores = log_priors + values @ weights.T - not_null @ (weights * means / 2).T
        return pd.DataFrame(
            {"score": scores.max(axis=1), "name": names[scores.argmax(axis=1)]}
        )

    return predict
