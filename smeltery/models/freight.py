"""Freight cost prediction per item from package and destination features."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, log1p, when

from smeltery.functions.measures import finite_or_null
from smeltery.models.features import (
    LABEL,
    get_destination_features,
    fit_linear_score,
    with_state_mean,
)
from smeltery.schemas import PURCHASE_DATE
from smeltery.star import FACT_KEYS, join_star
from smeltery.tables.scratch import materialize

# Volumetric weight divisor that carriers use to price bulky packages.
_CM3_PER_KG = 6000


def predict_freight(
    facts: DataFrame, customers: DataFrame, products: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on purchases before ``cutoff_date`` and predict freight for those on or after it.

    The linear regression is solved in a single pass. Predictions are null if there are no training rows.
    """
    length, height, width = (
        col(f"product_{dimension}_cm") for dimension in ("length", "height", "width")
    )
    packages = products.select(
        "product_id",
        (col("product_weight_g") / 1000).alias("kg"),
        (length / _CM3_PER_KG * height * width).alias("bulk_kg"),
    )
    is_training = col(PURCHASE_DATE) < cutoff_date
    shipments = (
        join_star(facts, get_destination_features(customers), packages)
        .drop("customer_id", "product_id")
        .withColumn(LABEL, when(is_training, finite_or_null("freight_value")))
    )
    shipments = with_state_mean(
        materialize(shipments, "shipments"), LABEL, "state_freight"
    )

    chargeable_kg = greatest("kg", "bulk_kg")
    zone = col("zone")
    package_features = [
        col("kg"),
        col("bulk_kg"),
        chargeable_kg,
        log1p(finite_or_null("product_value")),
    ]
    distance_features = [zone, zone * chargeable_kg, col("state_freight")]
    estimator = LinearRegression(regParam=0.01, solver="normal")
    scored = shipments.withColumn(
        "freight",
        fit_linear_score(estimator, shipments, package_features + distance_features),
    )

    prediction = (
        when(col("freight") < 0, 0.0)
        .otherwise(col("freight"))
        .alias("predicted_freight")
    )
    return scored.filter(~is_training).select(*FACT_KEYS, "freight_value", prediction)
