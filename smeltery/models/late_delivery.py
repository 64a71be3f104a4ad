"""Prediction of the probability that an order misses its estimated delivery date."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, hour, log1p, when

from smeltery.models.features import (
    LABEL,
    get_destination_features,
    fit_linear_score,
    with_state_mean,
)
from smeltery.operators.joins import lookup_join
from smeltery.reports.delivery import days_after_purchase, was_late
from smeltery.schemas import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASE_DATE,
    PURCHASE_TIME,
)
from smeltery.tables.scratch import materialize


def predict_late_delivery(
    orders: DataFrame, customers: DataFrame, cutoff_date: date
) -> DataFrame:
    """Train on orders purchased before ``cutoff_date`` and predict late delivery for those on or after it.

    The main signal is the estimated lead time relative to the average lead time in the customer's state.
    Both are features of a logistic regression. Probabilities are null if there are no training rows.
    """
    is_training = col(PURCHASE_DATE) < cutoff_date
    lead_times = orders.select(
        "order_id",
        "customer_id",
        PURCHASE_DATE,
        was_late().alias("was_late"),
        when(is_training, was_late().cast("double")).alias(LABEL),
        hour(PURCHASE_TIME).alias("purchase_hour"),
        log1p(days_after_purchase(ESTIMATED_DELIVERY_AT)).alias("promised_wait"),
        log1p(days_after_purchase(DELIVERED_AT)).alias("actual_wait"),
    )
    lead_times = materialize(
        lookup_join(
            lead_times, get_destination_features(customers), "customer_id"
        ).drop("customer_id"),
        "waits",
    )
    lead_times = with_state_mean(lead_times, "actual_wait", "usual_wait")

    estimator = LogisticRegression(
        family="binomial", regParam=1e-4, tol=1e-4, maxIter=25
    )
    features = [
        col(name) for name in ("promised_wait", "usual_wait", "zone", "purchase_hour")
    ]
    probability = 1 / (1 + exp(-fit_linear_score(estimator, lead_times, features)))
    return lead_times.filter(~is_training).select(
        "order_id", "was_late", probability.alias("late_probability")
    )
