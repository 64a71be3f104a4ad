"""Shared feature and training helpers for the linear models. Rows with missing features are never dropped."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    isnotnull,
    lit,
    trim,
    upper,
    when,
)

from smeltery.operators.joins import lookup_join
from smeltery.tables.scratch import materialize

# The target column. Rows with a null label are excluded from training.
LABEL = "label"

_ZIP_CODES = 100_000


def get_destination_features(customers: DataFrame) -> DataFrame:
    """Return each customer's normalized ``state`` and ``zone`` (the zip code scaled to [0, 1])."""
    zip_code = col("customer_zip_code_prefix").try_cast("int")
    return customers.select(
        "customer_id",
        upper(trim("customer_state")).alias("state"),
        when(zip_code.between(0, _ZIP_CODES), zip_code / _ZIP_CODES).alias("zone"),
    )


def with_state_mean(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the per-state mean of ``input_col``, computed over the training rows, as ``output_col``.

    Unlike one-hot encoding, mean encoding keeps the model size independent of the number of states.
    """
    state_means = (
        df.filter(isnotnull(LABEL))
        .groupBy("state")
        .agg(avg(input_col).alias(output_col))
    )
    return lookup_join(df, materialize(state_means, "state-means"), "state")


def fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    inputs: Sequence[Column],
) -> Column:
    """Fit ``estimator`` on the labelled rows and return its linear predictor as a column expression.

    Null inputs are imputed with 0 and flagged by a missing-value indicator with its own coefficient.
    The expression is null if there are no training rows.
    """
    features = [coalesce(value.cast("double"), lit(0.0)) for value in inputs]
    features += [value.isNull().cast("double") for value in inputs]
    vector = array_to_vector(array(*features)).alias("features")
    training_df = df.filter(isnotnull(LABEL)).select(LABEL, vector)
    if training_df.isEmpty():
        return lit(None).cast("double")

    model = estimator.fit(training_df)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
