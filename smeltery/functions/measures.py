"""Sums and ratios of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

HALF_A_CENT = 0.005


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0.0))


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is too small for a meaningful ratio."""
    return when(denominator >= HALF_A_CENT, numerator / denominator)


def finite_or_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN and infinite values with null."""
    value = col(col_name).cast("double")
    return when(F.abs(value) < float("inf"), value)
