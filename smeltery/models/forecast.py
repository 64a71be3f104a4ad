"""Unit sales forecasts per category, based on a linear trend and weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    when,
)

from smeltery.operators.joins import lookup_join
from smeltery.schemas import PURCHASE_DATE
from smeltery.sources.inline import create_empty_df
from smeltery.tables.scratch import materialize

_WEEK = 7

# Fitted values below this threshold are negative or rounding noise, and are set to 0.
_MIN_FORECAST = 1e-6


def forecast_units(
    facts: DataFrame, dim_products: DataFrame, horizon_days: int = 14
) -> DataFrame:
    """Forecast each category's daily units from a linear trend with one intercept per weekday.

    The least-squares solution needs only eight sums per category, and days without sales contribute nothing
    to them, so one aggregation fits all categories. The result is empty if sales span less than two weeks.
    """
    daily_units = (
        lookup_join(facts, dim_products, "product_id")
        .groupBy("category", PURCHASE_DATE)
        .count()
    )
    daily_units = materialize(daily_units, "daily-units")
    first_day, last_day = daily_units.agg(
        F.min(PURCHASE_DATE), F.max(PURCHASE_DATE)
    ).first()
    num_days = (last_day - first_day).days + 1 if first_day else 0
    if num_days < 2 * _WEEK:
        return create_empty_df(
            facts.sparkSession,
            "category string, forecast_date date, forecast_items double",
        )

    # Days are indexed from the first sale. Each weekday's intercept is fitted at its mean day index.
    days_by_weekday = [range(weekday, num_days, _WEEK) for weekday in range(_WEEK)]
    midpoints = [(days[0] + days[-1]) / 2 for days in days_by_weekday]
    sum_of_squares = sum(
        (day - midpoint) ** 2
        for days, midpoint in zip(days_by_weekday, midpoints)
        for day in days
    )

    day, units = col("day"), col("count")
    weekday = day % _WEEK
    centred_day = day - lit(midpoints)[weekday]
    intercepts = [
        F.sum(when(weekday == days[0], units).otherwise(0)) / len(days)
        for days in days_by_weekday
    ]
    coefficients = (
        daily_units.withColumn("day", datediff(PURCHASE_DATE, lit(first_day)))
        .groupBy("category")
        .agg(
            array(*intercepts).alias("levels"),
            (F.sum(centred_day * units) / sum_of_squares).alias("trend"),
        )
    )

    forecast = col("levels")[weekday] + col("trend") * centred_day
    return coefficients.withColumn(
        "day", explode(sequence(lit(num_days), lit(num_days + horizon_days - 1)))
    ).select(
        "category",
        date_add(lit(first_day), day).alias("forecast_date"),
        when(forecast < _MIN_FORECAST, 0.0).otherwise(forecast).alias("forecast_items"),
    )
