"""Reports on delivery times and late-delivery rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, try_divide, when

from smeltery.functions.days import month_start
from smeltery.operators.joins import lookup_join
from smeltery.schemas import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASE_DATE,
    PURCHASE_TIME,
)


def days_after_purchase(timestamp_col: str) -> Column:
    """Return the number of calendar days from the purchase date to ``timestamp_col``."""
    return datediff(col(timestamp_col).cast("date"), PURCHASE_DATE)


def was_late() -> Column:
    """Return whether an order was delivered after its estimated date, or null if either date is null."""
    return col(DELIVERED_AT).cast("date") > col(ESTIMATED_DELIVERY_AT).cast("date")


def delivery_times_by_state(orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Compute mean, median and p90 delivery days and the late-delivery rate per state and month.

    Percentiles are exact and are computed from a histogram of whole days to avoid sorting the orders.
    """
    group_cols = ["state", "purchase_month"]
    delivered_orders = orders.filter(col(DELIVERED_AT) >= col(PURCHASE_TIME)).select(
        "customer_id",
        month_start(PURCHASE_DATE).alias("purchase_month"),
        days_after_purchase(DELIVERED_AT).alias("days"),
        was_late().alias("late"),
    )
    histogram = (
        lookup_join(delivered_orders, dim_customers, "customer_id")
        .groupBy(*group_cols, "days")
        .agg(
            count("*").alias("orders"),
            count("late").alias("promised"),
            count_if("late").alias("late"),
        )
        .withColumn(
            "up_to_here",
            F.sum("orders").over(Window.partitionBy(*group_cols).orderBy("days")),
        )
        .withColumn("in_group", F.sum("orders").over(Window.partitionBy(*group_cols)))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("up_to_here") * 100 >= col("in_group") * percent, col("days"))
        )

    return histogram.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count"),
        (F.sum(col("days") * col("orders")) / F.sum("orders")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        try_divide(F.sum("late"), F.sum("promised")).alias("late_share"),
    )
