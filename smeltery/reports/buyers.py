"""Buyer reports. A buyer is a unique person who may have a different customer ID on each order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    months_between,
    xxhash64,
)

from smeltery.functions.days import month_start
from smeltery.functions.measures import total
from smeltery.operators.joins import lookup_join
from smeltery.schemas import PURCHASE_DATE
from smeltery.tables.scratch import materialize

BUYER_KEY = "customer_unique_id"

# A HyperLogLog (HLL) sketch with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def with_buyer(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the buyer ID to each fact row, or null if the customer is unmatched or has no buyer ID."""
    return lookup_join(facts, customers.select("customer_id", BUYER_KEY), "customer_id")


def purchase_totals(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate first and last purchase dates, order count and spend per buyer.

    Facts without a buyer are grouped into one row with a null key.
    """
    customer_totals = facts.groupBy("customer_id").agg(
        F.min(PURCHASE_DATE).alias("first_day"),
        F.max(PURCHASE_DATE).alias("last_day"),
        count_distinct("order_id").alias("order_count"),
        total("product_value").alias("product_value"),
        total("freight_value").alias("freight_value"),
    )
    # Each order has one customer ID, so summing the distinct counts per buyer does not double count.
    return (
        customer_totals.join(
            customers.select("customer_id", BUYER_KEY), "customer_id", "left"
        )
        .groupBy(BUYER_KEY)
        .agg(
            F.min("first_day").alias("first_purchase_date"),
            F.max("last_day").alias("last_purchase_date"),
            *(
                F.sum(name).alias(name)
                for name in ("order_count", "product_value", "freight_value")
            ),
        )
    )


def with_recency(totals: DataFrame) -> DataFrame:
    """Add ``recency_days``, the days from each row's last purchase to the latest purchase overall."""
    totals = materialize(totals, "buyers")
    max_purchase_date = totals.agg(F.max("last_purchase_date")).scalar()
    return totals.withColumn(
        "recency_days", datediff(max_purchase_date, "last_purchase_date")
    )


def buyer_value(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per buyer, including freight."""
    return (
        with_recency(purchase_totals(facts, customers))
        .filter(isnotnull(BUYER_KEY))
        .select(
            BUYER_KEY,
            "first_purchase_date",
            "last_purchase_date",
            "recency_days",
            "order_count",
            (col("product_value") + col("freight_value")).alias("total_value"),
        )
    )


def cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    # collect_set deduplicates months, so a buyer counts once per month regardless of purchase volume.
    active_months = (
        facts.groupBy("customer_id")
        .agg(collect_set(month_start(PURCHASE_DATE)).alias("months"))
        .join(customers.filter(isnotnull(BUYER_KEY)), "customer_id")
        .select(BUYER_KEY, explode("months").alias("month"))
        .groupBy(BUYER_KEY)
        .agg(collect_set("month").alias("months"))
        .select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
    )
    months_later = (
        months_between("month", "cohort_month").cast("int").alias("months_later")
    )
    return (
        active_months.groupBy("cohort_month", months_later)
        .agg(count("*").alias("active_buyers"))
        .withColumn(
            "cohort_buyers",
            F.max("active_buyers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_buyers") / col("cohort_buyers"))
    )


def buyers_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count orders and estimate distinct buyers per state and month. A null month marks the state total.

    Totals are computed by merging the monthly HLL sketches, which avoids shuffling buyer IDs to count them.
    """
    buyers = customers.filter(isnotnull(BUYER_KEY)).withColumnRenamed(
        "customer_state", "state"
    )
    return (
        lookup_join(
            orders,
            buyers.select("customer_id", BUYER_KEY, "state"),
            "customer_id",
            "inner",
        )
        .groupBy("state", month_start(PURCHASE_DATE).alias("purchase_month"))
        .agg(
            count("*").alias("orders"),
            # Hash first because the sketch ignores empty strings, which are valid IDs.
            hll_sketch_agg(xxhash64(BUYER_KEY), _SKETCH_BITS).alias("buyers"),
        )
        .groupingSets(
            [["state", "purchase_month"], ["state"]], "state", "purchase_month"
        )
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )
