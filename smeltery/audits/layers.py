"""Reconciliation checks from landing to the star schema, covering dropped, orphaned and stale rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from smeltery.functions.days import Day, calendar
from smeltery.functions.measures import total
from smeltery.functions.rows import first_reason
from smeltery.operators.dedup import drop_null_keys
from smeltery.operators.joins import lookup_join
from smeltery.plans.run_log import SILVER_ORDERS, filter_successful_attempts
from smeltery.schemas import (
    CUSTOMERS,
    LANDED_AT,
    ORDER_ITEMS,
    PRODUCTS,
    PURCHASE_DATE,
    Source,
)
from smeltery.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    is_valid_order,
    with_purchase_date,
)


def missing_order_days(
    landed: DataFrame, attempts: DataFrame, first_day: Day, last_day: Day
) -> DataFrame:
    """Find days in the range with no successful orders load or no landed order rows."""
    landed_per_day = (
        with_purchase_date(landed)
        .groupBy(PURCHASE_DATE)
        .agg(count("*").alias("landed_rows"))
    )
    loaded_days = filter_successful_attempts(attempts, SILVER_ORDERS).select(
        col("logical_date").alias(PURCHASE_DATE), lit(True).alias("loaded")
    )
    return (
        calendar(landed.sparkSession, first_day, last_day, PURCHASE_DATE)
        .join(landed_per_day, PURCHASE_DATE, "left")
        .join(loaded_days.distinct(), PURCHASE_DATE, "left")
        .fillna({"landed_rows": 0, "loaded": False})
        .filter((col("landed_rows") == 0) | ~col("loaded"))
    )


def reconcile_orders(
    landed: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Break down each purchase date's landed order rows into unusable, superseded and silver counts.

    ``fact_rows`` counts the items of that date's silver orders. Rows with a null date form one group.
    """
    landed_side = with_purchase_date(landed).select(
        PURCHASE_DATE, lit(1).alias("landed"), (~is_valid_order()).alias("unusable")
    )
    item_counts = items.groupBy("order_id").agg(count("*").alias("items"))
    silver_side = orders.join(item_counts, "order_id", "left").select(
        PURCHASE_DATE, lit(1).alias("silver"), "items"
    )
    landed_rows = count("landed")
    unusable_rows = count_if("unusable")
    silver_rows = count("silver")
    return (
        landed_side.unionByName(silver_side, allowMissingColumns=True)
        .groupBy(PURCHASE_DATE)
        .agg(
            landed_rows.alias("landed_rows"),
            unusable_rows.alias("unusable_rows"),
            (landed_rows - unusable_rows - silver_rows).alias("superseded_rows"),
            silver_rows.alias("silver_rows"),
            coalesce(F.sum("items"), lit(0)).alias("fact_rows"),
        )
    )


def unmatched_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders without items and items without an order, which the fact table's inner join drops."""
    item_totals = items.groupBy("order_id").agg(
        count("*").alias("item_count"), total("price").alias("product_value")
    )
    unmatched_reason = first_reason(
        order_without_items=isnull("item_count"),
        items_without_order=isnull(PURCHASE_DATE),
    )
    return (
        orders.join(item_totals, "order_id", "full_outer")
        .select(
            "order_id",
            unmatched_reason.alias("problem"),
            PURCHASE_DATE,
            coalesce("item_count", lit(0)).alias("item_count"),
            coalesce("product_value", lit(0.0)).alias("product_value"),
        )
        .filter(isnotnull("problem"))
    )


def ambiguous_fact_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find duplicate values of a candidate merge key and count the distinct amounts for each."""
    amounts = struct("product_value", "freight_value")
    return (
        drop_null_keys(facts, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("fact_rows"),
            count_distinct(amounts).alias("distinct_amounts"),
        )
        .filter(col("fact_rows") > 1)
    )


def orphan_keys(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find the fact table's customer and product ids with no dimension row, and sum the affected value."""

    def unpivot_keys(
        df: DataFrame, *dimensions: str, keep_cols: tuple[str, ...] = ()
    ) -> DataFrame:
        ids = [col(f"{dimension}_id").alias(dimension) for dimension in dimensions]
        return df.unpivot(list(keep_cols), ids, "dimension_name", "missing_id")

    dimension_keys = unpivot_keys(customers, "customer").union(
        unpivot_keys(products, "product")
    )
    return (
        unpivot_keys(facts, "customer", "product", keep_cols=("product_value",))
        .groupBy("dimension_name", "missing_id")
        .agg(
            count("*").alias("fact_rows"), total("product_value").alias("product_value")
        )
        .join(dimension_keys, ["dimension_name", "missing_id"], "left_anti")
    )


def stale_gold_rows(
    landed_orders: DataFrame,
    landed_items: DataFrame,
    landed_customers: DataFrame,
    landed_products: DataFrame,
) -> DataFrame:
    """Find keys that are missing from their source's latest export but that upserts leave in gold."""
    valid_orders = landed_orders.filter(is_valid_order()).select("order_id").distinct()
    stale_facts = lookup_join(
        _deleted_keys(landed_items, ORDER_ITEMS), valid_orders, "order_id", "left_semi"
    )
    tables = {
        FACT_SALES: stale_facts.withColumnRenamed("order_id", "row_id"),
        DIM_CUSTOMERS.name: _deleted_keys(landed_customers, CUSTOMERS).toDF(
            "row_id", "last_landed_at"
        ),
        DIM_PRODUCTS.name: _deleted_keys(landed_products, PRODUCTS).toDF(
            "row_id", "last_landed_at"
        ),
    }
    tagged_dfs = (df.withColumn("table_name", lit(name)) for name, df in tables.items())
    stale = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return stale.select("table_name", "row_id", "order_item_id", "last_landed_at")


def _deleted_keys(landed: DataFrame, source: Source) -> DataFrame:
    return (
        drop_null_keys(landed, source.keys)
        .groupBy(*source.keys)
        .agg(F.max(LANDED_AT).alias("last_landed_at"))
        .filter(col("last_landed_at") < landed.agg(F.max(LANDED_AT)).scalar())
    )
