"""Checks for business rules that cleansing doesn't enforce, since it only validates keys."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from smeltery.functions.measures import finite_or_null
from smeltery.schemas import (
    CUSTOMERS,
    DELIVERED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASE_TIME,
)

# Valid values of order_status.
ORDER_STATUSES = (
    "created",
    "approved",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)


def count_violations(
    table_name: str, df: DataFrame, **violation_conditions: Column
) -> DataFrame:
    """Count the rows that violate each named rule. All rules are checked in one pass."""
    counts = [
        count_if(condition).alias(rule)
        for rule, condition in violation_conditions.items()
    ]
    return (
        df.agg(count("*").alias("checked_rows"), *counts)
        .unpivot(
            "checked_rows", list(violation_conditions), "rule_name", "violating_rows"
        )
        .select(
            lit(table_name).alias("table_name"),
            "rule_name",
            "checked_rows",
            "violating_rows",
        )
    )


def silver_violations(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count violations of the marketplace's business rules in the four silver tables."""
    status = col("order_status")
    purchased_at = col(PURCHASE_TIME)
    delivered_at = col(DELIVERED_AT)
    reports = [
        count_violations(
            ORDERS.name,
            orders,
            approved_before_purchase=col("order_approved_at") < purchased_at,
            delivered_before_purchase=delivered_at < purchased_at,
            delivered_without_date=(status == "delivered") & delivered_at.isNull(),
            unknown_status=status.isNull() | ~status.isin(*ORDER_STATUSES),
        ),
        count_violations(
            ORDER_ITEMS.name,
            items,
            no_product=isnull("product_id"),
            no_price=finite_or_null("price").isNull(),
            price_not_positive=col("price") <= 0,
            negative_freight=col("freight_value") < 0,
        ),
        count_violations(
            CUSTOMERS.name,
            customers,
            no_buyer=isnull("customer_unique_id"),
            bad_zip_prefix=_violates_pattern("customer_zip_code_prefix", "[0-9]{5}"),
            bad_state=_violates_pattern("customer_state", "[A-Z]{2}"),
        ),
        count_violations(
            PRODUCTS.name,
            products,
            no_category=isnull("product_category_name"),
            weightless=col("product_weight_g") <= 0,
        ),
    ]
    return reduce(DataFrame.union, reports)


def _violates_pattern(col_name: str, pattern: str) -> Column:
    return isnull(col_name) | ~col(col_name).rlike(rf"\A{pattern}\z")
