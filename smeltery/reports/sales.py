"""Sales reports by day, order, location and category. Null amounts are treated as 0."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnull,
    lit,
    lower,
    sequence,
    trim,
    upper,
)

from smeltery.functions.days import month_start
from smeltery.functions.measures import share, total
from smeltery.schemas import PURCHASE_DATE
from smeltery.star import join_star
from smeltery.tables.scratch import materialize

_TRAILING_DAYS = 7


def _item_aggregates() -> list[Column]:
    return [
        count("*").alias("item_count"),
        total("product_value").alias("product_value"),
        total("freight_value").alias("freight_value"),
    ]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def daily_sales(facts: DataFrame) -> DataFrame:
    """Compute totals and trailing 7-day revenue for every date from the first sale to the last."""
    day = col(PURCHASE_DATE)
    daily_totals = facts.groupBy(day).agg(
        count_distinct("order_id").alias("order_count"), *_item_aggregates()
    )
    daily_totals = materialize(daily_totals, "days")

    trailing_totals = (
        daily_totals.withColumn(
            PURCHASE_DATE, explode(sequence(day, day + (_TRAILING_DAYS - 1)))
        )
        .groupBy(day)
        .agg(F.sum("product_value").alias("trailing_value"))
    )
    all_dates = (
        daily_totals.agg(sequence(F.min(day), F.max(day)).alias("span"))
        .select(explode("span").alias(PURCHASE_DATE))
        .join(daily_totals, PURCHASE_DATE, "left")
        .join(trailing_totals, PURCHASE_DATE, "left")
    )
    return all_dates.withColumns(
        {name: coalesce(name, lit(0)) for name in all_dates.columns[1:]}
    )


def order_totals(facts: DataFrame) -> DataFrame:
    """Aggregate facts to one row per order, with item counts and total amounts."""
    item_count, product_value, freight_value = _item_aggregates()
    return facts.groupBy("order_id", "customer_id", PURCHASE_DATE).agg(
        item_count,
        count_distinct("product_id").alias("product_count"),
        product_value,
        freight_value,
        (total("product_value") + total("freight_value")).alias("order_value"),
        count_if(isnull("product_value")).alias("unpriced_items"),
    )


def sales_cube(
    facts: DataFrame, dim_customers: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Aggregate sales by month, state and category, including all subtotals.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for state and 1 for category.

    An order has one month and one state, so order counts are additive across both. Distinct orders are
    therefore counted at only two levels, with and without category, and the other six are rolled up from
    those small aggregates.
    """
    sales = join_star(facts, dim_customers, dim_products)
    additive_dims = ["purchase_month", "state"]
    base_aggregates = (
        sales.withColumn("purchase_month", month_start(PURCHASE_DATE))
        .groupingSets(
            [[*additive_dims, "category"], additive_dims], *additive_dims, "category"
        )
        .agg(
            grouping("category").alias("all_categories"),
            count_distinct("order_id").alias("order_count"),
            *_item_aggregates(),
        )
    )

    category_cols = ["category", "all_categories"]
    measures = ["order_count", "item_count", "product_value", "freight_value"]
    grouping_id = (
        4 * grouping("purchase_month") + 2 * grouping("state") + col("all_categories")
    )
    grouping_sets = [
        [*dims, *category_cols]
        for dims in (additive_dims, ["purchase_month"], ["state"], [])
    ]
    return (
        base_aggregates.groupingSets(grouping_sets, *additive_dims, *category_cols)
        .agg(grouping_id.cast("int").alias("total_level"), *_sum_columns(*measures))
        .select("total_level", *additive_dims, "category", *measures)
    )


def freight_share_by_city(facts: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Compute freight as a share of total spend per city. Location names are trimmed and case-normalized."""
    state = upper(trim("state")).alias("state")
    city = lower(trim("city")).alias("city")
    freight_value = col("freight_value")
    product_value = col("product_value")
    return (
        facts.groupBy("customer_id")
        .agg(*_item_aggregates())
        .join(dim_customers, "customer_id", "left")
        .groupBy(state, city)
        .agg(*_sum_columns("item_count", "product_value", "freight_value"))
        .withColumn(
            "freight_share", share(freight_value, product_value + freight_value)
        )
    )
