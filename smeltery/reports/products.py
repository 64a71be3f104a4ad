"""Product reports: revenue, price distribution and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnan,
    isnotnull,
    percentile_approx,
    row_number,
)

from smeltery.functions.measures import share, total
from smeltery.operators.components import connected_components
from smeltery.operators.joins import lookup_join
from smeltery.operators.pairs import find_cooccurring_pairs
from smeltery.operators.ranking import with_running_total
from smeltery.tables.scratch import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _product_sales(facts: DataFrame) -> DataFrame:
    return (
        facts.filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            count("*").alias("item_count"),
            F.round(total("product_value"), 2).alias("product_value"),
        )
    )


def top_products_per_category(
    facts: DataFrame, dim_products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N products by revenue in each category, breaking ties by lowest product ID.

    Spark applies the limit within each task before the shuffle, so a large category is never shuffled in full.
    """
    revenue_window = Window.partitionBy("category").orderBy(
        desc("product_value"), "product_id"
    )
    return (
        _product_sales(facts)
        .join(dim_products, "product_id", "left")
        .withColumn("sales_rank", row_number().over(revenue_window))
        .filter(col("sales_rank") <= top_n)
        .select("category", "sales_rank", "product_id", "item_count", "product_value")
    )


def product_revenue_share(facts: DataFrame) -> DataFrame:
    """Rank all products by revenue and compute their cumulative share of total revenue."""
    # Sum whole cents to avoid rounding error, so the final cumulative share is exactly 1.
    sales = _product_sales(facts).withColumn(
        "cents", F.round(col("product_value") * 100)
    )
    return with_running_total(
        sales, [desc("product_value"), "product_id"], "cents"
    ).select(
        "product_id",
        "product_value",
        col("position").alias("sales_rank"),
        share(col("running_total") / 100, col("grand_total") / 100).alias(
            "cumulative_share"
        ),
    )


def price_quantiles(items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 item prices for each category."""
    priced_items = items.filter(isnotnull("price") & ~isnan("price"))
    approx_quantiles = percentile_approx(
        "price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup_join(priced_items, dim_products, "product_id")
        .groupBy("category")
        .agg(
            count("*").alias("item_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )


def bought_together(items: DataFrame, min_percent: int = 0) -> DataFrame:
    """Find product pairs that co-occur in at least two orders and ``min_percent`` of each product's orders.

    A ``lift`` of 1 means the pair co-occurs as often as expected by chance.
    """
    baskets = (
        items.filter(isnotnull("product_id"))
        .select("order_id", "product_id")
        .distinct()
    )
    baskets = materialize(baskets, "baskets")
    basket_count = baskets.agg(count_distinct("order_id").cast("double")).scalar()
    return find_cooccurring_pairs(
        baskets, "order_id", "product_id", min_percent=min_percent
    ).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("groups_a").alias("orders_a"),
        col("groups_b").alias("orders_b"),
        (basket_count * col("shared") / col("groups_a") / col("groups_b")).alias(
            "lift"
        ),
    )


def product_families(items: DataFrame, min_percent: int = 5) -> DataFrame:
    """Group linked products into connected components, each identified by its lowest product ID.

    Two products are linked if they co-occur in at least two orders and ``min_percent`` of each one's orders.
    """
    return connected_components(
        bought_together(items, min_percent), "product_a", "product_b"
    ).select(
        col("node").alias("product_id"),
        col("component").alias("family_id"),
        col("size").alias("family_size"),
    )
