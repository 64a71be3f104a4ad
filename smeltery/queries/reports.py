"""Business reports over the star schema derived from the archive."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.queries.landed_star import LandedStar
from smeltery.reports import buyers, delivery, products, sales


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order and item counts, revenue, freight and trailing 7-day revenue."""
    return sales.daily_sales(LandedStar(spark, data_dir).facts())


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its item counts and total value."""
    return sales.order_totals(LandedStar(spark, data_dir).facts())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, state and category, including all subtotals."""
    star = LandedStar(spark, data_dir)
    return sales.sales_cube(star.facts(), star.dim_customers(), star.dim_products())


def freight_share_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freight as a share of total customer spend per city and state."""
    star = LandedStar(spark, data_dir)
    return sales.freight_share_by_city(star.facts(), star.dim_customers())


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    star = LandedStar(spark, data_dir)
    return products.top_products_per_category(star.facts(), star.dim_products())


def product_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute the cumulative revenue share."""
    return products.product_revenue_share(LandedStar(spark, data_dir).facts())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of item prices per category."""
    star = LandedStar(spark, data_dir)
    return products.price_quantiles(
        star.items("product_id", "price"), star.dim_products()
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in orders, with their lift."""
    return products.bought_together(LandedStar(spark, data_dir).items("product_id"))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph."""
    return products.product_families(LandedStar(spark, data_dir).items("product_id"))


def buyer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per buyer."""
    star = LandedStar(spark, data_dir)
    return buyers.buyer_value(star.facts(), star.customers(buyers.BUYER_KEY))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first purchase month."""
    star = LandedStar(spark, data_dir)
    return buyers.cohort_retention(star.facts(), star.customers(buyers.BUYER_KEY))


def approx_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per state and month, and per state across all months."""
    star = LandedStar(spark, data_dir)
    return buyers.buyers_by_state(star.orders("customer_id"), star.customers())


def delivery_times_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery times and the late-delivery rate by customer state and purchase month."""
    star = LandedStar(spark, data_dir)
    return delivery.delivery_times_by_state(star.orders(), star.dim_customers())
