"""Data quality audits of the archive: source profiling and reconciliation across layers."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.audits import history, landed, layers, rules
from smeltery.functions.days import Day
from smeltery.queries.defaults import LAST_DAY
from smeltery.queries.landed_star import LandedStar
from smeltery.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASE_TIME,
    START_DAY,
    STATUS_FEED,
)
from smeltery.sources.archive import Archive
from smeltery.star import DIM_CUSTOMERS

_MARKETPLACE_SOURCES = (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four landed sources: row, null and distinct counts, and string lengths."""
    archive = Archive(spark, data_dir)
    return landed.profile_columns(
        {
            f"landing_{source.name}": archive.rows(source)
            for source in _MARKETPLACE_SOURCES
        }
    )


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order item keys within each export and list the columns with conflicting values."""
    return landed.key_conflicts(
        Archive(spark, data_dir).rows(ORDER_ITEMS), ORDER_ITEMS.keys
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order, product and seller IDs that account for at least 1% of order item rows."""
    items = Archive(spark, data_dir).rows(ORDER_ITEMS)
    return landed.hot_keys(items, ["order_id", "product_id", "seller_id"])


def missing_order_days(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = START_DAY,
    last_day: Day = LAST_DAY,
) -> DataFrame:
    """Find the dates that still need a backfill or have no landed orders."""
    archive = Archive(spark, data_dir)
    return layers.missing_order_days(
        archive.rows(ORDERS), archive.task_attempts(), first_day, last_day
    )


def orders_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order row counts across landing, silver and the fact table for each purchase date."""
    star = LandedStar(spark, data_dir)
    return layers.reconcile_orders(
        star.archive.rows(ORDERS), star.orders(PURCHASE_TIME), star.items()
    )


def fact_join_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders without items and the items without an order, which the fact leaves out."""
    star = LandedStar(spark, data_dir)
    return layers.unmatched_orders(star.orders(PURCHASE_TIME), star.items("price"))


def merge_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (order_id, product_id) pairs that would make a fact merge on that key ambiguous."""
    return layers.ambiguous_fact_keys(
        LandedStar(spark, data_dir).facts(), ["order_id", "product_id"]
    )


def star_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table customer and product IDs with no matching dimension row, and the revenue affected."""
    star = LandedStar(spark, data_dir)
    return layers.orphan_keys(star.facts(), star.dim_customers(), star.dim_products())


def stale_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold rows whose source records have been deleted."""
    return layers.stale_gold_rows(
        *map(Archive(spark, data_dir).rows, _MARKETPLACE_SOURCES)
    )


def status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's status history as validity intervals."""
    return history.status_periods(Archive(spark, data_dir).rows(STATUS_FEED))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 customer dimension that tracks location changes across exports."""
    return history.dimension_history(
        Archive(spark, data_dir).rows(CUSTOMERS), DIM_CUSTOMERS
    )


def sales_as_categorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by product category as of the purchase date."""
    star = LandedStar(spark, data_dir)
    return history.sales_by_historical_category(
        star.facts(), star.archive.rows(PRODUCTS)
    )


def order_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of days from purchase to first landing, with the cumulative share of orders."""
    return landed.landing_delays(Archive(spark, data_dir).rows(ORDERS))


def silver_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed rows that violate each business rule, such as orders delivered before purchase."""
    star = LandedStar(spark, data_dir)
    return rules.silver_violations(
        star.orders(), star.items(), star.customers(), star.products()
    )
