"""Silver and gold views over the full archive, computed on the fly instead of being materialized."""

from pyspark.sql import DataFrame, SparkSession

from smeltery.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from smeltery.sources.archive import Archive
from smeltery.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    current_orders,
    get_latest_records,
    build_facts_from_landed,
)


class LandedStar:
    """Views of the latest record per key across all landed data. Pass columns to prune the scan and shuffle."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.archive = Archive(spark, data_dir)

    def orders(self, *columns: str) -> DataFrame:
        return current_orders(self.archive.rows(ORDERS), columns or None)

    def items(self, *columns: str) -> DataFrame:
        return get_latest_records(
            self.archive.rows(ORDER_ITEMS), ORDER_ITEMS, columns or None
        )

    def customers(self, *columns: str) -> DataFrame:
        return get_latest_records(
            self.archive.rows(CUSTOMERS), CUSTOMERS, columns or None
        )

    def products(self, *columns: str) -> DataFrame:
        return get_latest_records(
            self.archive.rows(PRODUCTS), PRODUCTS, columns or None
        )

    def facts(self) -> DataFrame:
        return build_facts_from_landed(
            self.archive.rows(ORDERS), self.archive.rows(ORDER_ITEMS)
        )

    def dim_customers(self) -> DataFrame:
        return DIM_CUSTOMERS.from_landed(self.archive.rows(CUSTOMERS))

    def dim_products(self) -> DataFrame:
        return DIM_PRODUCTS.from_landed(self.archive.rows(PRODUCTS))
