"""Business rules that transform landed rows into the star schema.

Batch jobs, streams, audits and reports all share these definitions, which keeps their results consistent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from smeltery.functions.rows import all_not_null
from smeltery.operators.dedup import latest_per_key
from smeltery.operators.joins import lookup_join
from smeltery.schemas import (
    CUSTOMERS,
    LANDED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASE_DATE,
    PURCHASE_TIME,
    Source,
)

FACT_SALES = "fact_sales"

# An order can contain several units of one product, so the key needs the item number to be unique.
FACT_KEYS = ORDER_ITEMS.keys

FACT_SCHEMA = """
    order_id string, order_item_id bigint, customer_id string, product_id string,
    purchase_date date, product_value double, freight_value double
"""


@dataclass(frozen=True)
class Dimension:
    """A gold dimension: a source's key plus selected columns mapped to business names."""

    name: str
    source: Source
    business_names: Mapping[str, str]

    @property
    def schema(self) -> StructType:
        column_mapping = {key: key for key in self.source.keys} | dict(
            self.business_names
        )
        return StructType(
            [
                StructField(new, self.source.schema[old].dataType)
                for old, new in column_mapping.items()
            ]
        )

    def project(self, rows: DataFrame) -> DataFrame:
        """Select and rename the dimension's columns from cleansed source rows."""
        renamed_cols = (col(old).alias(new) for old, new in self.business_names.items())
        return rows.select(*self.source.keys, *renamed_cols)

    def from_landed(self, landed: DataFrame) -> DataFrame:
        """Build the dimension from the latest landed record for each source key."""
        return self.project(
            get_latest_records(landed, self.source, list(self.business_names))
        )


DIM_CUSTOMERS = Dimension(
    "dim_customers", CUSTOMERS, {"customer_city": "city", "customer_state": "state"}
)
DIM_PRODUCTS = Dimension(
    "dim_products", PRODUCTS, {"product_category_name": "category"}
)
DIMENSIONS = (DIM_PRODUCTS, DIM_CUSTOMERS)


def get_latest_records(
    landed: DataFrame, source: Source, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest landed record for each source key, optionally projected to ``columns``."""
    return latest_per_key(landed, source.keys, [LANDED_AT], columns)


def with_purchase_date(orders: DataFrame) -> DataFrame:
    """Add the purchase date, derived from the purchase timestamp."""
    return orders.withColumn(PURCHASE_DATE, col(PURCHASE_TIME).cast("date"))


def is_valid_order() -> Column:
    """Check that the order ID, customer ID and purchase timestamp are all non-null."""
    return all_not_null(["order_id", "customer_id", PURCHASE_TIME])


def current_orders(
    landed: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each order's latest valid record with its purchase date, optionally projected to ``columns``."""
    selected_cols = (
        None if columns is None else list(dict.fromkeys([*columns, PURCHASE_TIME]))
    )
    return with_purchase_date(
        get_latest_records(landed.filter(is_valid_order()), ORDERS, selected_cols)
    )


def build_sales_facts(
    orders: DataFrame, items: DataFrame, spread: bool = True
) -> DataFrame:
    """Build one fact row per item with a matching order. Both inputs must already be deduplicated by key."""
    purchases = orders.select("order_id", "customer_id", PURCHASE_DATE)
    return lookup_join(items, purchases, "order_id", "inner", spread).select(
        *FACT_KEYS,
        "customer_id",
        "product_id",
        PURCHASE_DATE,
        col("price").alias("product_value"),
        "freight_value",
    )


def build_facts_from_landed(
    landed_orders: DataFrame, landed_items: DataFrame
) -> DataFrame:
    """Build sales facts from the latest landed record of each order and item."""
    orders = current_orders(landed_orders, ["customer_id"])
    return build_sales_facts(orders, get_latest_records(landed_items, ORDER_ITEMS))


def join_star(
    facts: DataFrame, dim_customers: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Left join facts to both dimensions. Dimension columns are null for unmatched keys."""
    joined = lookup_join(
        lookup_join(facts, dim_customers, "customer_id"), dim_products, "product_id"
    )
    return joined.select(
        *dict.fromkeys([*facts.columns, *dim_customers.columns, *dim_products.columns])
    )
