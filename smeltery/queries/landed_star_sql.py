"""Shared common table expressions (CTEs) and helpers for the other SQL modules."""

from smeltery.schemas import CUSTOMERS, LANDED_AT, ORDER_ITEMS, ORDERS, PRODUCTS, Source


def latest(relation: str, source: Source, within: str = "", first_by: str = "") -> str:
    """Build SQL that selects the latest record per non-null key, optionally partitioned by ``within``."""
    not_null_filter = " AND ".join(f"{key} IS NOT NULL" for key in source.keys)
    partition_by = ", ".join(filter(None, [within, *source.keys]))
    sort_cols = filter(None, [*first_by.split(), LANDED_AT, *source.schema.names])
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in sort_cols)
    is_latest = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"
    )
    return f"SELECT * FROM {relation} WHERE {not_null_filter} QUALIFY {is_latest}"


def oldest(table: str) -> str:
    """Build a SQL predicate that matches the earliest landed batch in a table."""
    return f"landed_at = (SELECT min(landed_at) FROM {table})"


def newest(table: str) -> str:
    """Build a SQL predicate that matches the latest landed batch in a table."""
    return f"landed_at = (SELECT max(landed_at) FROM {table})"


def facts(orders_table: str, items_table: str) -> str:
    """Build SQL that joins cleansed orders and items into sales facts."""
    return f"""
        SELECT order_id, order_item_id, customer_id, product_id, purchase_date,
               price AS product_value, freight_value
        FROM {items_table} JOIN {orders_table} USING (order_id)"""


WITH_STAR = f"""
WITH RECURSIVE
dated_orders AS (SELECT *, CAST(order_purchase_timestamp AS DATE) AS purchase_date FROM landing_orders),
usable_orders AS (
    SELECT * FROM dated_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND purchase_date IS NOT NULL),
current_orders AS ({latest("usable_orders", ORDERS)}),
current_items AS ({latest("landing_order_items", ORDER_ITEMS)}),
current_customers AS ({latest("landing_customers", CUSTOMERS)}),
current_products AS ({latest("landing_products", PRODUCTS)}),
dim_customers AS (SELECT customer_id, customer_city AS city, customer_state AS state FROM current_customers),
dim_products AS (SELECT product_id, product_category_name AS category FROM current_products),
facts AS ({facts("current_orders", "current_items")})
"""
