"""DuckDB SQL equivalents of the queries in ``audits``."""

from smeltery.audits.rules import ORDER_STATUSES
from smeltery.queries.defaults import LAST_DAY
from smeltery.queries.landed_star_sql import WITH_STAR, latest, newest
from smeltery.queries.versions_sql import WITH_BATCHES
from smeltery.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, START_DAY


def _column_profile_sql(table: str, column: str, is_string: bool) -> str:
    max_length = f"max(length({column}))" if is_string else "NULL"
    padded_count = (
        f"count(*) FILTER ({column} LIKE ' %' OR {column} LIKE '% ')"
        if is_string
        else "NULL"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               CAST({max_length} AS INT) AS max_length, CAST({padded_count} AS BIGINT) AS padded_count
        FROM {table}"""


LANDING_COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(
        f"landing_{source.name}", field.name, field.dataType.typeName() == "string"
    )
    for source in (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)
    for field in source.schema
)

DUPLICATE_KEY_CONFLICTS = """
SELECT landed_at, order_id, order_item_id, count(*) AS row_count, count(DISTINCT items) AS distinct_rows,
       concat_ws(',', CASE WHEN count(DISTINCT [product_id]) > 1 THEN 'product_id' END,
                      CASE WHEN count(DISTINCT [seller_id]) > 1 THEN 'seller_id' END,
                      CASE WHEN count(DISTINCT [shipping_limit_date]) > 1 THEN 'shipping_limit_date' END,
                      CASE WHEN count(DISTINCT [price]) > 1 THEN 'price' END,
                      CASE WHEN count(DISTINCT [freight_value]) > 1 THEN 'freight_value' END
       ) AS differing_columns
FROM landing_order_items AS items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY landed_at, order_id, order_item_id HAVING count(*) > 1
"""

APPROX_HOT_KEYS = """
SELECT column_name, key_value, count(*) AS approx_rows,
       (SELECT count(*) FROM landing_order_items) AS total_rows
FROM (SELECT order_id, product_id, seller_id FROM landing_order_items)
     UNPIVOT (key_value FOR column_name IN (order_id, product_id, seller_id))
GROUP BY column_name, key_value HAVING count(*) * 100 >= (SELECT count(*) FROM landing_order_items)
"""

MISSING_ORDER_DAYS = f"""{WITH_STAR},
calendar AS (
    SELECT unnest(generate_series(DATE '{START_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE AS each_day)
SELECT * FROM (
    SELECT each_day AS purchase_date,
           (SELECT count(*) FROM dated_orders WHERE dated_orders.purchase_date = each_day) AS landed_rows,
           EXISTS (FROM task_runs WHERE logical_date = each_day
                   AND task_name = 'silver_orders' AND run_state = 'success') AS loaded
    FROM calendar)
WHERE landed_rows = 0 OR NOT loaded
"""

ORDERS_LAYER_RECONCILIATION = f"""{WITH_STAR},
stages AS (
    SELECT purchase_date, 'landed' AS stage FROM dated_orders
    UNION ALL SELECT purchase_date, 'usable' FROM usable_orders
    UNION ALL SELECT purchase_date, 'silver' FROM current_orders
    UNION ALL SELECT purchase_date, 'fact' FROM facts)
SELECT purchase_date, count(*) FILTER (stage = 'landed') AS landed_rows,
       count(*) FILTER (stage = 'landed') - count(*) FILTER (stage = 'usable') AS unusable_rows,
       count(*) FILTER (stage = 'usable') - count(*) FILTER (stage = 'silver') AS superseded_rows,
       count(*) FILTER (stage = 'silver') AS silver_rows, count(*) FILTER (stage = 'fact') AS fact_rows
FROM stages GROUP BY purchase_date
"""

FACT_JOIN_DROPOUTS = f"""{WITH_STAR}
SELECT order_id, 'order_without_items' AS problem, purchase_date, 0::BIGINT AS item_count,
       0::DOUBLE AS product_value
FROM current_orders ANTI JOIN current_items USING (order_id)
UNION ALL
SELECT order_id, 'items_without_order', NULL, count(*), coalesce(sum(price), 0)
FROM current_items ANTI JOIN current_orders USING (order_id) GROUP BY order_id
"""

MERGE_KEY_VIOLATIONS = f"""{WITH_STAR}
SELECT order_id, product_id, count(*) AS fact_rows,
       count(DISTINCT [product_value, freight_value]) AS distinct_amounts
FROM facts WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

STAR_ORPHAN_KEYS = f"""{WITH_STAR}
SELECT 'customer' AS dimension_name, customer_id AS missing_id, count(*) AS fact_rows,
       coalesce(sum(product_value), 0) AS product_value
FROM facts ANTI JOIN dim_customers USING (customer_id) GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, count(*), coalesce(sum(product_value), 0)
FROM facts ANTI JOIN dim_products USING (product_id) GROUP BY product_id
"""

STALE_GOLD_ROWS = f"""{WITH_STAR}
SELECT 'fact_sales' AS table_name, order_id AS row_id, order_item_id, landed_at AS last_landed_at
FROM current_items SEMI JOIN current_orders USING (order_id) WHERE NOT {newest("landing_order_items")}
UNION ALL
SELECT 'dim_customers', customer_id, NULL, landed_at FROM current_customers
WHERE NOT {newest("landing_customers")}
UNION ALL
SELECT 'dim_products', product_id, NULL, landed_at FROM current_products
WHERE NOT {newest("landing_products")}
"""

STATUS_PERIODS = f"""{WITH_BATCHES},
starts AS (
    SELECT client_id, landed_at AS valid_from, status FROM snapshots JOIN versions USING (version)
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY client_id ORDER BY version))
SELECT client_id, valid_from, lead(valid_from) OVER (PARTITION BY client_id ORDER BY valid_from) AS valid_to,
       status
FROM starts
"""

CUSTOMER_HISTORY = f"""
WITH exported AS ({latest("landing_customers", CUSTOMERS, within="landed_at")}),
every_export AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT landed_at) FROM exported)) AS landed_at
    FROM (SELECT DISTINCT customer_id FROM exported)),
states AS (
    SELECT customer_id, landed_at, exported.customer_id IS NOT NULL AS present,
           customer_city AS city, customer_state AS state
    FROM every_export LEFT JOIN exported USING (customer_id, landed_at)),
starts AS (
    SELECT * FROM states QUALIFY (present, city, state)
        IS DISTINCT FROM lag((present, city, state)) OVER (PARTITION BY customer_id ORDER BY landed_at))
SELECT customer_id, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to, city, state
FROM starts QUALIFY present
"""

SALES_AS_CATEGORIZED = f"""{WITH_STAR},
exported AS ({latest("landing_products", PRODUCTS, within="landed_at")}),
categorized AS (
    SELECT purchase_date, product_value, product_category_name AS category
    FROM facts LEFT JOIN exported USING (product_id)
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY CASE WHEN landed_at <= purchase_date THEN landed_at END DESC NULLS LAST, landed_at) = 1)
SELECT date_trunc('month', purchase_date)::DATE AS purchase_month, category, count(*) AS item_count,
       coalesce(sum(product_value), 0) AS product_value
FROM categorized GROUP BY ALL
"""

ORDER_LANDING_DELAYS = f"""{WITH_STAR},
first_rows AS (
    SELECT * FROM usable_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, order_purchase_timestamp) = 1),
delays AS (
    SELECT date_trunc('month', purchase_date)::DATE AS purchase_month,
           (landed_at::DATE - purchase_date)::INT AS delay_days, count(*) AS order_count
    FROM first_rows GROUP BY ALL)
SELECT *, sum(order_count) OVER (PARTITION BY purchase_month ORDER BY delay_days)
          / sum(order_count) OVER (PARTITION BY purchase_month) AS landed_share
FROM delays
"""

_VIOLATION_CONDITIONS = {
    "orders": {
        "approved_before_purchase": "order_approved_at < order_purchase_timestamp",
        "delivered_before_purchase": "order_delivered_customer_date < order_purchase_timestamp",
        "delivered_without_date": "order_status = 'delivered' AND order_delivered_customer_date IS NULL",
        "unknown_status": f"coalesce(order_status, '') NOT IN {ORDER_STATUSES}",
    },
    "order_items": {
        "no_product": "product_id IS NULL",
        "no_price": "price IS NULL OR NOT isfinite(price)",
        "price_not_positive": "price <= 0",
        "negative_freight": "freight_value < 0",
    },
    "customers": {
        "no_buyer": "customer_unique_id IS NULL",
        "bad_zip_prefix": "NOT regexp_full_match(coalesce(customer_zip_code_prefix, ''), '[0-9]{5}')",
        "bad_state": "NOT regexp_full_match(coalesce(customer_state, ''), '[A-Z]{2}')",
    },
    "products": {
        "no_category": "product_category_name IS NULL",
        "weightless": "product_weight_g <= 0",
    },
}

SILVER_RULE_VIOLATIONS = WITH_STAR + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS checked_rows,
               count(*) FILTER ({condition}) AS violating_rows FROM current_{table.removeprefix("order_")}"""
    for table, rules in _VIOLATION_CONDITIONS.items()
    for rule, condition in rules.items()
)
