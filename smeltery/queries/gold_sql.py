"""DuckDB SQL equivalents of the queries in ``gold``."""

from smeltery.queries.defaults import SECOND_LOAD_FROM
from smeltery.queries.landed_star_sql import WITH_STAR, facts, latest, newest, oldest
from smeltery.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, START_DAY, Source

GOLD_FACT_SALES = f"{WITH_STAR} SELECT * FROM facts"

GOLD_FACT_SALES_PRODUCT_KEY = f"""{WITH_STAR},
exports AS ({latest("landing_order_items", ORDER_ITEMS, within="landed_at")}),
oldest_items AS (SELECT * FROM exports WHERE {oldest("landing_order_items")}),
newest_items AS (SELECT * FROM exports WHERE {newest("landing_order_items")}),
stored AS (SELECT * EXCLUDE (order_item_id) FROM ({facts("current_orders", "oldest_items")})),
offered AS (SELECT * EXCLUDE (order_item_id) FROM ({facts("current_orders", "newest_items")})),
offered_once AS (SELECT * FROM offered QUALIFY count(*) OVER (PARTITION BY order_id, product_id) = 1)
SELECT offered_once.* FROM offered_once JOIN stored USING (order_id, product_id)
UNION ALL SELECT * FROM stored ANTI JOIN offered_once USING (order_id, product_id)
UNION ALL SELECT * FROM offered ANTI JOIN stored USING (order_id, product_id)
"""

GOLD_FACT_INCREMENTAL = f"""{WITH_STAR},
early_order_rows AS (SELECT * FROM usable_orders WHERE landed_at < DATE '{SECOND_LOAD_FROM}'),
early_item_rows AS (SELECT * FROM landing_order_items WHERE landed_at < DATE '{SECOND_LOAD_FROM}'),
early_orders AS ({latest("early_order_rows", ORDERS)}),
early_items AS ({latest("early_item_rows", ORDER_ITEMS)}),
earlier AS ({facts("early_orders", "early_items")})
SELECT facts.*, CASE WHEN earlier.order_id IS NULL THEN 'inserted'
                     WHEN facts IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change_type
FROM facts LEFT JOIN earlier
    ON facts.order_id = earlier.order_id AND facts.order_item_id = earlier.order_item_id
"""

GOLD_FACT_DELETES = f"""{WITH_STAR},
exported AS (SELECT * FROM current_items WHERE {newest("landing_order_items")})
SELECT * FROM facts SEMI JOIN exported USING (order_id, order_item_id)
UNION ALL SELECT * FROM facts WHERE NOT EXISTS (FROM exported)
"""

GOLD_DIM_CUSTOMERS = f"{WITH_STAR} SELECT * FROM dim_customers"

GOLD_DIM_PRODUCTS = f"{WITH_STAR} SELECT * FROM dim_products"

GOLD_STAR_REFRESH = f"""{WITH_STAR},
ready AS (
    SELECT max(logical_date) AS logical_date FROM (
        SELECT logical_date FROM task_runs WHERE run_state = 'success' AND task_name = 'silver_orders'
        INTERSECT
        SELECT logical_date FROM task_runs WHERE run_state = 'success' AND task_name = 'dimensions')),
cutoff AS (SELECT logical_date + 2 FROM ready),
order_rows AS (SELECT * FROM usable_orders WHERE landed_at < (FROM cutoff)),
item_rows AS (SELECT * FROM landing_order_items WHERE landed_at < (FROM cutoff)),
customer_rows AS (SELECT * FROM landing_customers WHERE landed_at < (FROM cutoff)),
product_rows AS (SELECT * FROM landing_products WHERE landed_at < (FROM cutoff)),
counts AS (
    SELECT 'fact_sales' AS table_name, count(DISTINCT (order_id, order_item_id)) AS row_count
    FROM item_rows SEMI JOIN order_rows USING (order_id)
    WHERE order_item_id IS NOT NULL AND {newest("item_rows")}
    UNION ALL
    SELECT 'dim_customers', count(DISTINCT customer_id) FROM customer_rows WHERE {newest("customer_rows")}
    UNION ALL
    SELECT 'dim_products', count(DISTINCT product_id) FROM product_rows WHERE {newest("product_rows")})
SELECT table_name, (FROM ready) AS logical_date, row_count FROM counts
WHERE (SELECT row_count FROM counts WHERE table_name = 'fact_sales') > 0
"""

LAYER_ROW_COUNTS = f"""{WITH_STAR},
loaded_orders AS (SELECT DISTINCT order_id FROM usable_orders WHERE purchase_date >= DATE '{START_DAY}'),
loaded_facts AS (
    FROM current_items SEMI JOIN loaded_orders USING (order_id) WHERE {newest("landing_order_items")}),
exports(table_name, bronze_rows, silver_rows) AS (
    SELECT 'customers', count(*), count(DISTINCT customer_id)
    FROM landing_customers WHERE {newest("landing_customers")}
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id)
    FROM landing_products WHERE {newest("landing_products")}
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT order_item_id || ' ' || order_id)
    FROM landing_order_items WHERE {newest("landing_order_items")})
SELECT 'bronze' AS layer, 'orders' AS table_name,
       count(*) FILTER (purchase_date >= DATE '{START_DAY}') AS row_count,
       count(*) FILTER (purchase_date IS NULL) AS quarantined_rows FROM dated_orders
UNION ALL SELECT 'bronze', table_name, bronze_rows, 0 FROM exports
UNION ALL SELECT 'silver', 'orders', count(*), 0 FROM loaded_orders
UNION ALL SELECT 'silver', table_name, silver_rows, 0 FROM exports WHERE silver_rows > 0
UNION ALL SELECT 'gold', if(table_name = 'order_items', 'fact_sales', 'dim_' || table_name),
                 if(table_name = 'order_items', (SELECT count(*) FROM loaded_facts), silver_rows), 0
FROM exports WHERE EXISTS (FROM loaded_facts) AND (SELECT min(silver_rows) FROM exports) > 0
"""

ORDER_FEED_DELETES = f"""{WITH_STAR}
SELECT order_id, customer_id, order_status, purchase_date, count(order_item_id) AS fact_rows
FROM current_orders LEFT JOIN current_items USING (order_id)
WHERE order_status IS DISTINCT FROM 'canceled' GROUP BY ALL
"""


def _rows_per_run_sql(table: str) -> str:
    return f"SELECT * FROM runs JOIN {table} ON landed_at <= as_of"


def _silver_per_run_sql(source: Source) -> str:
    visible_rows_sql = _rows_per_run_sql(f"landing_{source.name}")
    latest_export_sql = f"({visible_rows_sql} QUALIFY landed_at = max(landed_at) OVER (PARTITION BY as_of))"
    return latest(latest_export_sql, source, within="as_of")


def _gold_per_run_sql(merge_source: str, keys: str) -> str:
    return f"""
        SELECT runs.as_of, merged.* EXCLUDE (as_of)
        FROM runs JOIN {merge_source} AS merged ON merged.as_of <= runs.as_of
        WHERE merged.as_of IN (SELECT as_of FROM sold)
        QUALIFY merged.as_of = max(merged.as_of) OVER (PARTITION BY runs.as_of, {keys})"""


STAR_REPORTS_AS_OF = f"""{WITH_STAR},
runs AS (SELECT DISTINCT landed_at AS as_of FROM landing_order_items),
sold AS (
    SELECT as_of, order_id, order_item_id, customer_id, product_id, purchase_date, price
    FROM ({_silver_per_run_sql(ORDER_ITEMS)})
    JOIN ({latest(f"({_rows_per_run_sql('usable_orders')})", ORDERS, within="as_of")}) USING (as_of, order_id))
SELECT as_of, date_trunc('month', purchase_date)::DATE AS purchase_month, customer_state AS state,
       product_category_name AS category, count(*) AS item_count, coalesce(sum(price), 0) AS product_value
FROM ({_gold_per_run_sql("sold", "order_id, order_item_id")})
LEFT JOIN ({_gold_per_run_sql(f"({_silver_per_run_sql(CUSTOMERS)})", "customer_id")}) USING (as_of, customer_id)
LEFT JOIN ({_gold_per_run_sql(f"({_silver_per_run_sql(PRODUCTS)})", "product_id")}) USING (as_of, product_id)
GROUP BY ALL
"""

CATEGORY_RESTATEMENT = f"""{WITH_STAR},
first_export AS (SELECT * FROM landing_products WHERE {oldest("landing_products")})
SELECT product_category_name AS old_category, category AS new_category,
       count(DISTINCT product_id) AS product_count, count(order_id) AS fact_rows,
       coalesce(sum(product_value), 0) AS product_value
FROM ({latest("first_export", PRODUCTS)})
JOIN dim_products USING (product_id) LEFT JOIN facts USING (product_id)
WHERE product_category_name IS DISTINCT FROM category GROUP BY ALL
"""
