"""DuckDB reference SQL for the queries in ``silver``."""

from smeltery.queries.defaults import LAST_DAY, SECOND_LOAD_FROM
from smeltery.queries.landed_star_sql import WITH_STAR, latest, newest
from smeltery.schemas import ORDERS, START_DAY

SILVER_ORDERS_DAILY = f"""{WITH_STAR},
one_day AS (SELECT * FROM usable_orders WHERE purchase_date = DATE '{START_DAY}')
{latest("one_day", ORDERS)}
"""

SILVER_CUSTOMERS = (
    f"{WITH_STAR} SELECT * FROM current_customers WHERE {newest('current_customers')}"
)

SILVER_PRODUCTS = (
    f"{WITH_STAR} SELECT * FROM current_products WHERE {newest('current_products')}"
)

SILVER_ORDER_ITEMS = (
    f"{WITH_STAR} SELECT * FROM current_items WHERE {newest('current_items')}"
)

SILVER_ORDERS_REJECTS = f"""{WITH_STAR},
kept AS (SELECT * EXCLUDE (purchase_date) FROM current_orders),
dropped AS (SELECT * FROM landing_orders EXCEPT ALL SELECT * FROM kept)
SELECT dropped.*, CASE
    WHEN dropped.order_purchase_timestamp IS NULL THEN 'no_purchase_time'
    WHEN dropped.order_id IS NULL OR dropped.customer_id IS NULL THEN 'null_key'
    WHEN dropped IS NOT DISTINCT FROM kept THEN 'repeat'
    ELSE 'superseded' END AS reason
FROM dropped LEFT JOIN kept ON dropped.order_id = kept.order_id
"""

ORDERS_CATCHUP_RESUME = f"""{WITH_STAR},
loaded AS (
    SELECT *, purchase_date NOT IN (
        SELECT logical_date FROM task_runs WHERE task_name = 'silver_orders' AND run_state = 'success'
    ) AS resumed
    FROM usable_orders WHERE purchase_date BETWEEN DATE '{START_DAY}' AND DATE '{LAST_DAY}')
SELECT order_id, customer_id, order_status, landed_at, purchase_date, resumed
FROM ({latest("loaded", ORDERS, first_by="resumed purchase_date")})
"""

ORDERS_PARTITION_MOVES = f"""{WITH_STAR},
early AS (SELECT * FROM usable_orders WHERE landed_at < DATE '{SECOND_LOAD_FROM}'),
moves AS (
    SELECT earlier.purchase_date AS old_day, current_orders.purchase_date AS new_day
    FROM current_orders LEFT JOIN ({latest("early", ORDERS)}) AS earlier USING (order_id)),
sides AS (
    SELECT old_day AS purchase_date, true AS is_old, new_day AS other FROM moves WHERE old_day IS NOT NULL
    UNION ALL SELECT new_day, false, old_day FROM moves)
SELECT purchase_date, count(*) FILTER (is_old) AS rows_before,
       count(*) FILTER (is_old AND other <> purchase_date) AS moved_out,
       count(*) FILTER (NOT is_old AND other <> purchase_date) AS moved_in,
       count(*) FILTER (other IS NULL) AS inserted_rows, count(*) FILTER (NOT is_old) AS rows_after
FROM sides GROUP BY purchase_date
"""

SORTED_ORDERS_EXPORT = f"""{WITH_STAR}
SELECT order_id, row_number() OVER (ORDER BY order_id) AS sort_position, customer_id, order_status,
       purchase_date
FROM current_orders
"""
