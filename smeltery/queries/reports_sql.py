"""DuckDB reference SQL for the queries in ``reports``."""

from smeltery.queries.landed_star_sql import WITH_STAR

_MONTH = "date_trunc('month', purchase_date)::DATE"
_AMOUNTS = """coalesce(sum(product_value), 0) AS product_value,
              coalesce(sum(freight_value), 0) AS freight_value"""

DAILY_SALES = f"""{WITH_STAR},
calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE
           AS purchase_date
    FROM facts),
daily AS (
    SELECT purchase_date, count(DISTINCT order_id) AS order_count, count(order_id) AS item_count, {_AMOUNTS}
    FROM calendar LEFT JOIN facts USING (purchase_date) GROUP BY purchase_date)
SELECT *, sum(product_value) OVER (ORDER BY purchase_date ROWS 6 PRECEDING) AS trailing_value FROM daily
"""

ORDER_TOTALS = f"""{WITH_STAR}
SELECT order_id, customer_id, purchase_date, count(*) AS item_count,
       count(DISTINCT product_id) AS product_count, {_AMOUNTS},
       sum(coalesce(facts.product_value, 0) + coalesce(facts.freight_value, 0)) AS order_value,
       count(*) FILTER (facts.product_value IS NULL) AS unpriced_items
FROM facts GROUP BY order_id, customer_id, purchase_date
"""

SALES_CUBE = f"""{WITH_STAR},
sales AS (
    SELECT *, {_MONTH} AS purchase_month
    FROM facts LEFT JOIN dim_customers USING (customer_id) LEFT JOIN dim_products USING (product_id))
SELECT grouping(purchase_month, state, category)::INT AS total_level, purchase_month, state, category,
       count(DISTINCT order_id) AS order_count, count(*) AS item_count, {_AMOUNTS}
FROM sales GROUP BY CUBE (purchase_month, state, category) HAVING count(*) > 0
"""

FREIGHT_SHARE_BY_CITY = f"""{WITH_STAR},
places AS (
    SELECT upper(trim(state, ' ')) AS state, lower(trim(city, ' ')) AS city, count(*) AS item_count,
           {_AMOUNTS}
    FROM facts LEFT JOIN dim_customers USING (customer_id) GROUP BY 1, 2)
SELECT *, CASE WHEN product_value + freight_value >= 0.005
               THEN freight_value / (product_value + freight_value) END AS freight_share
FROM places
"""

_WITH_PRODUCT_SALES = f"""{WITH_STAR},
product_sales AS (
    SELECT product_id, count(*) AS item_count, round(coalesce(sum(product_value), 0), 2) AS product_value
    FROM facts WHERE product_id IS NOT NULL GROUP BY product_id)
"""

TOP_PRODUCTS_PER_CATEGORY = f"""{_WITH_PRODUCT_SALES}
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY product_value DESC, product_id)::INT AS sales_rank,
       product_id, item_count, product_value
FROM product_sales LEFT JOIN dim_products USING (product_id) QUALIFY sales_rank <= 10
"""

PRODUCT_REVENUE_SHARE = f"""{_WITH_PRODUCT_SALES}
SELECT product_id, product_value, row_number() OVER by_revenue AS sales_rank,
       CASE WHEN sum(product_value) OVER () >= 0.005
            THEN sum(product_value) OVER by_revenue / sum(product_value) OVER () END AS cumulative_share
FROM product_sales WINDOW by_revenue AS (ORDER BY product_value DESC, product_id)
"""

_WITH_PAIRS = f"""{WITH_STAR},
baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (SELECT DISTINCT order_id, product_id FROM current_items WHERE product_id IS NOT NULL)),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
           a.product_orders AS orders_a, b.product_orders AS orders_b
    FROM baskets AS a JOIN baskets AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL HAVING count(*) > 1)
"""

PRODUCTS_BOUGHT_TOGETHER = f"""{_WITH_PAIRS}
SELECT *, pair_orders * (SELECT count(DISTINCT order_id) FROM baskets) / (orders_a * orders_b) AS lift
FROM pairs
"""

PRODUCT_FAMILIES = f"""{_WITH_PAIRS},
links AS (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM pairs WHERE pair_orders * 20 >= greatest(orders_a, orders_b)),
reach(product_id, reached) AS (
    SELECT one, one FROM links UNION SELECT product_id, other FROM reach JOIN links ON reached = one)
SELECT product_id, min(reached) AS family_id, count(*) AS family_size FROM reach GROUP BY product_id
"""

WITH_BUYERS = f"""{WITH_STAR},
buyer_facts AS (
    SELECT facts.*, customer_unique_id FROM facts JOIN current_customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL)
"""

BUYER_VALUE = f"""{WITH_BUYERS}
SELECT customer_unique_id, min(purchase_date) AS first_purchase_date,
       max(purchase_date) AS last_purchase_date,
       ((SELECT max(purchase_date) FROM facts) - max(purchase_date))::INT AS recency_days,
       count(DISTINCT order_id) AS order_count,
       sum(coalesce(product_value, 0) + coalesce(freight_value, 0)) AS total_value
FROM buyer_facts GROUP BY customer_unique_id
"""

BUYER_COHORT_RETENTION = f"""{WITH_BUYERS},
cohorts AS (SELECT customer_unique_id, min({_MONTH}) AS cohort_month FROM buyer_facts GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_buyers FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, {_MONTH})::INT AS months_later,
       count(DISTINCT customer_unique_id) AS active_buyers, cohort_buyers,
       active_buyers / cohort_buyers AS retention
FROM buyer_facts JOIN cohorts USING (customer_unique_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_buyers
"""

DELIVERY_TIMES_BY_STATE = f"""{WITH_STAR},
waits AS (
    SELECT state, {_MONTH} AS purchase_month,
           (order_delivered_customer_date::DATE - purchase_date)::INT AS wait,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM current_orders LEFT JOIN dim_customers USING (customer_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp)
SELECT state, purchase_month, count(*) AS order_count, avg(wait) AS mean_days,
       list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
       list(wait ORDER BY wait)[(9 * count(*) + 9) // 10] AS p90_days, avg(late::INT) AS late_share
FROM waits GROUP BY state, purchase_month
"""

# Exact values used to validate the two approximate reports.
EXACT_BUYERS_BY_STATE = f"""{WITH_STAR}
SELECT customer_state, {_MONTH} AS purchase_month, count(*) AS order_count,
       count(DISTINCT customer_unique_id) AS buyers
FROM current_orders JOIN current_customers USING (customer_id) WHERE customer_unique_id IS NOT NULL
GROUP BY customer_state, ROLLUP (purchase_month)
"""

PRICES_BY_CATEGORY = f"""{WITH_STAR}
SELECT category, price FROM current_items LEFT JOIN dim_products USING (product_id) WHERE NOT isnan(price)
"""
