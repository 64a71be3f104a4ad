"""DuckDB reference SQL for the sales forecast, plus evaluation data and baselines for the other models."""

from smeltery.queries.defaults import PREDICT_FROM
from smeltery.queries.landed_star_sql import WITH_STAR
from smeltery.queries.reports_sql import WITH_BUYERS

_TRAINING_FILTER = f"purchase_date < DATE '{PREDICT_FROM}'"

SALES_FORECAST = f"""{WITH_STAR},
span AS (
    SELECT min(purchase_date) AS first_day, max(purchase_date) - min(purchase_date) + 1 AS length FROM facts),
sold AS (
    SELECT category, purchase_date - (SELECT first_day FROM span) AS t, count(*) AS units
    FROM facts LEFT JOIN dim_products USING (product_id) GROUP BY category, purchase_date),
grid AS (SELECT category, unnest(range((SELECT length FROM span))) AS t FROM sold GROUP BY category),
series AS (
    SELECT grid.category, grid.t, coalesce(units, 0) AS y,
           avg(grid.t) OVER same_weekday AS centre, avg(coalesce(units, 0)) OVER same_weekday AS base
    FROM grid LEFT JOIN sold ON grid.category IS NOT DISTINCT FROM sold.category AND grid.t = sold.t
    WINDOW same_weekday AS (PARTITION BY grid.category, grid.t % 7)),
fitted AS (
    SELECT category, t + 14 AS ahead,
           base + (t + 14 - centre) * sum((t - centre) * (y - base)) OVER (PARTITION BY category)
                                    / sum((t - centre) * (t - centre)) OVER (PARTITION BY category) AS units
    FROM series)
SELECT category, (SELECT first_day FROM span) + ahead::INT AS forecast_date,
       CASE WHEN units < 0.000001 THEN 0 ELSE units END AS forecast_items
FROM fitted WHERE ahead >= (SELECT length FROM span WHERE length >= 14)
"""

LATER_FREIGHT = f"{WITH_STAR} SELECT order_id, order_item_id, freight_value FROM facts WHERE NOT {_TRAINING_FILTER}"

EARLIER_MEDIAN_FREIGHT = (
    f"{WITH_STAR} SELECT median(freight_value) FROM facts WHERE {_TRAINING_FILTER}"
)

LATER_DELIVERY_OUTCOMES = f"""{WITH_STAR}
SELECT order_id, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS was_late
FROM current_orders WHERE NOT {_TRAINING_FILTER}
"""

BUYER_MEASURES = f"""{WITH_BUYERS}
SELECT customer_unique_id,
       ((SELECT max(purchase_date) FROM buyer_facts) - max(purchase_date))::INT AS recency_days,
       count(DISTINCT order_id) AS order_count, greatest(sum(product_value), 0) AS product_value
FROM buyer_facts GROUP BY customer_unique_id
"""

_WITH_PURCHASES = f"""{WITH_BUYERS},
purchases AS (SELECT * FROM buyer_facts WHERE product_id IS NOT NULL),
earlier AS (SELECT DISTINCT customer_unique_id, product_id FROM purchases WHERE {_TRAINING_FILTER}),
later AS (SELECT DISTINCT customer_unique_id, product_id FROM purchases WHERE NOT {_TRAINING_FILTER})
"""

LATER_PURCHASES = f"{_WITH_PURCHASES} SELECT * FROM later"

BEST_SELLERS_FOR_RETURNING_BUYERS = f"""{_WITH_PURCHASES},
popularity AS (SELECT product_id, count(*) AS buyers FROM earlier GROUP BY product_id),
choices AS (
    SELECT customer_unique_id, list(product_id) AS bought,
           (SELECT list(product_id ORDER BY buyers DESC, product_id) FROM popularity) AS best_sellers
    FROM earlier SEMI JOIN later USING (customer_unique_id) GROUP BY customer_unique_id)
SELECT customer_unique_id,
       unnest([offer FOR offer IN best_sellers IF NOT list_contains(bought, offer)][:10]) AS product_id
FROM choices
"""
