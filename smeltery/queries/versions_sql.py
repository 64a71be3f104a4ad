"""DuckDB reference SQL for the queries in ``versions``."""

from smeltery.queries.landed_star_sql import latest, oldest
from smeltery.schemas import CUSTOMERS, PRODUCTS, STATUS_FEED

WITH_BATCHES = f"""
WITH versions AS (
    SELECT landed_at, row_number() OVER (ORDER BY landed_at) - 1 AS version
    FROM (SELECT DISTINCT landed_at FROM status_feed)),
batches AS (
    SELECT * FROM ({latest("status_feed", STATUS_FEED, within="landed_at")}) JOIN versions USING (landed_at)),
snapshots AS (
    SELECT versions.version, client_id, client_name, status
    FROM versions JOIN batches ON batches.version <= versions.version
    QUALIFY row_number() OVER (PARTITION BY versions.version, client_id ORDER BY batches.version DESC) = 1)
"""

STATUS_FEED_UPSERT = (
    f"SELECT client_id, client_name, status FROM ({latest('status_feed', STATUS_FEED)})"
)

TIME_TRAVEL_FIRST_VERSION = f"""{WITH_BATCHES}
SELECT client_id, client_name, status FROM snapshots WHERE version = 0
"""

MERGE_METRICS = f"""{WITH_BATCHES},
compared AS (
    SELECT batches.version, batches.client_id, previous.client_id IS NOT NULL AS known,
           batches.client_name IS DISTINCT FROM previous.client_name
               OR batches.status IS DISTINCT FROM previous.status AS differs
    FROM batches LEFT JOIN snapshots AS previous
        ON previous.version = batches.version - 1 AND previous.client_id = batches.client_id)
SELECT versions.version, count(client_id) AS source_rows, count(*) FILTER (known) AS updated_rows,
       count(*) FILTER (known AND differs) AS changed_rows, count(*) FILTER (NOT known) AS inserted_rows,
       (SELECT count(*) FROM snapshots WHERE snapshots.version = versions.version - 1)
           - count(*) FILTER (known) AS kept_rows
FROM versions LEFT JOIN compared ON compared.version = versions.version
WHERE versions.version > 0 GROUP BY versions.version
"""

VERSION_RESTORE = f"""{WITH_BATCHES}
SELECT client_id, client_name, status FROM batches WHERE version <> 1
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY version DESC) = 1
"""

VERSION_RETENTION = f"""{WITH_BATCHES}
SELECT version, version + 2 > (SELECT max(version) FROM versions) AS readable,
       CASE WHEN version + 2 > (SELECT max(version) FROM versions) THEN count(client_id) END AS row_count,
       CASE WHEN version + 2 > (SELECT max(version) FROM versions)
            THEN count(*) FILTER (status = 'active') END AS active_rows
FROM versions LEFT JOIN snapshots USING (version) GROUP BY version
"""

MERGE_UPSERT_RAW = f"""
WITH stored AS (SELECT client_id, client_name, status FROM status_feed WHERE {oldest("status_feed")}),
offered AS (SELECT client_id, client_name, status FROM status_feed WHERE NOT {oldest("status_feed")}),
offered_once AS (SELECT * FROM offered QUALIFY count(*) OVER (PARTITION BY client_id) = 1)
SELECT offered_once.*, 'updated' AS action FROM offered_once JOIN stored USING (client_id)
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN offered_once USING (client_id)
UNION ALL SELECT *, 'inserted' FROM offered ANTI JOIN stored USING (client_id)
UNION ALL SELECT *, 'rejected' FROM offered
    SEMI JOIN stored USING (client_id) ANTI JOIN offered_once USING (client_id)
"""

MERGE_ON_CONDITION = f"""
WITH stored AS ({latest(f"(FROM status_feed WHERE {oldest('status_feed')})", STATUS_FEED)}),
offered AS ({latest(f"(FROM status_feed WHERE NOT {oldest('status_feed')})", STATUS_FEED)})
SELECT client_id AS account_id, client_name, status, landed_at FROM offered
UNION ALL FROM stored ANTI JOIN offered ON stored.client_id = offered.client_id AND stored.status <> 'closed'
"""

TIME_TRAVEL_AFTER_OVERWRITE = f"""
SELECT dense_rank() OVER (ORDER BY landed_at) - 1 AS version,
       product_id, product_category_name, product_photos_qty, product_weight_g
FROM ({latest("landing_products", PRODUCTS, within="landed_at")})
"""

VERSION_CHANGES = f"""
WITH newer AS (
    SELECT dense_rank() OVER (ORDER BY landed_at) - 1 AS version, * EXCLUDE (landed_at)
    FROM ({latest("landing_customers", CUSTOMERS, within="landed_at")})),
older AS (SELECT * REPLACE (version + 1 AS version) FROM newer)
SELECT version, customer_id,
       CASE WHEN older.version IS NULL THEN 'insert' WHEN newer.version IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       older.customer_city AS old_city, older.customer_state AS old_state,
       newer.customer_city AS new_city, newer.customer_state AS new_state
FROM older FULL JOIN newer USING (version, customer_id)
WHERE version BETWEEN 1 AND (SELECT max(version) FROM newer) AND older IS DISTINCT FROM newer
"""

COMMITS_WITHOUT_TIMES = f"""{WITH_BATCHES}
SELECT version, if(version = 0, 'WRITE', 'MERGE') AS operation,
       if(version = 0, 'Overwrite', NULL) AS write_mode, if(version = 0, NULL, 'client_id') AS merge_key,
       nullif(version - 1, -1) AS read_version,
       (SELECT count(*) FROM batches WHERE batches.version = versions.version) AS source_rows,
       (SELECT count(*) FROM snapshots WHERE snapshots.version = versions.version) AS table_rows
FROM versions
"""
