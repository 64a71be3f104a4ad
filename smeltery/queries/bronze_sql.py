"""DuckDB SQL equivalents of the queries in ``bronze``."""

from smeltery.queries.defaults import SECOND_LOAD_FROM
from smeltery.queries.landed_star_sql import WITH_STAR
from smeltery.schemas import LANDED_AT, ORDERS

_CSV_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""
_ORDER_HEADER = ",".join(name for name in ORDERS.schema.names if name != LANDED_AT)


def _is_timestamp_sql(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"""(regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
                AND try_cast({expr} AS TIMESTAMP) IS NOT NULL)"""


_WITH_LINES = f"""
WITH headers AS (SELECT file_name, line AS header FROM landing_csv_lines WHERE line_no = 1),
data_lines AS (
    SELECT file_name, line_no, line, header,
           regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AS well_quoted,
           [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
    FROM landing_csv_lines LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1 AND line <> ''),
order_lines AS (
    SELECT *, CASE
        WHEN header IS DISTINCT FROM '{_ORDER_HEADER}' THEN 'bad_header'
        WHEN NOT well_quoted THEN 'bad_quoting'
        WHEN len(fields) <> 8 THEN 'field_count'
        WHEN len([field FOR field IN fields[4:8] IF field IS NOT NULL AND NOT {_is_timestamp_sql("field")}]) > 0
            THEN 'bad_timestamp'
        WHEN fields[4] IS NULL THEN 'no_purchase_time' END AS reason
    FROM data_lines WHERE file_name LIKE 'orders/%')
"""

CSV_ORDERS_PARSE = f"""{_WITH_LINES}
SELECT file_name, line_no, fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS order_status,
       fields[4]::TIMESTAMP AS order_purchase_timestamp, fields[5]::TIMESTAMP AS order_approved_at,
       fields[6]::TIMESTAMP AS order_delivered_carrier_date,
       fields[7]::TIMESTAMP AS order_delivered_customer_date,
       fields[8]::TIMESTAMP AS order_estimated_delivery_date, fields[4]::TIMESTAMP::DATE AS purchase_date
FROM order_lines WHERE reason IS NULL
"""

CSV_ORDERS_QUARANTINE = f"""{_WITH_LINES}
SELECT file_name, line_no, line, reason FROM order_lines WHERE reason IS NOT NULL
"""

_ORDER_NAMES = _ORDER_HEADER.split(",")

CSV_HEADER_DRIFT_LOAD = f"""{_WITH_LINES},
named AS (
    SELECT file_name, line_no, string_split(header, ',') AS names,
           [fields[list_position(names, name)] FOR name IN {[*_ORDER_NAMES, "order_channel"]}] AS texts
    FROM data_lines
    WHERE file_name LIKE 'orders/%' AND well_quoted AND len(fields) = len(names)
      AND list_unique(names) = len(names) AND list_has_all(names, {_ORDER_NAMES}))
SELECT file_name, line_no, texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS order_status,
       {", ".join(f"texts[{index}]::TIMESTAMP AS {name}" for index, name in enumerate(_ORDER_NAMES[3:], 4))},
       texts[4]::TIMESTAMP::DATE AS purchase_date, texts[9] AS order_channel
FROM named
WHERE texts[4] IS NOT NULL
  AND len([text FOR text IN texts[4:8] IF text IS NOT NULL AND NOT {_is_timestamp_sql("text")}]) = 0
"""

_NARROWEST_TYPE = f"""
    CASE WHEN count(cell) = 0 THEN 'string'
         WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) AND count(try_cast(cell AS INT)) = count(cell)
             THEN 'int'
         WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) AND count(try_cast(cell AS BIGINT)) = count(cell)
             THEN 'bigint'
         WHEN bool_and(regexp_full_match(cell, '-?[0-9]+([.][0-9]+)?')) THEN 'double'
         WHEN bool_and(cell IS NULL OR {_is_timestamp_sql("cell")}) THEN 'timestamp'
         ELSE 'string' END"""

NEW_SOURCE_ONBOARDING = f"""{_WITH_LINES},
sources(table_name, keys) AS (
    VALUES ('customers', ['customer_id']), ('products', ['product_id']),
           ('order_items', ['order_id', 'order_item_id'])),
files AS (
    SELECT *, string_split(header, ',') AS names
    FROM headers JOIN sources ON starts_with(file_name, table_name || '/')
    WHERE list_unique(names) = len(names) AND list_has_all(names, keys)),
cells AS (
    SELECT table_name, keys, file_name, line_no, unnest(names) AS column_name, unnest(fields) AS cell
    FROM data_lines JOIN files USING (file_name) WHERE well_quoted AND len(fields) = len(names)),
kinds AS (
    SELECT table_name, column_name,
           if(bool_or(regexp_full_match(cell, '-?0[0-9]+([.].*)?')), 'string', {_NARROWEST_TYPE})
               AS stored_type
    FROM (SELECT DISTINCT table_name, unnest(names) AS column_name FROM files)
    LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name),
keyed AS (
    SELECT table_name, file_name, line_no,
           list(if(stored_type = 'double', try_cast(cell AS DOUBLE)::TEXT, cell) ORDER BY column_name) AS key
    FROM cells JOIN kinds USING (table_name, column_name) WHERE list_contains(keys, column_name)
    GROUP BY table_name, file_name, line_no HAVING count(cell) = count(*)),
silver AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY table_name, key ORDER BY file_name DESC, line_no DESC) = 1)
SELECT table_name, column_name, stored_type, row_count, count(cell) AS value_count,
       sum(try_cast(cell AS DOUBLE)) FILTER (stored_type IN ('int', 'bigint', 'double')) AS value_sum
FROM kinds JOIN (SELECT table_name, count(*) AS row_count FROM silver GROUP BY ALL) USING (table_name)
LEFT JOIN (FROM cells SEMI JOIN silver USING (file_name, line_no)) USING (table_name, column_name)
GROUP BY table_name, column_name, stored_type, row_count
"""

CSV_SCHEMA_INFERENCE = f"""{_WITH_LINES},
header_columns AS (
    SELECT file_name, unnest(string_split(header, ',')) AS column_name,
           generate_subscripts(string_split(header, ','), 1)::INT AS column_position
    FROM headers),
cells AS (
    SELECT file_name, unnest(fields) AS cell, generate_subscripts(fields, 1)::INT AS column_position
    FROM data_lines WHERE line_no > 1 AND well_quoted AND len(fields) = len(string_split(header, ',')))
SELECT file_name, column_position, column_name,
       {_NARROWEST_TYPE} AS inferred_type,
       count(cell) AS value_count,
       inferred_type IN ('int', 'bigint', 'double')
           AND bool_or(regexp_matches(cell, '^0[0-9]')) AS loses_zeros
FROM header_columns LEFT JOIN cells USING (file_name, column_position)
GROUP BY file_name, column_position, column_name
"""

PLAIN_PARQUET_PUBLISH = f"""{WITH_STAR}
SELECT 0::BIGINT AS version, * FROM dated_orders
WHERE purchase_date IS NOT NULL AND landed_at < DATE '{SECOND_LOAD_FROM}'
UNION ALL SELECT 1, * FROM dated_orders WHERE purchase_date IS NOT NULL
"""

_WITH_RUNS = f"""{WITH_STAR},
runs AS (
    SELECT logical_date AS purchase_date, started_at FROM task_runs
    WHERE task_name = 'bronze_orders' AND run_state = 'success' AND started_at IS NOT NULL),
last_runs AS (SELECT purchase_date, max(started_at) AS started_at FROM runs GROUP BY ALL)
"""

BRONZE_APPEND_REPLAY = f"""{_WITH_RUNS}
SELECT order_id, customer_id, order_status, landed_at, purchase_date, started_at AS _ingested_at
FROM dated_orders JOIN runs USING (purchase_date) WHERE landed_at <= started_at
"""

BRONZE_PARTITION_REPLACE = f"""{_WITH_RUNS}
SELECT order_id, customer_id, order_status, landed_at, purchase_date, started_at AS _ingested_at
FROM dated_orders JOIN last_runs USING (purchase_date) WHERE landed_at <= started_at
"""

LATE_ORDERS_RELOAD = f"""{_WITH_RUNS}
SELECT purchase_date, started_at AS last_run_at,
       count(*) FILTER (landed_at > started_at) AS late_rows,
       count(DISTINCT order_id) - count(DISTINCT order_id) FILTER (landed_at <= started_at) AS missed_orders,
       max(landed_at) AS last_landed_at, count(*) AS reloaded_rows
FROM dated_orders JOIN last_runs USING (purchase_date)
GROUP BY purchase_date, started_at HAVING late_rows > 0
"""

# Omits files_before because the file count before compaction depends on how Spark splits the writes.
COMPACTED_DAYS = f"""{WITH_STAR}
SELECT purchase_date, count(*) AS row_count, count(DISTINCT order_id) AS order_count, 1::BIGINT AS files_after
FROM dated_orders WHERE purchase_date IS NOT NULL GROUP BY purchase_date
"""
