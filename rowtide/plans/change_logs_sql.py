"""Reference SQL for ``change_logs``."""

from rowtide.catalog import ADDRESSES, CUSTOMERS
from rowtide.plans.common_sql import (
    CHANGES_CTES,
    CUSTOMER_VALUES,
    normalize_text_sql,
    net_changes,
)

COLUMN_CHANGE_AUDIT = " UNION ALL ".join(
    f"""
SELECT DISTINCT '{table.name}' AS table_name, change_id, '{field}' AS field_name, row_key,
    before.{field} AS old_value, after.{field} AS new_value, epoch_ms(ts_ms) AS ts
FROM {log_table}
WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
    AND before.{field} IS DISTINCT FROM after.{field}"""
    for table, log_table in (
        (CUSTOMERS, "customer_changes"),
        (ADDRESSES, "address_changes"),
    )
    for field in table.fields
)

SOURCE_TRANSACTIONS = f"""
WITH {CHANGES_CTES}
SELECT tx_id,
    count(DISTINCT row_key) FILTER (table_name = 'customers') AS customer_rows,
    count(DISTINCT row_key) FILTER (table_name = 'addresses') AS address_rows,
    count(*) FILTER (op IN ('c', 'r')) AS creates, count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes, min(ts) AS first_ts, max(ts) AS last_ts
FROM changes WHERE tx_id IS NOT NULL GROUP BY tx_id"""

DAILY_NET_CHANGES = f"""
WITH {CHANGES_CTES},
days AS (SELECT DISTINCT ts::DATE AS change_date, row_key FROM addresses),
versions AS (
    SELECT row_key, ts, coalesce(next_ts, 'infinity') AS until,
        struct_pack({", ".join(f"{field} := after.{field}" for field in ADDRESSES.value_fields)}) v
    FROM addresses WHERE op <> 'd'
)
SELECT change_date, d.row_key,
    CASE WHEN s.v IS NULL THEN 'insert' WHEN e.v IS NULL THEN 'delete' ELSE 'update' END AS net_op,
    unnest(coalesce(e.v, s.v))
FROM days d
LEFT JOIN versions s ON s.row_key = d.row_key AND s.ts < change_date AND s.until >= change_date
LEFT JOIN versions e
    ON e.row_key = d.row_key AND e.ts < change_date + 1 AND e.until >= change_date + 1
WHERE s.v IS DISTINCT FROM e.v"""

CHANGE_LOG_RETENTION = f"""
WITH {CHANGES_CTES}
SELECT change_id, row_key, op, ts, {CUSTOMER_VALUES}, ts < '2024-01-22' AS is_baseline
FROM customers
WHERE ts >= '2024-01-22' OR (op <> 'd' AND coalesce(next_ts >= '2024-01-22', true))"""

ERASE_DELETED_CUSTOMERS = f"""
WITH {CHANGES_CTES},
erased AS (SELECT row_key FROM customers WHERE next_ts IS NULL AND op = 'd'),
owned AS (
    SELECT 'customers' AS table_name, change_id, row_key AS before_owner, row_key AS after_owner,
        before.email AS old_text, after.email AS new_text
    FROM customer_changes
    UNION ALL
    SELECT 'addresses', change_id, before.customer_id, after.customer_id,
        before.street, after.street
    FROM address_changes
)
SELECT table_name, change_id, b.row_key IS NOT NULL OR a.row_key IS NOT NULL AS affected,
    CASE WHEN b.row_key IS NULL THEN old_text END AS before_text,
    CASE WHEN a.row_key IS NULL THEN new_text END AS after_text
FROM owned
LEFT JOIN erased b ON b.row_key = before_owner
LEFT JOIN erased a ON a.row_key = after_owner"""

KEY_CHANGE_LINEAGE = f"""
WITH RECURSIVE {CHANGES_CTES},
renames AS (
    SELECT c.tx_id, d.row_key AS old_key, c.row_key AS new_key,
        row_number() OVER (ORDER BY c.ts_ms, c.change_id) AS place
    FROM customers c JOIN customers d ON c.tx_id = d.tx_id AND c.row_key <> d.row_key
    WHERE c.op = 'c' AND d.op = 'd'
        AND c.tx_id IN (SELECT tx_id FROM customers GROUP BY tx_id HAVING count(*) = 2)
),
linked AS (
    SELECT *, (SELECT min(n.place) FROM renames n WHERE n.old_key = r.new_key AND n.place > r.place)
        AS successor
    FROM renames r
),
walk AS (
    SELECT tx_id, old_key, new_key, new_key AS final_key, 1::BIGINT AS hops, successor FROM linked
    UNION ALL
    SELECT w.tx_id, w.old_key, w.new_key, n.new_key, hops + 1, n.successor
    FROM walk w JOIN linked n ON n.place = w.successor
)
SELECT tx_id, old_key, new_key, final_key, hops FROM walk WHERE successor IS NULL"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE {CHANGES_CTES},
uses AS (SELECT DISTINCT row_key, {normalize_text_sql("after.email")} AS email FROM customers),
spokes AS (
    SELECT row_key, min(row_key) OVER (PARTITION BY email) AS hub FROM uses WHERE email <> ''
),
links AS (SELECT row_key AS a, hub AS b FROM spokes UNION SELECT hub, row_key FROM spokes),
reached AS (
    SELECT DISTINCT row_key, row_key AS origin
    FROM uses WHERE row_key NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = row_key AND b > origin
),
grouped AS (SELECT row_key, min(origin) AS group_key FROM reached GROUP BY row_key)
SELECT row_key, group_key, count(*) OVER (PARTITION BY group_key) AS group_size FROM grouped"""

CUSTOMERS_ROLLBACK = f"""
WITH {CHANGES_CTES},
present AS (SELECT row_key, {CUSTOMER_VALUES} FROM live_customers),
past AS (
    SELECT row_key, {CUSTOMER_VALUES} FROM customers
    WHERE op <> 'd' AND ts <= '2024-01-22' AND coalesce(next_ts > '2024-01-22', true)
)
{net_changes("present", "past")}"""
