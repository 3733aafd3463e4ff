"""SQL specifications for ``replicas``: incremental results must match a full recomputation."""

from rowtide.plans.common_sql import ADDRESS_VALUES, CHANGES_CTES, CUSTOMER_VALUES

ADDRESSES_SOFT_DELETE_STREAM = f"""
WITH {CHANGES_CTES},
keys AS (
    SELECT row_key, bool_or(next_ts IS NULL AND op = 'd') AS is_deleted,
        min(ts) AS first_seen_at, max(ts) AS changed_at
    FROM addresses GROUP BY row_key
),
images AS (
    SELECT row_key, after FROM addresses WHERE op <> 'd'
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ts_ms DESC, change_id DESC) = 1
)
SELECT row_key, {ADDRESS_VALUES}, is_deleted, first_seen_at, changed_at
FROM keys LEFT JOIN images USING (row_key)"""

ADDRESS_HISTORY_STREAM = f"""
WITH {CHANGES_CTES}
SELECT change_id, row_key, {ADDRESS_VALUES}, ts AS valid_from, next_ts AS valid_to
FROM addresses WHERE op <> 'd'"""

ADDRESS_COUNTS_STREAM = f"""
WITH {CHANGES_CTES}
SELECT after.state, after.type, count(*) AS addresses FROM live_addresses GROUP BY ALL"""

CUSTOMER_ADDRESS_VIEW_STREAM = f"""
WITH {CHANGES_CTES}
SELECT a.row_key AS address_id, a.after.customer_id, a.after.street, a.after.city, a.after.state,
    c.row_key IS NOT NULL AS has_customer, c.after.last_name, c.after.email
FROM live_addresses a LEFT JOIN live_customers c ON c.row_key = a.after.customer_id"""

DUMP_MERGE_CHANGES = f"""
WITH {CHANGES_CTES},
applied AS (SELECT * FROM customers WHERE next_ts IS NULL AND ts >= '2024-01-15')
SELECT *, 'kept' AS origin FROM customer_dump WHERE id NOT IN (SELECT row_key FROM applied)
UNION ALL
SELECT row_key, {CUSTOMER_VALUES},
    CASE WHEN row_key IN (SELECT id FROM customer_dump) THEN 'updated' ELSE 'inserted' END
FROM applied WHERE op <> 'd'"""

TRANSACTION_CONSISTENT_REPLICA = f"""
WITH {CHANGES_CTES},
stages(stage, cutoff) AS (VALUES (1, TIMESTAMPTZ '2024-01-08 00:00:00Z'),
    (2, '2024-01-15 00:00:00Z'), (3, '2024-01-22 00:00:00Z'), (4, 'infinity')),
arrived AS (SELECT * FROM stages JOIN changes ON arrived_at < cutoff),
complete AS (
    SELECT stage, tx_id FROM arrived JOIN (SELECT DISTINCT * FROM transaction_ends) e USING (tx_id)
    WHERE e.arrived_at < cutoff GROUP BY stage, tx_id
    HAVING count(*) FILTER (table_name = 'customers') >= max(customer_count)
        AND count(*) FILTER (table_name = 'addresses') >= max(address_count)),
latest AS (
    SELECT a.* FROM arrived a LEFT JOIN complete c ON a.stage = c.stage AND a.tx_id = c.tx_id
    WHERE a.tx_id IS NULL OR c.tx_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY a.stage, table_name, row_key ORDER BY ts_ms DESC, change_id DESC) = 1),
images AS (
    SELECT 'customers' AS table_name, change_id, {CUSTOMER_VALUES} FROM customers
    UNION ALL BY NAME
    SELECT 'addresses' AS table_name, change_id, {ADDRESS_VALUES} FROM addresses)
SELECT stage, table_name, row_key, change_id, tx_id, images.* EXCLUDE (table_name, change_id)
FROM latest JOIN images USING (table_name, change_id) WHERE op <> 'd'"""
