"""SQL specifications for ``tables``."""

from rowtide.plans.common_sql import ADDRESS_VALUES, CHANGES_CTES, CUSTOMER_VALUES

CUSTOMERS_CURRENT_STATE = f"""
WITH {CHANGES_CTES}
SELECT row_key, {CUSTOMER_VALUES}, ts AS changed_at FROM live_customers"""

ADDRESSES_AS_OF = f"""
WITH {CHANGES_CTES},
moments AS (SELECT unnest(['2024-01-08', '2024-01-15', '2024-01-22'])::TIMESTAMP AS as_of)
SELECT as_of, row_key, {ADDRESS_VALUES}, ts AS changed_at
FROM moments JOIN addresses ON ts <= as_of AND coalesce(next_ts, 'infinity') > as_of
WHERE op <> 'd'"""

CUSTOMER_HISTORY = f"""
WITH {CHANGES_CTES},
turns AS (
    SELECT *, lead(ts) OVER (PARTITION BY row_key ORDER BY ts_ms, change_id) AS valid_to
    FROM customers
    WHERE op = 'd' OR NOT was_live
        OR after.first_name IS DISTINCT FROM previous_after.first_name
        OR after.last_name IS DISTINCT FROM previous_after.last_name
        OR after.email IS DISTINCT FROM previous_after.email
)
SELECT row_key, row_number() OVER (PARTITION BY row_key ORDER BY ts_ms, change_id) AS version_no,
    {CUSTOMER_VALUES}, ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM turns WHERE op <> 'd'"""

DAILY_LIVE_ROWS = f"""
WITH {CHANGES_CTES},
days AS (
    SELECT table_name, ts::DATE AS change_date,
        count(*) FILTER (op <> 'd' AND NOT was_live) AS added,
        count(*) FILTER (op = 'd' AND was_live) AS removed
    FROM changes GROUP BY ALL
)
SELECT *, (
    SELECT count(*) FROM changes c
    WHERE c.table_name = d.table_name AND op <> 'd' AND ts < change_date + 1
        AND coalesce(next_ts, 'infinity') >= change_date + 1
) AS live_rows
FROM days d"""

CUSTOMERS_WITH_ADDRESSES = f"""
WITH {CHANGES_CTES}
SELECT c.row_key AS customer_id, c.after.first_name, c.after.last_name, c.after.email,
    count(a.row_key) OVER (PARTITION BY c.row_key) AS address_count,
    a.row_key AS address_id, a.after.street, a.after.city, a.after.state
FROM live_customers c LEFT JOIN live_addresses a ON a.after.customer_id = c.row_key
QUALIFY row_number() OVER (PARTITION BY c.row_key ORDER BY a.ts_ms DESC, a.change_id DESC) = 1"""

ADDRESS_OWNER_AS_OF = f"""
WITH {CHANGES_CTES},
probes AS (
    SELECT change_id, row_key AS address_id, op, ts,
        CASE WHEN op = 'd' THEN before.customer_id ELSE after.customer_id END AS customer_id
    FROM addresses
)
SELECT a.*,
    CASE WHEN c.op IS NULL THEN 'unknown' WHEN c.op = 'd' THEN 'deleted' ELSE 'live' END
        AS owner_status,
    CASE WHEN c.op <> 'd' THEN c.after.last_name END AS last_name,
    CASE WHEN c.op <> 'd' THEN c.after.email END AS email
FROM probes a LEFT JOIN customers c
    ON c.row_key = a.customer_id AND c.ts <= a.ts AND coalesce(c.next_ts, 'infinity') > a.ts"""

CUSTOMER_ADDRESS_PERIODS = f"""
WITH {CHANGES_CTES}
SELECT a.change_id AS address_change_id, c.change_id AS customer_change_id,
    a.row_key AS address_id, c.row_key AS customer_id, c.after.email, a.after.city,
    greatest(a.ts, c.ts) AS valid_from, least(a.next_ts, c.next_ts) AS valid_to
FROM addresses a JOIN customers c ON a.after.customer_id = c.row_key
WHERE a.op <> 'd' AND c.op <> 'd' AND valid_from < coalesce(valid_to, 'infinity')"""
