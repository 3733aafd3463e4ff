"""SQL specifications for ``monitoring``. Estimates are tested against error bounds instead."""

from rowtide.catalog import ADDRESSES, CUSTOMERS
from rowtide.plans.common_sql import (
    AD_EVENTS_CTES,
    CHANGES_CTES,
    CUSTOMER_VALUES,
    RECORDS_CTE,
    normalize_text_sql,
    net_changes,
)

FRESHNESS_GAPS = """
WITH times AS (
    SELECT 'customer_changes' AS feed, epoch_ms(ts_ms) AS ts FROM customer_changes
    UNION SELECT 'address_changes', epoch_ms(ts_ms) FROM address_changes
    UNION SELECT 'ad_impressions', ts AT TIME ZONE 'UTC' FROM ad_impressions
    UNION SELECT 'ad_clicks', ts AT TIME ZONE 'UTC' FROM ad_clicks
),
neighbours AS (
    SELECT feed, lag(ts) OVER (PARTITION BY feed ORDER BY ts) AS gap_start, ts AS gap_end FROM times
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000 AS gap_ms
FROM neighbours WHERE gap_end > gap_start + INTERVAL 1 HOUR"""

_EVENT_LATENESS_CTES = f"""{AD_EVENTS_CTES},
events AS (
    SELECT 'impressions' AS feed, impression_id AS event_id, ts, arrived_at FROM impressions
    UNION ALL SELECT 'clicks', click_id, ts, arrived_at FROM clicks
),
compared AS (
    SELECT *, max(ts) OVER (
        PARTITION BY feed ORDER BY epoch_us(arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_ts
    FROM events
)"""

LATENESS_BOUND_LOSSES = f"""
WITH {_EVENT_LATENESS_CTES}
SELECT feed, lateness_minutes, count(*) AS events,
    count(*) FILTER (newest_ts > ts + to_minutes(lateness_minutes)) AS late_events,
    late_events / count(*) AS late_share
FROM (SELECT *, unnest([1, 10, 60, 120, 180, 720, 4320]) AS lateness_minutes FROM compared)
GROUP BY feed, lateness_minutes"""

LATE_ROW_AUDIT = f"""
WITH {_EVENT_LATENESS_CTES}
SELECT *, (epoch_us(newest_ts) - epoch_us(ts)) // 1000 AS behind_ms
FROM compared WHERE newest_ts > ts + to_hours(CASE feed WHEN 'clicks' THEN 3 ELSE 2 END)"""

DUMP_RECONCILIATION = f"""
WITH {CHANGES_CTES},
replayed AS (
    SELECT row_key AS id, {CUSTOMER_VALUES} FROM customers
    WHERE op <> 'd' AND ts < '2024-01-15' AND coalesce(next_ts >= '2024-01-15', true)
)
SELECT id, 'only_in_dump' AS finding, NULL AS differing_fields
FROM customer_dump ANTI JOIN replayed USING (id)
UNION ALL
SELECT id, 'only_in_log', NULL FROM replayed ANTI JOIN customer_dump USING (id)
UNION ALL
SELECT id, 'different', concat_ws(',',
    CASE WHEN d.first_name IS DISTINCT FROM r.first_name THEN 'first_name' END,
    CASE WHEN d.last_name IS DISTINCT FROM r.last_name THEN 'last_name' END,
    CASE WHEN d.email IS DISTINCT FROM r.email THEN 'email' END) AS fields
FROM customer_dump d JOIN replayed r USING (id) WHERE fields <> ''"""

_BEFORE_IMAGE_MISMATCH = "before.{0} IS DISTINCT FROM previous_after.{0}"
_FAULTS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, change_id, row_key,
        CASE WHEN op = 'c' AND was_live THEN 'create_on_live'
            WHEN op IN ('c', 'r') THEN NULL
            WHEN NOT was_live THEN 'missing_create'
            WHEN before IS NULL THEN 'missing_before'
            WHEN {" OR ".join(map(_BEFORE_IMAGE_MISMATCH.format, table.fields))} THEN 'before_mismatch'
        END AS fault,
        previous_change_id
    FROM {table.name}""" for table in (CUSTOMERS, ADDRESSES))

CHANGE_SEQUENCE_FAULTS = (
    f"WITH {CHANGES_CTES} SELECT * FROM ({_FAULTS}) WHERE fault IS NOT NULL"
)

LIVE_ROW_CONSTRAINT_CHECKS = f"""
WITH {CHANGES_CTES},
emails AS (SELECT row_key, after.email, {normalize_text_sql("after.email")} AS spelling FROM live_customers),
checked AS (
    SELECT CASE WHEN coalesce(spelling, '') = '' THEN 'missing_email'
            WHEN count(*) OVER (PARTITION BY spelling) > 1 THEN 'duplicate_email' END AS rule_name,
        row_key, email AS bad_value
    FROM emails
    UNION ALL
    SELECT CASE WHEN after.customer_id IS NULL THEN 'missing_customer'
            WHEN after.customer_id NOT IN (SELECT row_key FROM customers) THEN 'unknown_customer'
            WHEN after.customer_id NOT IN (SELECT row_key FROM live_customers)
                THEN 'deleted_customer' END,
        row_key, after.customer_id
    FROM live_addresses
)
SELECT * FROM checked WHERE rule_name IS NOT NULL"""

_FIELD_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, ts::DATE AS change_date, '{field}' AS field_name,
        after.{field} AS value
    FROM {table.name} WHERE after IS NOT NULL"""
    for table in (CUSTOMERS, ADDRESSES)
    for field in table.fields
)

CHANGE_COLUMN_PROFILE = f"""
WITH {CHANGES_CTES}
SELECT table_name, change_date, field_name, count(*) AS images,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (replace(value, ' ', '') = '') AS blank_values,
    count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM ({_FIELD_VALUES}) GROUP BY ALL"""

CHANGE_VOLUME_STREAM = f"""
WITH {CHANGES_CTES}
SELECT table_name, date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (op = 'c') AS creates, count(*) FILTER (op = 'r') AS snapshot_reads,
    count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    max(floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000))::BIGINT AS max_delay_ms
FROM changes GROUP BY ALL"""

CHANGE_VOLUME_ANOMALIES = f"""
WITH {RECORDS_CTE},
days AS (SELECT DISTINCT broker_ts::DATE::TIMESTAMP AS day FROM records),
hours AS (SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS hour FROM days),
grid AS (
    SELECT topic, unnest((SELECT list(hour) FROM hours)) AS hour_start
    FROM (SELECT DISTINCT topic FROM records)
),
counts AS (
    SELECT g.topic, hour_start, count(r.topic) AS records
    FROM grid g
    LEFT JOIN records r ON r.topic = g.topic AND date_trunc('hour', broker_ts) = hour_start
    GROUP BY ALL
),
typical AS (
    SELECT *, median(records) OVER (PARTITION BY topic, hour(hour_start)) AS usual FROM counts
)
SELECT *, median(abs(records - usual)) OVER (PARTITION BY topic, hour(hour_start)) AS spread,
    CASE WHEN records - usual > 3 * greatest(spread, 1) THEN 'high'
        WHEN usual - records > 3 * greatest(spread, 1) THEN 'low' ELSE 'normal' END AS verdict
FROM typical"""

DUMP_REPAIR_CHANGES = f"""
WITH {CHANGES_CTES},
rebuilt AS (SELECT row_key, {CUSTOMER_VALUES} FROM live_customers WHERE ts < '2024-01-15'),
dumped AS (
    SELECT id AS row_key, * EXCLUDE (id) FROM customer_dump
    WHERE id NOT IN (SELECT row_key FROM customers WHERE ts >= '2024-01-15')
)
{net_changes("rebuilt", "dumped")}"""

TRANSACTION_LOSS_AUDIT = f"""
WITH {CHANGES_CTES},
received AS (
    SELECT tx_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at,
        count(*) FILTER (table_name = 'customers') AS n_customers,
        count(*) FILTER (table_name = 'addresses') AS n_addresses
    FROM changes WHERE tx_id IS NOT NULL GROUP BY tx_id),
compared AS (
    SELECT tx_id, customer_count, coalesce(n_customers, 0) AS customer_received,
        address_count, coalesce(n_addresses, 0) AS address_received,
        least(first_at, arrived_at) AT TIME ZONE 'UTC' AS first_arrived_at,
        greatest(last_at, arrived_at) AT TIME ZONE 'UTC' AS last_arrived_at
    FROM received FULL JOIN (SELECT DISTINCT * FROM transaction_ends) USING (tx_id))
SELECT tx_id, CASE
    WHEN customer_count IS NULL THEN 'no_end'
    WHEN customer_received < customer_count OR address_received < address_count
        THEN 'missing_changes'
    WHEN customer_received > customer_count OR address_received > address_count
        THEN 'surplus_changes'
    END AS fault, * EXCLUDE (tx_id)
FROM compared WHERE fault IS NOT NULL"""
