"""SQL fragments shared by the reference queries. All timestamps are timezone-naive UTC."""

from string import ascii_lowercase, ascii_uppercase

ADDRESS_VALUES = (
    "after.customer_id, after.street, after.city, after.state, after.zip, after.type"
)
CUSTOMER_VALUES = "after.first_name, after.last_name, after.email"


def normalize_text_sql(expr: str) -> str:
    return f"translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def net_changes(old_table: str, new_table: str) -> str:
    """Build SQL that diffs two tables on ``row_key``, returning inserts, updates and deletes."""
    return f"""
    SELECT row_key, if(row_key IN (SELECT row_key FROM {old_table}), 'update', 'insert') AS net_op,
        * EXCLUDE (row_key)
    FROM (SELECT * FROM {new_table} EXCEPT SELECT * FROM {old_table})
    UNION ALL
    SELECT row_key, 'delete', * EXCLUDE (row_key) FROM {old_table} ANTI JOIN {new_table} USING (row_key)"""


def _changes(log_table: str) -> str:
    return f"""
    SELECT *, epoch_ms(ts_ms) AS ts,
        epoch_ms(lead(ts_ms) OVER in_order) AS next_ts,
        lag(change_id) OVER in_order AS previous_change_id,
        coalesce(lag(op) OVER in_order, 'd') <> 'd' AS was_live,
        lag(after) OVER in_order AS previous_after
    FROM (SELECT DISTINCT * FROM {log_table} WHERE op IN ('c', 'r', 'u', 'd') AND ts_ms IS NOT NULL)
    WINDOW in_order AS (PARTITION BY row_key ORDER BY ts_ms, change_id)"""


# Each table's changes with lag/lead columns, and its current non-deleted rows.
CHANGES_CTES = f"""
customers AS ({_changes("customer_changes")}),
addresses AS ({_changes("address_changes")}),
live_customers AS (SELECT * FROM customers WHERE next_ts IS NULL AND op <> 'd'),
live_addresses AS (SELECT * FROM addresses WHERE next_ts IS NULL AND op <> 'd'),
changes AS (
    SELECT 'customers' AS table_name, * EXCLUDE (before, after, previous_after) FROM customers
    UNION ALL
    SELECT 'addresses', * EXCLUDE (before, after, previous_after) FROM addresses
)"""

CLICK_JOIN_CONDITION = (
    "c.ads_id = i.ads_id AND c.ts BETWEEN i.ts AND i.ts + INTERVAL 1 HOUR"
)
UTC_COLUMNS = "* REPLACE (ts AT TIME ZONE 'UTC' AS ts, arrived_at AT TIME ZONE 'UTC' AS arrived_at)"

# Deduplicated ad events with non-null timestamps, and a clicked flag for each impression.
AD_EVENTS_CTES = f"""
impressions AS (SELECT DISTINCT {UTC_COLUMNS} FROM ad_impressions WHERE ts IS NOT NULL),
clicks AS (SELECT DISTINCT {UTC_COLUMNS} FROM ad_clicks WHERE ts IS NOT NULL),
flagged AS (SELECT *, EXISTS (SELECT 1 FROM clicks c WHERE {CLICK_JOIN_CONDITION}) AS hit FROM impressions i)"""

CTR_AGGREGATES = """count(*) AS impressions, count(*) FILTER (hit) AS clicked,
    count(*) FILTER (hit) / count(*) AS ctr"""

# Broker records with the schema ID parsed from the header, or null if the header is invalid.
RECORDS_CTE = """
records AS (
    SELECT * REPLACE (broker_ts AT TIME ZONE 'UTC' AS broker_ts),
        CASE WHEN octet_length(msg_value) > 5 AND starts_with(hex(msg_value), '00')
            THEN ('0x' || substr(hex(msg_value), 3, 8))::BIGINT END AS schema_id
    FROM topic_records
)"""
