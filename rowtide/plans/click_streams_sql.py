"""Reference SQL for ``click_streams``. A stream's final output must match the batch result."""

from rowtide.plans.common_sql import (
    AD_EVENTS_CTES,
    UTC_COLUMNS,
    CLICK_JOIN_CONDITION,
    CTR_AGGREGATES,
)

IMPRESSION_OUTCOME_STREAM = f"""
WITH {AD_EVENTS_CTES}
SELECT impression_id, i.ads_id, i.ts AS impression_ts, count(click_id) AS matched_clicks,
    min(c.ts) AS first_click_ts, max(c.ts) AS last_click_ts
FROM impressions i LEFT JOIN clicks c ON {CLICK_JOIN_CONDITION} GROUP BY ALL"""

UNMATCHED_CLICKS_STREAM = f"""
WITH {AD_EVENTS_CTES}
SELECT click_id, ads_id, viewer_id, ts AS click_ts
FROM clicks c WHERE NOT EXISTS (SELECT 1 FROM impressions i WHERE {CLICK_JOIN_CONDITION})"""

CTR_SLIDING_STREAM = f"""
WITH {AD_EVENTS_CTES}
SELECT placement, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start, {CTR_AGGREGATES}
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM flagged) GROUP BY placement, window_start"""

CLICK_BURSTS_STREAM = f"""
WITH {AD_EVENTS_CTES},
gaps AS (
    SELECT *, coalesce(ts > lag(ts) OVER in_order + INTERVAL 60 SECOND, true) AS opens
    FROM clicks WHERE viewer_id IS NOT NULL AND ads_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY viewer_id, ads_id ORDER BY ts)
),
sessions AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY viewer_id, ads_id ORDER BY ts) AS session FROM gaps
)
SELECT viewer_id, ads_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS click_count
FROM sessions GROUP BY viewer_id, ads_id, session HAVING count(*) >= 5"""

CLICK_JOIN_LATE_ROWS_STREAM = f"""
WITH {AD_EVENTS_CTES}
SELECT CASE WHEN click_id IS NULL THEN 'unclicked' ELSE 'matched' END AS outcome,
    impression_id, click_id, i.ads_id
FROM impressions i LEFT JOIN clicks c ON {CLICK_JOIN_CONDITION} AND c.arrived_at <= c.ts + INTERVAL 3 HOUR
WHERE i.arrived_at <= i.ts + INTERVAL 2 HOUR
UNION ALL
SELECT 'late_impression', impression_id, NULL, ads_id
FROM impressions WHERE arrived_at > ts + INTERVAL 2 HOUR
UNION ALL
SELECT 'late_click', NULL, click_id, ads_id FROM clicks WHERE arrived_at > ts + INTERVAL 3 HOUR"""

CLICK_JOIN_WATERMARK_DROPS = f"""
WITH impressions AS (SELECT {UTC_COLUMNS} FROM ad_impressions),
clicks AS (SELECT {UTC_COLUMNS} FROM ad_clicks)
SELECT i.ads_id, impression_id, i.ts AS impression_ts, click_id, c.ts AS click_ts
FROM (FROM impressions WHERE ts >= time_bucket(INTERVAL 15 MINUTE, arrived_at) - INTERVAL 2 HOUR) i
LEFT JOIN (FROM clicks WHERE ts >= time_bucket(INTERVAL 15 MINUTE, arrived_at) - INTERVAL 3 HOUR) c
    ON {CLICK_JOIN_CONDITION}"""
