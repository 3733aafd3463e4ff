"""SQL specifications for ``recovery``: results must match those of an uninterrupted run."""

from rowtide.plans.common_sql import UTC_COLUMNS, CLICK_JOIN_CONDITION

CLICK_JOIN_RESTART_AFTER_STOP = f"""
SELECT i.ads_id, impression_id, i.ts AS impression_ts, click_id, c.ts AS click_ts
FROM (SELECT {UTC_COLUMNS} FROM ad_impressions WHERE ts IS NOT NULL) i
LEFT JOIN (SELECT {UTC_COLUMNS} FROM ad_clicks) c ON {CLICK_JOIN_CONDITION}"""

CLICK_JOIN_CRASH_MID_BATCH = CLICK_JOIN_RESTART_AFTER_STOP
