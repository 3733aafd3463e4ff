"""Reference SQL for ``attribution``. Unlike the plans, these queries build every matching pair."""

from rowtide.plans.common_sql import (
    AD_EVENTS_CTES,
    CHANGES_CTES,
    CLICK_JOIN_CONDITION,
    CTR_AGGREGATES,
    normalize_text_sql,
)

CLICK_PER_IMPRESSION = f"""
WITH {AD_EVENTS_CTES}
SELECT i.ads_id, impression_id, i.ts AS impression_ts, click_id, c.ts AS click_ts
FROM impressions i LEFT JOIN clicks c ON {CLICK_JOIN_CONDITION}"""

CLICK_THROUGH_RATE = f"WITH {AD_EVENTS_CTES} SELECT ads_id, {CTR_AGGREGATES} FROM flagged GROUP BY ads_id"

LAST_TOUCH_ATTRIBUTION = f"""
WITH {AD_EVENTS_CTES}
SELECT click_id, c.ads_id, c.ts AS click_ts, impression_id, i.ts AS impression_ts, placement,
    (epoch_us(c.ts) - epoch_us(i.ts)) // 1000 AS delay_ms
FROM clicks c LEFT JOIN impressions i ON {CLICK_JOIN_CONDITION}
QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY i.ts DESC, impression_id DESC) = 1"""

SHARED_CLICK_CREDIT = f"""
WITH {AD_EVENTS_CTES},
shares AS (
    SELECT impression_id, i.ads_id, 1 / count(*) OVER (PARTITION BY click_id) AS share
    FROM impressions i JOIN clicks c ON {CLICK_JOIN_CONDITION}
)
SELECT impression_id, ads_id, count(*) AS matched_clicks, sum(share) AS credit
FROM shares GROUP BY ALL"""

CTR_BY_ATTRIBUTION_WINDOW = f"""
WITH {AD_EVENTS_CTES},
tried AS (
    SELECT ads_id, window_minutes, EXISTS (
        SELECT 1 FROM clicks c
        WHERE c.ads_id = i.ads_id AND c.ts BETWEEN i.ts AND i.ts + to_minutes(window_minutes)
    ) AS hit
    FROM (SELECT *, unnest([1, 10, 60, 1440]) AS window_minutes FROM impressions) i
)
SELECT ads_id, window_minutes, {CTR_AGGREGATES} FROM tried GROUP BY ads_id, window_minutes"""

CLICK_DELAY_HISTOGRAM = f"""
WITH {AD_EVENTS_CTES},
delays AS (
    SELECT impression_id, placement,
        (min(epoch_us(c.ts) - epoch_us(i.ts)) // 60000000)::INT AS delay_minute
    FROM impressions i JOIN clicks c ON {CLICK_JOIN_CONDITION} GROUP BY impression_id, placement
)
SELECT DISTINCT placement, delay_minute,
    count(*) OVER (PARTITION BY placement, delay_minute) AS impressions,
    cume_dist() OVER (PARTITION BY placement ORDER BY delay_minute) AS cumulative_share
FROM delays"""

TOP_ADS_DAILY = f"""
WITH {AD_EVENTS_CTES},
daily AS (
    SELECT ts::DATE AS impression_date, ads_id, {CTR_AGGREGATES}
    FROM flagged WHERE ads_id IS NOT NULL GROUP BY impression_date, ads_id
)
SELECT impression_date,
    row_number() OVER (PARTITION BY impression_date ORDER BY clicked DESC, impressions, ads_id)::INT
        AS rank_no,
    ads_id, impressions, clicked, ctr
FROM daily QUALIFY rank_no <= 10"""

CTR_ROLLUP = f"""
WITH {AD_EVENTS_CTES}
SELECT CASE grouping(impression_date, placement, device)
        WHEN 0 THEN 'device' WHEN 1 THEN 'placement' WHEN 3 THEN 'day' ELSE 'total' END AS grain,
    impression_date, placement, device, {CTR_AGGREGATES}
FROM (SELECT *, ts::DATE AS impression_date FROM flagged)
GROUP BY ROLLUP (impression_date, placement, device) HAVING count(*) > 0"""

CTR_SMOOTHED = f"""
WITH per_ad AS ({CLICK_THROUGH_RATE})
SELECT *, avg(ctr) OVER () AS prior_mean,
    CASE WHEN min(ctr) OVER () = max(ctr) OVER () OR bool_and(ctr IN (0, 1)) OVER () THEN 0
        ELSE prior_mean * (1 - prior_mean) / var_pop(ctr) OVER () - 1 END AS prior_strength,
    (clicked + prior_strength * prior_mean) / (impressions + prior_strength) AS smoothed_ctr
FROM per_ad WHERE ads_id IS NOT NULL"""

CTR_BY_CUSTOMER_DOMAIN = f"""
WITH {AD_EVENTS_CTES}, {CHANGES_CTES}
SELECT CASE WHEN op <> 'd' AND contains(after.email, '@')
        THEN {normalize_text_sql("string_split(after.email, '@')[-1]")} END AS email_domain, {CTR_AGGREGATES}
FROM flagged i LEFT JOIN customers c
    ON c.row_key = i.customer_id AND c.ts <= i.ts AND coalesce(next_ts, 'infinity') > i.ts
GROUP BY email_domain"""

DAILY_CTR_LATE_MERGE = f"""
WITH {AD_EVENTS_CTES},
counted AS (
    SELECT *, greatest(arrived_at, (SELECT min(c.arrived_at) FROM clicks c WHERE {CLICK_JOIN_CONDITION}))
        AS final_at
    FROM flagged i
)
SELECT ts::DATE AS impression_date, ads_id, {CTR_AGGREGATES},
    CASE WHEN max(final_at) < '2024-01-08' THEN 1 WHEN max(final_at) < '2024-01-15' THEN 2
        WHEN max(final_at) < '2024-01-22' THEN 3 ELSE 4 END AS last_load
FROM counted GROUP BY impression_date, ads_id"""

CTR_BY_EXPOSURE = f"""
WITH {AD_EVENTS_CTES},
numbered AS (
    SELECT row_number() OVER (PARTITION BY ads_id, viewer_id ORDER BY ts, impression_id) AS nth,
        EXISTS (SELECT 1 FROM clicks c WHERE {CLICK_JOIN_CONDITION} AND c.viewer_id = i.viewer_id) AS hit
    FROM impressions i WHERE ads_id IS NOT NULL AND viewer_id IS NOT NULL
),
bands AS (SELECT 1 << n AS first_exposure, (2 << n) - 1 AS last_exposure FROM range(60) powers(n))
SELECT first_exposure, last_exposure, {CTR_AGGREGATES}
FROM numbered JOIN bands ON nth BETWEEN first_exposure AND last_exposure
GROUP BY first_exposure, last_exposure"""

BILLABLE_CLICKS_DAILY = f"""
WITH {AD_EVENTS_CTES},
judged AS (
    SELECT *, EXISTS (SELECT 1 FROM impressions i WHERE {CLICK_JOIN_CONDITION}) AS matched, EXISTS (
        SELECT 1 FROM clicks earlier
        WHERE earlier.ads_id = c.ads_id AND earlier.viewer_id = c.viewer_id
            AND earlier.ts BETWEEN c.ts - INTERVAL 1 MINUTE AND c.ts
            AND (earlier.ts < c.ts OR earlier.click_id < c.click_id)
    ) AS again
    FROM clicks c
)
SELECT ts::DATE AS click_date, ads_id, count(*) AS clicks,
    count(*) FILTER (NOT matched) AS unmatched, count(*) FILTER (matched AND again) AS repeated,
    count(*) FILTER (matched AND NOT again) AS billable
FROM judged GROUP BY ALL"""
