WITH events AS (
    SELECT 'request' AS log_domain, request_ts AS event_ts FROM request_logs
    UNION ALL
    SELECT 'ecommerce', accessed_date FROM ecommerce_logs
),
calendar AS (
    SELECT unnest(['request', 'ecommerce']) AS log_domain, range AS hour_start
    FROM range(TIMESTAMPTZ '2025-03-03', TIMESTAMPTZ '2025-03-31', INTERVAL 1 HOUR)
)
SELECT
    log_domain,
    hour_start,
    count(event_ts) AS actual_rows,
    avg(actual_rows) FILTER (hour_start < '2025-03-24') OVER (PARTITION BY log_domain) AS past_mean
FROM calendar
LEFT JOIN (SELECT *, date_trunc('hour', event_ts) AS hour_start FROM events)
    USING (log_domain, hour_start)
GROUP BY log_domain, hour_start
QUALIFY hour_start >= '2025-03-24'
