WITH events AS (
    SELECT 'request' AS source, request_ts AS event_ts, client_ip AS ip FROM request_logs
    UNION ALL
    SELECT 'ecommerce', accessed_date, ip FROM ecommerce_logs
)
SELECT
    log_domain,
    grain,
    CASE WHEN grain <> 'all' THEN date_trunc(grain, event_ts)::DATE END AS period_start,
    count(*) AS accesses,
    count(DISTINCT ip) AS visitors
FROM events, unnest([source, 'both']) AS d(log_domain), unnest(['day', 'week', 'all']) AS g(grain)
WHERE event_ts IS NOT NULL AND ip IS NOT NULL
GROUP BY ALL
