WITH events AS (
    SELECT 'request' AS log_domain, request_ts AS event_ts
    FROM request_logs
    UNION ALL
    SELECT 'ecommerce', accessed_date
    FROM ecommerce_logs
)
SELECT
    log_domain,
    lag(event_ts) OVER (PARTITION BY log_domain ORDER BY event_ts) AS gap_start,
    event_ts AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_secs
FROM events
WHERE event_ts IS NOT NULL
QUALIFY gap_secs > 1800
