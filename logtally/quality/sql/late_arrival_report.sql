WITH events AS (
    SELECT 'request' AS log_domain, request_ts AS event_ts, landed_at
    FROM request_logs
    UNION ALL
    SELECT 'ecommerce', accessed_date, landed_at
    FROM ecommerce_logs
)
SELECT
    log_domain,
    event_ts::DATE AS log_date,
    count(*) AS row_count,
    count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay > 7200) AS over_two_hours,
    count(*) FILTER (delay > 86400) AS over_one_day,
    max(delay) AS max_delay_secs
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(event_ts)) / 1e6 AS delay FROM events)
GROUP BY log_domain, log_date
