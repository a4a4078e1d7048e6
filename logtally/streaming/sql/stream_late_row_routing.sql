WITH clocked AS (
    SELECT
        status_code,
        date_trunc('hour', request_ts) AS hour_start,
        max(request_ts) FILTER (request_ts <= landed_at) OVER (
            ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock,
        hour_start IS NULL OR coalesce(clock >= hour_start + INTERVAL 3 HOUR, false) AS is_late
    FROM request_logs
)
SELECT
    hour_start,
    count(*) FILTER (NOT is_late) AS on_time_rows,
    count(*) FILTER (NOT is_late AND status_code >= 400) AS on_time_errors,
    count(*) FILTER (is_late) AS late_rows
FROM clocked
GROUP BY hour_start
