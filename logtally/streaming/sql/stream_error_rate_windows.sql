WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, request_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM request_logs
    WHERE request_ts IS NOT NULL
)
SELECT
    window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS total_accesses,
    count(*) FILTER (status_code = 200) AS success_count,
    count(*) FILTER (status_code >= 400) AS error_count,
    error_count / total_accesses AS error_rate,
    coalesce(sum(response_size_bytes), 0)::BIGINT AS total_bytes
FROM windowed
GROUP BY window_start
