WITH hourly AS (
    SELECT
        date_trunc('hour', request_ts) AS hour_start,
        count(*) AS accesses,
        count(*) FILTER (status_code >= 400) AS errors
    FROM request_logs
    WHERE request_ts IS NOT NULL
    GROUP BY hour_start
),
spikes AS (
    SELECT *
    FROM hourly
    WINDOW day_before AS (
        ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
    QUALIFY errors >= 5
        AND errors * sum(accesses) OVER day_before >= 3 * accesses * sum(errors) OVER day_before
),
islands AS (
    SELECT *, hour_start - to_hours(row_number() OVER (ORDER BY hour_start)) AS island FROM spikes
)
SELECT
    min(hour_start) AS incident_start,
    max(hour_start) + INTERVAL 1 HOUR AS incident_end,
    sum(accesses)::BIGINT AS total_accesses,
    sum(errors)::BIGINT AS error_count,
    max(errors / accesses) AS peak_error_rate
FROM islands
GROUP BY island
