WITH loaded AS (
    SELECT *, date_trunc('week', landed_at)::DATE AS week FROM request_logs
),
loads AS (
    SELECT DISTINCT uri, week AS load_week FROM loaded
)
SELECT
    load_week,
    uri,
    count(*) AS total_accesses,
    count(DISTINCT client_ip) AS unique_visitors,
    avg(response_size_bytes) AS avg_response_size,
    count(*) FILTER (status_code = 200) AS success_count,
    count(*) FILTER (status_code >= 400) AS error_count,
    unique_visitors - count(DISTINCT client_ip) FILTER (week < load_week) AS new_visitors
FROM loads JOIN loaded USING (uri)
WHERE week <= load_week
GROUP BY load_week, uri
