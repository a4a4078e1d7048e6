SELECT
    uri,
    count(*) AS total_accesses,
    count(DISTINCT client_ip) AS unique_visitors,
    avg(response_size_bytes) AS avg_response_size,
    count(*) FILTER (status_code = 200) AS success_count,
    count(*) FILTER (status_code >= 400) AS error_count,
    TIMESTAMPTZ '2025-04-10 00:00:00+00' AS processed_at
FROM request_logs
GROUP BY uri
