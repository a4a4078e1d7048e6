SELECT
    uri,
    valid_from,
    lead(valid_from) OVER (PARTITION BY uri ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current,
    count(*) AS total_accesses,
    count(DISTINCT client_ip) AS unique_visitors,
    avg(response_size_bytes) AS avg_response_size,
    count(*) FILTER (status_code = 200) AS success_count,
    count(*) FILTER (status_code >= 400) AS error_count
FROM (SELECT *, landed_at::DATE AS valid_from FROM request_logs)
WHERE uri IS NOT NULL
GROUP BY uri, valid_from
