SELECT
    request_ts::DATE AS log_date,
    uri,
    count(*) AS total_accesses,
    count(DISTINCT client_ip) AS unique_visitors,
    avg(response_size_bytes) AS avg_response_size,
    count(*) FILTER (status_code = 200) AS success_count,
    count(*) FILTER (status_code >= 400) AS error_count
FROM request_logs
GROUP BY log_date, uri
