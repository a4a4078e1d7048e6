SELECT
    request_ts::DATE AS log_date,
    if(status_code = 200, 'success', if(status_code >= 400, 'error', 'other')) AS outcome,
    list(response_size_bytes ORDER BY response_size_bytes) AS sizes
FROM request_logs
WHERE request_ts IS NOT NULL AND response_size_bytes IS NOT NULL
GROUP BY ALL
