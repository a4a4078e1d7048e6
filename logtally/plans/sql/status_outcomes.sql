SELECT
    method,
    status_code,
    CASE WHEN status_code = 200 THEN 1 ELSE 0 END AS is_success,
    CASE WHEN status_code >= 400 THEN 1 ELSE 0 END AS is_error,
    count(*) AS accesses,
    count(*) / sum(count(*)) OVER (PARTITION BY method) AS method_share
FROM request_logs
GROUP BY method, status_code
