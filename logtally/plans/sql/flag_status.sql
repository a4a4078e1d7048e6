SELECT
    request_ts,
    method,
    uri,
    status_code,
    CASE WHEN status_code = 200 THEN 1 ELSE 0 END AS is_success,
    CASE WHEN status_code >= 400 THEN 1 ELSE 0 END AS is_error
FROM request_logs
