SELECT uri, count(*) FILTER (status_code >= 400) AS error_count
FROM request_logs
GROUP BY uri
