SELECT uri, avg(response_size_bytes) AS avg_response_size
FROM request_logs
GROUP BY uri
