SELECT uri, count(DISTINCT client_ip) AS unique_visitors
FROM request_logs
GROUP BY uri
