SELECT uri, count(*) AS total_accesses
FROM request_logs
GROUP BY uri
