SELECT uri, count(*) FILTER (status_code = 200) AS success_count
FROM request_logs
GROUP BY uri
