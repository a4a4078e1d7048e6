SELECT uri, count(*) AS total_accesses, TIMESTAMPTZ '2025-04-10 00:00:00+00' AS processed_at
FROM request_logs
GROUP BY uri
