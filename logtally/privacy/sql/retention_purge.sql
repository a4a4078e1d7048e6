WITH aged AS (
    SELECT *, coalesce(request_ts, landed_at)::DATE AS log_date, log_date < '2025-03-17' AS expired
    FROM request_logs
)
SELECT
    log_date,
    count(*) FILTER (NOT expired) AS detail_rows,
    count(DISTINCT [uri]) FILTER (expired) AS summary_rows,
    count(*) FILTER (expired) AS summarized_accesses,
    count(*) FILTER (expired AND status_code >= 400) AS summarized_errors
FROM aged
GROUP BY log_date
