WITH per_uri AS (
    SELECT
        request_ts::DATE AS log_date,
        uri,
        count(*) AS total_accesses,
        count(*) FILTER (status_code >= 400) AS error_count,
        count(DISTINCT client_ip) FILTER (status_code >= 400) AS affected_visitors
    FROM request_logs
    WHERE request_ts IS NOT NULL AND uri IS NOT NULL
    GROUP BY log_date, uri
)
SELECT
    log_date,
    row_number() OVER (PARTITION BY log_date ORDER BY error_count DESC, uri)::INT AS error_rank,
    * EXCLUDE (log_date),
    error_count / sum(error_count) OVER (PARTITION BY log_date) AS error_share
FROM per_uri
WHERE error_count > 0
QUALIFY error_rank <= 10
