WITH marked AS (
    SELECT *, request_ts > lag(request_ts) OVER visit + INTERVAL 30 MINUTE AS follows_gap
    FROM request_logs
    WHERE client_ip IS NOT NULL AND request_ts IS NOT NULL
    WINDOW visit AS (PARTITION BY client_ip ORDER BY request_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY client_ip ORDER BY request_ts) AS number
    FROM marked
)
SELECT
    sha256(client_ip) AS client_ip_hash,
    min(request_ts) AS session_start,
    max(request_ts) AS session_end,
    count(*) AS requests,
    count(DISTINCT uri) AS distinct_uris,
    count(*) FILTER (status_code >= 400) AS error_count,
    first(uri ORDER BY request_ts, uri NULLS FIRST) AS entry_uri,
    last(uri ORDER BY request_ts, uri NULLS FIRST) AS exit_uri
FROM numbered
GROUP BY client_ip, number
