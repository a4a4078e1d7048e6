WITH instants AS (
    SELECT uri, request_ts, min(status_code) >= 400 AS is_failing, count(*) AS requests
    FROM request_logs
    WHERE uri IS NOT NULL AND request_ts IS NOT NULL AND status_code IS NOT NULL
    GROUP BY uri, request_ts
),
with_recovery AS (
    SELECT
        *,
        min(request_ts) FILTER (NOT is_failing)
            OVER (PARTITION BY uri ORDER BY request_ts DESC) AS recovered_at
    FROM instants
)
SELECT
    uri,
    min(request_ts) AS first_error_at,
    max(request_ts) AS last_error_at,
    sum(requests)::BIGINT AS error_count,
    recovered_at
FROM with_recovery
WHERE is_failing
GROUP BY uri, recovered_at
HAVING error_count >= 5
