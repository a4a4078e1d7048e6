WITH sorted AS (
    SELECT
        uri,
        count(response_size_bytes) AS n,
        list(response_size_bytes ORDER BY response_size_bytes NULLS LAST) AS sizes
    FROM request_logs
    GROUP BY uri
)
SELECT
    uri,
    n AS sized_requests,
    sizes[(50 * n + 99) // 100] AS p50,
    sizes[(95 * n + 99) // 100] AS p95,
    sizes[(99 * n + 99) // 100] AS p99,
    sizes[n] AS max_size
FROM sorted
