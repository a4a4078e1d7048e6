WITH loads AS (
    SELECT
        client_ip,
        request_ts,
        count(*) OVER (
            PARTITION BY client_ip
            ORDER BY epoch_us(request_ts) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
        ) AS in_minute
    FROM request_logs
    WHERE client_ip IS NOT NULL AND request_ts IS NOT NULL
)
SELECT
    sha256(client_ip) AS client_ip_hash,
    max(in_minute) AS peak_load,
    first(request_ts ORDER BY in_minute DESC, request_ts) AS peak_at,
    count(*) FILTER (in_minute > 20) AS requests_over_limit,
    count(*) AS total_requests
FROM loads
GROUP BY client_ip
HAVING peak_load > 20
