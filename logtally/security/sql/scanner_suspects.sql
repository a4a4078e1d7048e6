WITH per_uri AS (
    SELECT
        client_ip,
        request_ts::DATE AS log_date,
        uri,
        count(*) AS requests,
        count(*) FILTER (status_code = 404) AS misses,
        min(request_ts) FILTER (status_code = 404) AS first_miss
    FROM request_logs
    WHERE client_ip IS NOT NULL AND request_ts IS NOT NULL AND uri IS NOT NULL
    GROUP BY client_ip, log_date, uri
)
SELECT
    sha256(client_ip) AS client_ip_hash,
    log_date,
    sum(requests)::BIGINT AS total_requests,
    sum(misses)::BIGINT AS missing_requests,
    count(first_miss) AS missing_uris,
    list(uri ORDER BY first_miss NULLS LAST, uri)[:3] AS first_probes
FROM per_uri
GROUP BY client_ip, log_date
HAVING missing_uris >= 10 AND 2 * missing_requests >= total_requests
