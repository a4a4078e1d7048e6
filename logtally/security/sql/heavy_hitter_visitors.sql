SELECT
    sha256(client_ip) AS client_ip_hash,
    count(*) AS approx_requests,
    (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM request_logs
WHERE client_ip IS NOT NULL
GROUP BY client_ip
QUALIFY 200 * approx_requests >= total_requests
