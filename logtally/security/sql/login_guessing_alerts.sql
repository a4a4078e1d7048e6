WITH attempts AS (
    SELECT * FROM request_logs WHERE method = 'POST' AND split_part(uri, '?', 1) = '/login'
),
accepted AS (
    SELECT DISTINCT client_ip, request_ts AS accepted_at FROM attempts WHERE status_code = 200
)
SELECT
    sha256(client_ip) AS client_ip_hash,
    accepted_at,
    count(*) AS refused_attempts,
    min(request_ts) AS first_refused_at
FROM accepted JOIN attempts USING (client_ip)
WHERE status_code IN (401, 403)
    AND request_ts >= accepted_at - INTERVAL 10 MINUTE
    AND request_ts < accepted_at
GROUP BY client_ip, accepted_at
HAVING refused_attempts >= 5
