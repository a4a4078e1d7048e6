SELECT
    sha256(client_ip) AS client_ip_hash,
    CASE WHEN count(DISTINCT is_bot) = 1 THEN max(is_bot) END AS label,
    left(sha256(client_ip), 1) IN ('0', '1', '2', '3') AS held_out
FROM request_logs LEFT JOIN visitor_labels USING (client_ip)
WHERE client_ip IS NOT NULL
GROUP BY client_ip
