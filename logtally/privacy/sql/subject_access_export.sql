WITH events AS (
    SELECT 'request' AS log_domain, request_ts AS event_ts, client_ip AS ip, source_file, uri
    FROM request_logs
    UNION ALL BY NAME
    SELECT 'ecommerce' AS log_domain, accessed_date AS event_ts, ip, source_file, membership, sales
    FROM ecommerce_logs
)
SELECT request_id, log_domain, event_ts, source_file, uri, membership, sales
FROM subject_requests LEFT JOIN events USING (ip)
WHERE kind = 'access'
