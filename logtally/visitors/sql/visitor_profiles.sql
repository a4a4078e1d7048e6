WITH events AS (
    SELECT 'request' AS log_domain, client_ip AS ip, request_ts AS event_ts, status_code
    FROM request_logs
    UNION ALL BY NAME
    SELECT 'ecommerce' AS log_domain, ip, accessed_date AS event_ts, membership, sales
    FROM ecommerce_logs
)
SELECT
    sha256(ip) AS ip_hash,
    if(count(DISTINCT log_domain) = 2, 'both', min(log_domain)) AS seen_in,
    count(*) FILTER (log_domain = 'request') AS requests,
    count(*) FILTER (status_code >= 400) AS request_errors,
    count(*) FILTER (log_domain = 'ecommerce') AS shop_accesses,
    sum(if(sales > 0 AND isfinite(sales), sales, 0)) AS total_sales,
    min(event_ts) AS first_seen,
    max(event_ts) AS last_seen,
    last(membership ORDER BY event_ts, membership)
        FILTER (event_ts IS NOT NULL AND membership IS NOT NULL) AS last_membership
FROM events
WHERE ip IS NOT NULL
GROUP BY ip
