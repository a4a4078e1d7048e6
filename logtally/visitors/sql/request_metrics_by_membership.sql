WITH sightings AS (
    SELECT ip, accessed_date, max(membership) AS membership
    FROM ecommerce_logs
    WHERE ip IS NOT NULL AND accessed_date IS NOT NULL AND membership IS NOT NULL
    GROUP BY ip, accessed_date
)
SELECT
    membership,
    count(*) AS total_accesses,
    count(DISTINCT client_ip) AS unique_visitors,
    avg(response_size_bytes) AS avg_response_size,
    count(*) FILTER (status_code = 200) AS success_count,
    count(*) FILTER (status_code >= 400) AS error_count
FROM request_logs ASOF LEFT JOIN sightings ON client_ip = ip AND request_ts >= accessed_date
GROUP BY membership
