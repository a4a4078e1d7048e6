WITH purchases AS (
    SELECT row_number() OVER () AS purchase_no, ip, accessed_date, sales
    FROM ecommerce_logs
    WHERE sales > 0 AND isfinite(sales)
)
SELECT
    sha256(ip) AS ip_hash,
    accessed_date AS purchased_at,
    sales,
    count(*) AS error_count,
    max(request_ts) AS last_error_at,
    max(status_code) AS highest_status
FROM purchases JOIN request_logs ON ip = client_ip
WHERE status_code >= 400 AND request_ts BETWEEN accessed_date - INTERVAL 10 MINUTE AND accessed_date
GROUP BY purchase_no, ip, accessed_date, sales
