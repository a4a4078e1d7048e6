SELECT
    sha256(ip) AS ip_hash,
    count(*) AS accesses,
    sum(if(duration_secs > 0, duration_secs, 0)) / accesses AS secs_per_access,
    sum(if(sales > 0 AND isfinite(sales), sales, 0)) / accesses AS sales_per_access
FROM ecommerce_logs
WHERE ip IS NOT NULL
GROUP BY ip
