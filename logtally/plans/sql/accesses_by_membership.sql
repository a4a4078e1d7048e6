SELECT membership, count(*) AS total_accesses
FROM ecommerce_logs
GROUP BY membership
