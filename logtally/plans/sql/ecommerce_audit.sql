SELECT membership, count(*) AS total_accesses, TIMESTAMPTZ '2025-04-10 00:00:00+00' AS processed_at
FROM ecommerce_logs
GROUP BY membership
