SELECT membership, count(*) AS total_accesses, TIMESTAMPTZ '2025-04-10 00:00:00+00' AS processed_at
FROM ecommerce_logs
WHERE membership IS NOT NULL
GROUP BY membership
UNION ALL
SELECT *
FROM stored_membership_metrics ANTI JOIN ecommerce_logs USING (membership)
