WITH instants AS (
    SELECT
        ip,
        accessed_date,
        max(membership) AS tier,
        count(*) AS accesses,
        tier <> lag(tier) OVER (PARTITION BY ip ORDER BY accessed_date) AS has_changed
    FROM ecommerce_logs
    WHERE ip IS NOT NULL AND accessed_date IS NOT NULL AND membership IS NOT NULL
    GROUP BY ip, accessed_date
),
numbered AS (
    SELECT *, count(*) FILTER (has_changed) OVER (PARTITION BY ip ORDER BY accessed_date) AS number
    FROM instants
)
SELECT
    sha256(ip) AS ip_hash,
    min(accessed_date) AS valid_from,
    lead(min(accessed_date)) OVER (PARTITION BY ip ORDER BY number) AS valid_to,
    tier AS membership,
    sum(accesses)::BIGINT AS accesses
FROM numbered
GROUP BY ip, number, tier
