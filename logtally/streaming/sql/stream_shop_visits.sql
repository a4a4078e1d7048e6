WITH marked AS (
    SELECT *, accessed_date > lag(accessed_date) OVER visitor + INTERVAL 30 MINUTE AS follows_gap
    FROM ecommerce_logs
    WHERE ip IS NOT NULL AND accessed_date IS NOT NULL
    WINDOW visitor AS (PARTITION BY ip ORDER BY accessed_date)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY ip ORDER BY accessed_date) AS number
    FROM marked
)
SELECT
    sha256(ip) AS ip_hash,
    min(accessed_date) AS visit_start,
    max(accessed_date) AS visit_end,
    count(*) AS accesses,
    sum(if(sales > 0 AND isfinite(sales), sales, 0)) AS total_sales
FROM numbered
GROUP BY ip, number
