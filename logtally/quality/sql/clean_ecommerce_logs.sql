WITH judged AS (
    SELECT
        membership,
        translate(membership, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        coalesce(
            accessed_date IS NULL OR duration_secs < 0 OR bytes < 0 OR age NOT BETWEEN 0 AND 120
                OR sales < 0 OR NOT isfinite(sales)
                OR returned_amount < 0 OR NOT isfinite(returned_amount)
                OR returned_amount > sales,
            false
        ) AS is_invalid
    FROM ecommerce_logs
)
SELECT
    coalesce(nullif(trim(lowered, ' '), ''), 'unknown') AS tier,
    count(*) FILTER (NOT is_invalid) AS valid_accesses,
    count(*) FILTER (is_invalid) AS invalid_accesses,
    count(DISTINCT membership) AS spellings
FROM judged
GROUP BY tier
