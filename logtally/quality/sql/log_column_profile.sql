WITH shop AS (
    -- Adding zero turns a negative zero into a plain one.
    SELECT * REPLACE (sales + 0.0 AS sales, returned_amount + 0.0 AS returned_amount)
    FROM ecommerce_logs
),
fields AS (
    SELECT 'request' AS log_domain, column_name, column_type FROM (DESCRIBE request_logs)
    UNION ALL
    SELECT 'ecommerce', column_name, column_type FROM (DESCRIBE ecommerce_logs)
),
cells AS (
    SELECT 'request' AS log_domain, *, true AS is_row
    FROM (SELECT COLUMNS(*)::VARCHAR FROM request_logs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ecommerce', *, true
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    log_domain,
    column_name,
    count(is_row) AS row_count,
    count(is_row) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (cell <> trim(cell, ' ')) END AS padded_count,
    CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length
FROM fields LEFT JOIN cells USING (log_domain, column_name)
WHERE column_name NOT IN ('source_file', 'landed_at')
GROUP BY log_domain, column_name, column_type
