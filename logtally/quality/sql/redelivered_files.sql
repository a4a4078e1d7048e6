WITH log_files AS (
    SELECT *
    FROM landing_files
    WHERE log_domain IN ('request', 'ecommerce')
        AND regexp_full_match(object_key, 'raw/logs/[^/]*\.csv')
),
contents AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS content, count(*) AS line_count
    FROM landing_lines
    GROUP BY file_id
    HAVING count(*) FILTER (trim(line_text, ' ') <> '') > 1
)
SELECT
    file_id,
    log_domain,
    object_key,
    first_value(file_id) OVER copies AS original_file_id,
    line_count
FROM log_files JOIN contents USING (file_id)
WINDOW copies AS (PARTITION BY log_domain, content ORDER BY landed_at, file_id)
QUALIFY file_id <> original_file_id
