WITH log_files AS (
    SELECT *
    FROM landing_files
    WHERE log_domain IN ('request', 'ecommerce')
        AND regexp_full_match(object_key, 'raw/logs/[^/]*\.csv')
),
data_lines AS (
    SELECT
        file_id,
        line_no,
        log_domain,
        [
            nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)
        ] AS fields,
        if(log_domain = 'request', 7, 15) AS expected_count,
        if(log_domain = 'request', [5, 6], [2, 5, 7]) AS int_positions,
        if(log_domain = 'request', [], [12, 14]) AS double_positions,
        if(log_domain = 'request', 4, 10) AS key_position
    FROM log_files JOIN landing_lines USING (file_id)
    WHERE trim(line_text, ' ') <> ''
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
)
SELECT
    file_id,
    line_no,
    log_domain,
    len(fields)::INT AS field_count,
    CASE
        WHEN field_count < expected_count THEN 'too_few_fields'
        WHEN field_count > expected_count THEN 'too_many_fields'
        WHEN fields[1] IS NOT NULL AND (
            try_cast(fields[1] AS TIMESTAMPTZ) IS NULL
            OR NOT regexp_full_match(
                fields[1],
                '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'
            )
        ) THEN 'bad_timestamp'
        WHEN list_bool_or([
            NOT regexp_full_match(field, '[+-]?\d+') OR try_cast(field AS INT) IS NULL
            FOR field IN list_select(fields, int_positions) IF field IS NOT NULL
        ]) OR list_bool_or([
            NOT regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            FOR field IN list_select(fields, double_positions)
        ]) THEN 'bad_number'
        WHEN fields[key_position] IS NULL THEN 'missing_key'
    END AS reason
FROM data_lines
WHERE reason IS NOT NULL
