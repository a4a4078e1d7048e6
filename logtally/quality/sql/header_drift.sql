WITH log_files AS (
    SELECT *
    FROM landing_files
    WHERE log_domain IN ('request', 'ecommerce')
        AND regexp_full_match(object_key, 'raw/logs/[^/]*\.csv')
),
headers AS (
    SELECT file_id, arg_min(line_text, line_no) AS header
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
    GROUP BY file_id
),
compared AS (
    SELECT
        file_id,
        log_domain,
        [
            trim(translate(part, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
            FOR part IN string_split(header, ',')
        ] AS found,
        string_split(if(
            log_domain = 'request',
            'timestamp,client_ip,method,uri,status_code,response_size_bytes,user_agent',
            'accessed_date,duration_(secs),network_protocol,ip,bytes,accessed_ffom,age,gender,'
                || 'country,membership,language,sales,returned,returned_amount,pay_method'
        ), ',') AS expected
    FROM log_files LEFT JOIN headers USING (file_id)
)
SELECT
    file_id,
    log_domain,
    CASE
        WHEN found IS NULL THEN 'empty'
        WHEN found = expected THEN 'ok'
        WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
        WHEN found[:len(expected)] = expected THEN 'extended'
        WHEN NOT list_has_any(found, expected) THEN 'headless'
        ELSE 'changed'
    END AS verdict,
    coalesce(len(found), 0)::INT AS name_count,
    CASE WHEN found IS NOT NULL THEN list_min([
        place FOR place IN range(1, len(expected) + 2)
        IF found[place] IS DISTINCT FROM expected[place]
    ])::INT END AS first_difference
FROM compared
