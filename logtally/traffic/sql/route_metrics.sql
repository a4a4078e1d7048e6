WITH lowered AS (
    SELECT *, translate(uri, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lower_uri
    FROM request_logs
)
SELECT
    '/' || array_to_string([
        if(regexp_full_match(trim(part, ' '), '[0-9]+|[0-9a-f]{16,}'), ':id', trim(part, ' '))
        FOR part IN string_split(regexp_extract(lower_uri, '^[^?#]*'), '/')
        IF trim(part, ' ') <> ''
    ], '/') AS route,
    count(*) AS total_accesses,
    count(DISTINCT client_ip) AS unique_visitors,
    avg(response_size_bytes) AS avg_response_size,
    count(*) FILTER (status_code = 200) AS success_count,
    count(*) FILTER (status_code >= 400) AS error_count,
    count(DISTINCT uri) AS distinct_uris
FROM lowered
GROUP BY 1
