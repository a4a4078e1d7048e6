WITH paths AS (
    SELECT *, [part FOR part IN string_split(split_part(uri, '?', 1), '/') IF part <> ''] AS parts
    FROM request_logs
    WHERE starts_with(uri, '/')
)
SELECT
    '/' || array_to_string(parts[:depth], '/') AS prefix,
    depth,
    count(*) AS total_accesses,
    count(DISTINCT client_ip) AS unique_visitors,
    count(*) FILTER (status_code >= 400) AS error_count,
    coalesce(sum(response_size_bytes), 0)::BIGINT AS total_bytes
FROM (SELECT *, unnest(range(len(parts) + 1))::INT AS depth FROM paths)
GROUP BY 1, 2
