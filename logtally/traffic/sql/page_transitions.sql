WITH pages AS (
    SELECT client_ip, request_ts, split_part(uri, '?', 1) AS page, status_code
    FROM request_logs
    WHERE client_ip IS NOT NULL AND request_ts IS NOT NULL AND uri IS NOT NULL
),
moves AS (
    SELECT lag(page) OVER visit AS from_page, page AS to_page, status_code
    FROM pages
    WINDOW visit AS (PARTITION BY client_ip ORDER BY request_ts, page, status_code NULLS FIRST)
    QUALIFY request_ts <= lag(request_ts) OVER visit + INTERVAL 30 MINUTE
)
SELECT
    from_page,
    to_page,
    count(*) AS transitions,
    count(*) FILTER (status_code >= 400) AS failed_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves
GROUP BY from_page, to_page
