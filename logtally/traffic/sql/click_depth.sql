WITH RECURSIVE served AS (
    SELECT client_ip, request_ts, split_part(uri, '?', 1) AS page
    FROM request_logs
    WHERE client_ip IS NOT NULL AND request_ts IS NOT NULL AND uri IS NOT NULL AND status_code < 400
),
moves AS (
    SELECT lag(page) OVER visit AS from_page, page AS to_page
    FROM served
    WINDOW visit AS (PARTITION BY client_ip ORDER BY request_ts, page)
    QUALIFY from_page <> to_page AND request_ts <= lag(request_ts) OVER visit + INTERVAL 30 MINUTE
),
reached(page, depth, via_page) USING KEY (page) AS (
    SELECT DISTINCT page, 0, NULL::VARCHAR FROM served WHERE page = '/'
    UNION ALL
    SELECT to_page, min(depth) + 1, min(from_page)
    FROM reached JOIN moves ON page = from_page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached)
    GROUP BY to_page
)
SELECT page, depth, via_page
FROM (SELECT DISTINCT page FROM served) LEFT JOIN reached USING (page)
