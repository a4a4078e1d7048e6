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
pages AS MATERIALIZED (
    SELECT page, count(*) OVER () AS n FROM served GROUP BY page
),
links AS MATERIALIZED (
    SELECT from_page, to_page, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM moves
    GROUP BY from_page, to_page
),
scores AS (
    SELECT 0 AS step, page, 1 / n AS score FROM pages
    UNION ALL
    -- The scores sum to 1, so what does not travel along a link is what the dead ends spread.
    SELECT
        max(step) OVER () + 1 AS next_step,
        page,
        0.15 / n + 0.85 * (coalesce(received, 0) + (1 - coalesce(sum(received) OVER (), 0)) / n)
    FROM pages
    FULL JOIN (
        SELECT step, to_page, sum(score * share) AS received
        FROM scores LEFT JOIN links ON page = from_page
        GROUP BY step, to_page
    ) ON page = to_page
    QUALIFY next_step <= 20 AND page IS NOT NULL
)
SELECT page, score AS importance, (SELECT count(*) FROM moves WHERE to_page = page) AS moves_in
FROM scores
WHERE step = 20
