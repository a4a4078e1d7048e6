WITH events AS (
    SELECT 'request' AS log_domain, client_ip AS address, source_file
    FROM request_logs
    UNION ALL
    SELECT 'ecommerce', ip, source_file
    FROM ecommerce_logs
),
erased AS (
    SELECT DISTINCT ip FROM subject_requests WHERE kind = 'erase'
)
SELECT
    log_domain,
    source_file,
    count(*) AS rows_before,
    count(ip) AS rows_erased,
    rows_before - rows_erased AS rows_after,
    count(DISTINCT ip) AS subjects_erased
FROM events LEFT JOIN erased ON address = ip
GROUP BY log_domain, source_file
