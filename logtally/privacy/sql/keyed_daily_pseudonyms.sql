WITH events AS (
    SELECT 'request' AS log_domain, request_ts AS event_ts, client_ip AS address
    FROM request_logs
    UNION ALL
    SELECT 'ecommerce', accessed_date, ip
    FROM ecommerce_logs
),
key_bytes AS (
    SELECT place, ascii(substr('example-only-secret', place, 1)) AS byte
    FROM range(1, 65) AS places(place)
),
pads AS (
    SELECT
        unhex(string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY place)) AS inner_pad,
        unhex(string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY place)) AS outer_pad
    FROM key_bytes
)
SELECT
    log_date,
    sha256(
        (SELECT outer_pad FROM pads)
            || unhex(sha256((SELECT inner_pad FROM pads) || encode(log_date || '|' || address)))
    ) AS pseudonym,
    count(*) FILTER (log_domain = 'request') AS request_rows,
    count(*) FILTER (log_domain = 'ecommerce') AS ecommerce_rows
FROM (SELECT *, event_ts::DATE AS log_date FROM events)
WHERE log_date IS NOT NULL AND address IS NOT NULL
GROUP BY log_date, address
