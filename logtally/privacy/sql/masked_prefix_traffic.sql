WITH halved AS (
    SELECT
        client_ip,
        status_code,
        trim(client_ip, ' ') AS address,
        [if(half = '', [], string_split(half, ':')) FOR half IN string_split(address, '::')] AS halves
    FROM request_logs
),
expanded AS (
    SELECT
        *,
        8 - len(flatten(halves)) AS missing,
        CASE
            WHEN len(halves) = 1 AND missing = 0 THEN halves[1]
            WHEN len(halves) = 2 AND missing > 0
                THEN halves[1] || ['0' FOR filler IN range(missing)] || halves[2]
        END AS hextets
    FROM halved
)
SELECT
    CASE
        WHEN regexp_full_match(address || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')
            THEN regexp_replace(address, '\d+$', '0/24')
        WHEN list_bool_and([regexp_full_match(part, '[0-9a-fA-F]{1,4}') FOR part IN hextets])
            THEN array_to_string(
                [printf('%x', try_cast('0x' || part AS INT)) FOR part IN hextets[:3]], ':'
            ) || '::/48'
        ELSE 'invalid'
    END AS prefix,
    count(*) AS total_accesses,
    count(DISTINCT client_ip) AS unique_visitors,
    count(*) FILTER (status_code >= 400) AS error_count
FROM expanded
GROUP BY 1
