WITH RECURSIVE rare AS (
    SELECT uri
    FROM request_logs
    GROUP BY uri
    HAVING count(*) FILTER (status_code = 200) = 0
        AND count(DISTINCT client_ip) FILTER (status_code = 404) BETWEEN 2 AND 10
),
probes AS (
    SELECT DISTINCT uri, sha256(client_ip) AS visitor
    FROM request_logs JOIN rare USING (uri)
    WHERE status_code = 404 AND client_ip IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT one.visitor, other.visitor AS neighbour
    FROM probes AS one JOIN probes AS other USING (uri)
),
connected AS (
    SELECT DISTINCT visitor, visitor AS origin FROM probes
    UNION
    SELECT neighbour, origin FROM connected JOIN links USING (visitor) WHERE origin < neighbour
)
SELECT
    visitor AS client_ip_hash,
    min(origin) AS campaign_id,
    count(*) OVER (PARTITION BY min(origin)) AS campaign_size,
    (SELECT count(*) FROM probes WHERE probes.visitor = connected.visitor) AS rare_probes
FROM connected
GROUP BY visitor
