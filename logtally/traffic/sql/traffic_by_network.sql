WITH dotted AS (
    SELECT client_ip AS address FROM request_logs
    UNION
    SELECT split_part(cidr, '/', 1) FROM ip_networks
),
numbers AS (
    SELECT
        address,
        list_reduce(
            try_cast(string_split(address, '.') AS BIGINT[]), lambda high, low: high * 256 + low
        ) AS number
    FROM dotted
    WHERE regexp_full_match(address || '.', '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){4}')
),
blocks AS (
    SELECT
        network_id,
        (2 ** (32 - try_cast(split_part(cidr, '/', 2) AS UTINYINT)::INT))::BIGINT AS size,
        number - number % size AS first_number
    FROM ip_networks JOIN numbers ON address = split_part(cidr, '/', 1)
    WHERE regexp_full_match(cidr, '[^/]*/(3[0-2]|[12]?[0-9])')
),
best AS (
    SELECT address AS client_ip, first(network_id ORDER BY size, network_id) AS network_id
    FROM numbers JOIN blocks ON number >= first_number AND number < first_number + size
    GROUP BY address
)
SELECT
    network_id,
    provider,
    country,
    count(*) AS total_accesses,
    count(DISTINCT client_ip) AS unique_visitors,
    count(*) FILTER (status_code >= 400) AS error_count
FROM request_logs LEFT JOIN best USING (client_ip) LEFT JOIN ip_networks USING (network_id)
GROUP BY network_id, provider, country
