WITH agents AS (
    SELECT
        *,
        translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        nullif(nullif(trim(lowered, ' '), ''), '-') AS agent
    FROM request_logs
)
SELECT
    coalesce(regexp_extract(agent, '^[^/ ]*'), 'unknown') AS family,
    CASE
        WHEN agent IS NULL THEN 'unknown'
        WHEN regexp_matches(agent, 'bot|spider|crawler') THEN 'robot'
        WHEN contains(agent, 'tablet') THEN 'tablet'
        WHEN contains(agent, 'mobile') THEN 'mobile'
        ELSE 'other'
    END AS device,
    count(*) AS total_accesses,
    count(DISTINCT client_ip) AS unique_visitors,
    avg(response_size_bytes) AS avg_response_size,
    count(*) FILTER (status_code = 200) AS success_count,
    count(*) FILTER (status_code >= 400) AS error_count
FROM agents
GROUP BY 1, 2
