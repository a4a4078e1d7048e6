WITH visits AS (
    SELECT DISTINCT
        client_ip,
        request_ts::DATE AS visit_date,
        min(visit_date) OVER (PARTITION BY client_ip) AS first_date
    FROM request_logs
    WHERE client_ip IS NOT NULL AND request_ts IS NOT NULL
)
SELECT
    log_date,
    count(DISTINCT client_ip) FILTER (first_date = log_date) AS new_visitors,
    count(DISTINCT client_ip) FILTER (visit_date = log_date) AS visitors_1d,
    count(DISTINCT client_ip) FILTER (visit_date > log_date - 7) AS visitors_7d,
    count(DISTINCT client_ip) AS visitors_28d
FROM (SELECT DISTINCT visit_date AS log_date FROM visits)
JOIN visits ON visit_date BETWEEN log_date - 27 AND log_date
GROUP BY log_date
