WITH visits AS (
    SELECT
        client_ip,
        date_trunc('week', request_ts)::DATE AS visit_week,
        min(visit_week) OVER (PARTITION BY client_ip) AS cohort_week
    FROM request_logs
    WHERE client_ip IS NOT NULL AND request_ts IS NOT NULL
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT client_ip) AS cohort_size FROM visits GROUP BY cohort_week
)
SELECT
    cohort_week,
    ((visit_week - cohort_week) // 7)::INT AS weeks_later,
    cohort_size,
    count(DISTINCT client_ip) AS active_visitors,
    active_visitors / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
