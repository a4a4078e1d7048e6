SELECT
    floor(age / 10)::BIGINT * 10 AS age_band,
    gender,
    country,
    membership,
    count(*) AS accesses,
    count(DISTINCT ip) AS visitors,
    visitors < 5 AS at_risk
FROM ecommerce_logs
WHERE ip IS NOT NULL
GROUP BY age_band, gender, country, membership
