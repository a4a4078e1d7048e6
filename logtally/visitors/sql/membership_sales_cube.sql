SELECT
    grouping(membership, country, accessed_from)::INT AS rolled_up,
    membership,
    country,
    accessed_from,
    count(*) AS total_accesses,
    count(DISTINCT ip) AS unique_visitors,
    count(*) FILTER (sales > 0 AND isfinite(sales)) AS purchases,
    sum(if(sales > 0 AND isfinite(sales), sales, 0)) AS total_sales,
    sum(if(returned_amount > 0 AND isfinite(returned_amount), returned_amount, 0)) AS total_refunds,
    avg(duration_secs) FILTER (duration_secs >= 0) AS avg_duration_secs
FROM ecommerce_logs
GROUP BY CUBE (membership, country, accessed_from)
HAVING total_accesses > 0
