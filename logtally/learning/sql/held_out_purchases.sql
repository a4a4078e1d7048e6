SELECT
    sha256(ip) AS ip_hash,
    accessed_date,
    sales,
    lower(trim(returned, ' ')) = 'yes' AS was_returned
FROM ecommerce_logs
WHERE left(ip_hash, 1) IN ('0', '1', '2', '3')
    AND sales > 0
    AND isfinite(sales)
    AND lower(trim(returned, ' ')) IN ('yes', 'no')
