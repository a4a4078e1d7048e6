WITH served AS (
    SELECT client_ip, request_ts, request_ts::DATE AS log_date, split_part(uri, '?', 1) AS page
    FROM request_logs
    WHERE client_ip IS NOT NULL AND request_ts IS NOT NULL AND status_code < 400
),
product AS (
    SELECT client_ip, log_date, min(request_ts) AS product_at
    FROM served
    WHERE starts_with(page, '/product/')
    GROUP BY client_ip, log_date
),
cart AS (
    SELECT client_ip, log_date, min(request_ts) AS cart_at
    FROM served JOIN product USING (client_ip, log_date)
    WHERE page = '/cart' AND request_ts >= product_at
    GROUP BY client_ip, log_date
),
checkout AS (
    SELECT client_ip, log_date, min(request_ts) AS checkout_at
    FROM served JOIN cart USING (client_ip, log_date)
    WHERE page = '/checkout' AND request_ts >= cart_at
    GROUP BY client_ip, log_date
),
done AS (
    SELECT client_ip, log_date, min(request_ts) AS done_at
    FROM served JOIN checkout USING (client_ip, log_date)
    WHERE page = '/checkout/done' AND request_ts >= checkout_at
    GROUP BY client_ip, log_date
)
SELECT
    log_date,
    count(product_at) AS viewed,
    count(cart_at) AS carted,
    count(checkout_at) AS checked_out,
    count(done_at) AS ordered
FROM product
LEFT JOIN cart USING (client_ip, log_date)
LEFT JOIN checkout USING (client_ip, log_date)
LEFT JOIN done USING (client_ip, log_date)
GROUP BY log_date
