SELECT * EXCLUDE (ip, language, pay_method)
FROM ecommerce_logs
