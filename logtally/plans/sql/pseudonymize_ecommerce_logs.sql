SELECT * EXCLUDE (ip, language, pay_method, source_file, landed_at), sha256(ip) AS ip_hash
FROM ecommerce_logs
