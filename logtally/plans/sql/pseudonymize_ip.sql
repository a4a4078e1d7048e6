SELECT DISTINCT client_ip, sha256(client_ip) AS client_ip_hash
FROM request_logs
