SELECT * EXCLUDE (client_ip, source_file, landed_at), sha256(client_ip) AS client_ip_hash
FROM request_logs
