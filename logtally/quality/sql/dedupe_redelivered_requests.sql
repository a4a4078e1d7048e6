SELECT request_ts, sha256(client_ip) AS client_ip_hash, * EXCLUDE (request_ts, client_ip)
FROM request_logs
QUALIFY 1 = rank() OVER (
    PARTITION BY request_ts, client_ip, method, uri, status_code, response_size_bytes, user_agent
    ORDER BY landed_at, source_file
)
