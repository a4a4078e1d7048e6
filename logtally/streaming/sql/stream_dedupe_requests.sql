SELECT DISTINCT
    request_ts,
    sha256(client_ip) AS client_ip_hash,
    * EXCLUDE (request_ts, client_ip, source_file, landed_at)
FROM request_logs
