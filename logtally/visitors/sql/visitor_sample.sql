SELECT
    sha256(client_ip) AS client_ip_hash,
    * EXCLUDE (client_ip, source_file, landed_at),
    16::DOUBLE AS weight
FROM request_logs
WHERE starts_with(client_ip_hash, '0')
