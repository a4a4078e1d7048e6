WITH batch AS (
    SELECT uri, count(*) AS accesses, count(*) FILTER (status_code >= 400) AS errors
    FROM request_logs
    GROUP BY uri
)
SELECT
    coalesce(batch.uri, stored.uri) AS uri,
    CASE
        WHEN batch.accesses IS NULL THEN 'kept'
        WHEN batch.uri IS NULL THEN 'rejected'
        WHEN stored.uri IS NULL THEN 'inserted'
        ELSE 'replaced'
    END AS action,
    stored.total_accesses AS old_accesses,
    stored.error_count AS old_errors,
    batch.accesses AS batch_accesses,
    batch.errors AS batch_errors,
    CASE WHEN action <> 'rejected' THEN coalesce(batch_accesses, old_accesses) END AS new_accesses
FROM batch FULL JOIN stored_uri_metrics AS stored ON batch.uri = stored.uri
