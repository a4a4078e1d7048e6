WITH masked AS (
    SELECT
        uri,
        CASE WHEN NOT contains(uri, '?') THEN uri ELSE split_part(uri, '?', 1) || '?' || array_to_string([
            if(
                regexp_matches(pair, '^([eE][mM][aA][iI][lL]|[tT][oO][kK][eE][nN]|[iI][pP])=.', 's')
                    OR regexp_matches(pair, '=.*(@|%40)', 's'),
                split_part(pair, '=', 1) || '=REDACTED',
                pair
            )
            FOR pair IN string_split(substr(uri, strpos(uri, '?') + 1), '&')
        ], '&') END AS safe_uri
    FROM request_logs
    WHERE uri IS NOT NULL
)
SELECT
    safe_uri,
    count(*) AS total_accesses,
    count(*) FILTER (uri <> safe_uri) AS redacted_accesses,
    count(DISTINCT uri) AS original_uris
FROM masked
GROUP BY safe_uri
