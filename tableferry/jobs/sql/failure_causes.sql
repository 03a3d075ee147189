-- Failed runs by database, stage and recognized cause.
WITH failed AS (
    SELECT r.sync_id, ended_at, source_connection_id, dest_connection_id,
        CASE WHEN tap_exit <> 0 THEN 'tap' WHEN transformer_exit <> 0 THEN 'transformer'
            WHEN target_exit <> 0 THEN 'target' END AS stage,
        lower(CASE stage WHEN 'tap' THEN tap_stderr WHEN 'transformer' THEN transformer_stderr ELSE target_stderr END) AS text
    FROM sync_runs r JOIN sync_requests USING (job_id)
    WHERE tap_exit IS NOT NULL AND transformer_exit IS NOT NULL AND target_exit IS NOT NULL
)
SELECT if(stage = 'target', dest_connection_id, source_connection_id) AS connection_id, stage,
    CASE WHEN contains(text, 'could not translate host name') OR contains(text, 'nodename nor servname') THEN 'dns'
        WHEN contains(text, 'connection refused') OR contains(text, 'connection reset') THEN 'refused'
        WHEN contains(text, 'timeout') OR contains(text, 'timed out') THEN 'timeout'
        WHEN contains(text, 'password authentication failed') THEN 'authentication'
        WHEN contains(text, 'no such table') OR contains(text, 'relation does not exist') THEN 'not_found'
        ELSE 'other' END AS cause,
    count(*) AS failed_runs, count(DISTINCT sync_id) AS sync_count, max(ended_at) AS last_failed_at
FROM failed
WHERE stage IS NOT NULL
GROUP BY ALL
