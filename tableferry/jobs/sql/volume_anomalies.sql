-- Each successful snapshot run against the median of those just before it.
WITH records AS (
    SELECT DISTINCT job_id, line_no, strlen(line_text) AS bytes
    FROM tap_lines
    WHERE upper(TRY(json_extract_string(line_text, '$.type'))) = 'RECORD'
),
snapshots AS (
    SELECT job_id, r.sync_id, started_at, (SELECT count(*) FROM records WHERE job_id = r.job_id) AS rows_read
    FROM sync_runs r JOIN sync_requests USING (job_id)
    WHERE tap_exit = 0 AND transformer_exit = 0 AND target_exit = 0 AND upper(replication_method) = 'FULL_TABLE'
),
compared AS (
    SELECT job_id, sync_id, rows_read, median(CAST(rows_read AS DOUBLE)) OVER earlier AS baseline
    FROM snapshots
    WINDOW earlier AS (PARTITION BY sync_id ORDER BY started_at, job_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier >= 3
)
SELECT *,
    CASE WHEN rows_read < baseline / 2 THEN 'low' WHEN rows_read > baseline * 2 THEN 'high' ELSE 'normal' END AS verdict
FROM compared
