-- Each run's status, blame, rows read and duration.
WITH records AS (
    SELECT DISTINCT job_id, line_no, strlen(line_text) AS bytes
    FROM tap_lines
    WHERE upper(TRY(json_extract_string(line_text, '$.type'))) = 'RECORD'
),
judged AS (
    SELECT *,
        CASE WHEN tap_exit IS NULL OR transformer_exit IS NULL OR target_exit IS NULL THEN 'interrupted'
            WHEN tap_exit = 0 AND transformer_exit = 0 AND target_exit = 0 THEN 'completed'
            ELSE 'failed' END AS status,
        CASE WHEN status <> 'failed' THEN NULL WHEN tap_exit <> 0 THEN 1 WHEN transformer_exit <> 0 THEN 2 ELSE 3 END AS stage
    FROM sync_runs
)
SELECT job_id, sync_id, status, ['tap', 'transformer', 'target'][stage] AS failed_stage,
    [tap_exit, transformer_exit, target_exit][stage] AS exit_code,
    if(stage IS NULL, NULL, left(coalesce([tap_stderr, transformer_stderr, target_stderr][stage], ''), 8000)) AS error_text,
    (SELECT count(*) FROM records WHERE records.job_id = judged.job_id) AS rows_read,
    CAST((epoch_us(ended_at) - epoch_us(started_at)) * 0.000001 AS DECIMAL(18, 2)) AS duration_seconds
FROM judged
