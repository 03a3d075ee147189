-- Each organization's daily runs, records, bytes and run time.
WITH records AS (
    SELECT DISTINCT job_id, line_no, strlen(line_text) AS bytes
    FROM tap_lines
    WHERE upper(TRY(json_extract_string(line_text, '$.type'))) = 'RECORD'
),
volumes AS (SELECT job_id, count(*) AS records_read, sum(bytes) AS bytes FROM records GROUP BY job_id)
SELECT organization_id, CAST(started_at AS DATE) AS run_date, count(*) AS run_count,
    count(*) FILTER (tap_exit = 0 AND transformer_exit = 0 AND target_exit = 0) AS success_count,
    count(DISTINCT sync_id) AS sync_count,
    CAST(coalesce(sum(records_read), 0) AS BIGINT) AS records_read,
    CAST(coalesce(sum(bytes), 0) AS BIGINT) AS record_bytes,
    sum(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS run_seconds
FROM sync_runs LEFT JOIN volumes USING (job_id)
GROUP BY ALL
