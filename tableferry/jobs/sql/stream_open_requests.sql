-- Every request with the time and punctuality of its answer.
SELECT job_id, q.sync_id, requested_at, ended_at,
    CASE WHEN ended_at IS NULL THEN 'open'
        WHEN ended_at <= requested_at + INTERVAL 15 MINUTE THEN 'on_time'
        ELSE 'late' END AS answer
FROM sync_requests q LEFT JOIN sync_runs USING (job_id)
