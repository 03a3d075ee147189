-- Each sync's successes, streaks of bad runs and staleness.
WITH runs AS (
    SELECT *, coalesce(tap_exit = 0 AND transformer_exit = 0 AND target_exit = 0, false) AS is_good FROM sync_runs
),
numbered AS (
    SELECT *, count(*) FILTER (is_good) OVER (PARTITION BY sync_id ORDER BY started_at, job_id) AS successes FROM runs
),
streaks AS (SELECT sync_id, successes, count(*) FILTER (NOT is_good) AS bad FROM numbered GROUP BY ALL),
syncs AS (SELECT sync_id FROM sync_requests UNION SELECT sync_id FROM sync_runs),
health AS (
    SELECT sync_id,
        (SELECT count(*) FROM sync_requests WHERE sync_id = s.sync_id) AS request_count,
        (SELECT count(*) FROM runs WHERE sync_id = s.sync_id) AS run_count,
        (SELECT count(*) FROM runs WHERE sync_id = s.sync_id AND is_good) AS success_count,
        coalesce((SELECT max(bad) FROM streaks WHERE sync_id = s.sync_id), 0) AS longest_bad_streak,
        coalesce((SELECT arg_max(bad, successes) FROM streaks WHERE sync_id = s.sync_id), 0) AS current_bad_streak,
        (SELECT max(ended_at) FROM runs WHERE sync_id = s.sync_id AND is_good) AS last_success_at
    FROM syncs s
)
SELECT *, (epoch_us((SELECT max(ended_at) FROM sync_runs)) - epoch_us(last_success_at)) // 1000000 AS stale_seconds
FROM health
