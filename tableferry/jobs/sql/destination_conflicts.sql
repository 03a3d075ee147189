-- The runs that overlap others on the same destination.
WITH runs AS (
    SELECT job_id, dest_connection_id, coalesce(dest_schema, 'public') AS dest_schema, dest_table, started_at, ended_at,
        lower(emit_method) SIMILAR TO '[[:space:]]*(replace|overwrite)[[:space:]]*' AS overwrites
    FROM sync_runs JOIN sync_requests USING (job_id)
    WHERE ended_at > started_at
)
SELECT a.job_id, dest_connection_id, dest_schema, dest_table, count(*) AS overlapping_runs,
    count(*) FILTER (b.overwrites) AS overlapping_overwrites
FROM runs a JOIN runs b USING (dest_connection_id, dest_schema, dest_table)
WHERE a.job_id <> b.job_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
