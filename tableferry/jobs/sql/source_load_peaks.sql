-- The most runs reading each source at once, and the time with more than three.
WITH runs AS (
    SELECT source_connection_id, started_at, ended_at
    FROM sync_runs JOIN sync_requests USING (job_id)
    WHERE ended_at > started_at
),
instants AS (SELECT DISTINCT source_connection_id, unnest([started_at, ended_at]) AS instant FROM runs),
loads AS (
    SELECT *,
        (
            SELECT count(*) FROM runs
            WHERE source_connection_id = i.source_connection_id AND started_at <= instant AND instant < ended_at
        ) AS readers,
        epoch_us(lead(instant) OVER (PARTITION BY source_connection_id ORDER BY instant)) - epoch_us(instant) AS lasts
    FROM instants i
)
SELECT source_connection_id,
    (SELECT count(*) FROM runs WHERE source_connection_id = loads.source_connection_id) AS run_count,
    max(readers) AS peak_readers, first(instant ORDER BY readers DESC, instant) AS peak_at,
    sum(if(readers > 3, lasts, 0)) / 1e6 AS seconds_over_limit
FROM loads
GROUP BY source_connection_id
