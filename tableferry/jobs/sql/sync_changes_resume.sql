-- The reports of five scheduled runs over a growing feed, of which the second fails.
WITH changes AS (SELECT DISTINCT lsn, op, committed_at, location_id FROM location_changes),
schedule (run_no, resumes_from, seen_before) AS (
    VALUES (1, 0, TIMESTAMP '2025-03-08'), (2, 1, TIMESTAMP '2025-03-15'), (3, 1, TIMESTAMP '2025-03-22'),
        (4, 3, TIMESTAMP 'infinity'), (5, 4, TIMESTAMP 'infinity')
),
runs AS (SELECT *, (SELECT max(lsn) FROM changes WHERE committed_at < seen_before) AS last_lsn FROM schedule),
seen AS (SELECT run_no, changes.* FROM runs JOIN changes ON lsn <= last_lsn),
live AS (SELECT run_no, location_id FROM seen GROUP BY ALL HAVING arg_max(op, lsn) <> 'delete'),
fresh AS (
    SELECT seen.* FROM seen JOIN runs USING (run_no)
    ANTI JOIN seen earlier ON earlier.run_no = resumes_from AND earlier.lsn = seen.lsn
)
SELECT r.run_no, if(r.run_no = 2, 'failed', 'completed') AS status,
    (SELECT count(*) FROM fresh WHERE run_no = r.run_no) AS rows_read,
    (SELECT count(*) FROM fresh WHERE run_no = r.run_no AND run_no <> 2 AND op <> 'delete') AS rows_upserted,
    (
        SELECT count(*) FROM live
        WHERE run_no = r.resumes_from AND location_id NOT IN (SELECT location_id FROM live WHERE run_no = done.run_no)
    ) AS rows_deleted,
    done.last_lsn AS bookmark,
    (SELECT count(*) FROM live WHERE run_no = done.run_no) AS dest_rows
FROM runs r JOIN runs done ON done.run_no = if(r.run_no = 2, 1, r.run_no)
