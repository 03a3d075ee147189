-- The reports of four runs of two syncs, from the versions of each row that had been read after each run.
WITH changes AS (
    SELECT DISTINCT lsn, op, committed_at, location_id AS id, monthly_rent, 1 + abs(location_id % 2) AS sync_id
    FROM location_changes
), halfway AS (
    SELECT max(lsn) AS lsn FROM changes WHERE sync_id = 2 AND committed_at < '2025-03-15'
), versions AS (
    SELECT CASE WHEN sync_id = 1 THEN 1 WHEN lsn <= (SELECT lsn FROM halfway) THEN 2 ELSE 4 END AS read_by,
           sync_id, lsn, op, id, monthly_rent
    FROM changes
    UNION ALL
    SELECT 0, NULL, NULL, 'insert', id, monthly_rent FROM dim_locations
), present AS (
    SELECT job_id, id, monthly_rent
    FROM range(5) moments(job_id) JOIN versions ON read_by <= job_id
    QUALIFY row_number() OVER (PARTITION BY job_id, id ORDER BY read_by DESC, lsn DESC) = 1 AND op <> 'delete'
)
SELECT j.job_id, j.sync_id, 10::BIGINT AS organization_id, 'completed' AS status,
       (SELECT count(*) FROM versions WHERE read_by = j.job_id) AS rows_read,
       (SELECT count(*) FROM present p ANTI JOIN present q ON q.id = p.id AND q.job_id = p.job_id + 1
        WHERE p.job_id = j.job_id - 1) AS rows_deleted,
       (SELECT max(lsn) FROM versions v WHERE read_by <= j.job_id AND v.sync_id = j.sync_id) AS bookmark,
       (SELECT count(*) FROM present p WHERE p.job_id = j.job_id) AS dest_rows,
       (SELECT coalesce(sum(monthly_rent), 0) FROM present p WHERE p.job_id = j.job_id) AS dest_rent
FROM (SELECT job_id, 2 - job_id % 2 AS sync_id FROM range(1, 5) jobs(job_id)) j
