-- Every change, once.
SELECT DISTINCT lsn, op, committed_at, CAST(committed_at AS DATE) AS commit_date, location_id, location_name, status,
    monthly_rent
FROM location_changes
