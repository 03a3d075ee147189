-- Each location's last change.
SELECT location_id, lsn, op, committed_at, location_name, status, monthly_rent,
    count(*) OVER by_key AS change_count, min(lsn) OVER by_key AS first_lsn
FROM (SELECT DISTINCT ON (lsn) * FROM location_changes)
WINDOW by_key AS (PARTITION BY location_id)
QUALIFY lsn = max(lsn) OVER by_key
