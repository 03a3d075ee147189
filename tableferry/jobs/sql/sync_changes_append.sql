-- The destination with every row version since its bookmark added.
SELECT * FROM dim_locations
UNION ALL
SELECT DISTINCT ON (lsn) location_id, company_id, site_code, location_name, status, monthly_rent, updated_at
FROM location_changes
WHERE op <> 'delete' AND lsn > ALL (SELECT lsn FROM location_changes WHERE committed_at < TIMESTAMP '2025-03-08')
