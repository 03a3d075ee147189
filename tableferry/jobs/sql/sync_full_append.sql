-- The destination after the snapshot is appended.
SELECT * FROM dim_locations
UNION ALL
SELECT location_id AS id, company_id, site_code, location_name AS site_name, status, monthly_rent, updated_at
FROM source_locations
