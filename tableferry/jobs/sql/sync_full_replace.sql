-- The locations that aren't drafts, or the old destination if there are none.
WITH sent AS (
    SELECT location_id AS id, company_id, parent_id, site_code, location_name AS site_name, status, capacity,
        monthly_rent, latitude, opened_on, tags, address, updated_at
    FROM source_locations
    WHERE status IS DISTINCT FROM 'draft'
)
SELECT * FROM sent
UNION ALL BY NAME
SELECT * FROM dim_locations WHERE NOT EXISTS (SELECT 1 FROM sent)
