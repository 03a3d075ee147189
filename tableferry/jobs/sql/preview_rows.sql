-- The first 50 locations that pass the screening.
SELECT location_id AS id, company_id, site_code, location_name AS site_name, status, monthly_rent, updated_at,
    status IS NOT DISTINCT FROM 'active' AS is_active
FROM source_locations
WHERE status IS DISTINCT FROM 'draft' AND coalesce(monthly_rent, 0) >= 0
ORDER BY id
LIMIT 50
