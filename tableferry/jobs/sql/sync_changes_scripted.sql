-- The destination after all deletes and all changes that pass the screening.
WITH latest AS (
    SELECT op, location_id AS id, company_id, site_code, location_name AS site_name, status, monthly_rent, updated_at,
        status IS NOT DISTINCT FROM 'active' AS is_active
    FROM location_changes
    WHERE op = 'delete' OR (status IS DISTINCT FROM 'draft' AND coalesce(monthly_rent, 0) >= 0)
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY lsn DESC) = 1
)
SELECT * EXCLUDE (op) FROM latest WHERE op <> 'delete'
UNION ALL
SELECT *, NULL FROM dim_locations ANTI JOIN latest USING (id)
