-- The destination after all changes, with deletes applied.
WITH latest AS (
    SELECT op, location_id AS id, company_id, site_code, location_name AS site_name, status, monthly_rent, updated_at
    FROM location_changes
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY lsn DESC) = 1
)
SELECT * EXCLUDE (op) FROM latest WHERE op <> 'delete'
UNION ALL
SELECT * FROM dim_locations ANTI JOIN latest USING (id)
