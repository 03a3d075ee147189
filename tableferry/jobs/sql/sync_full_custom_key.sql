-- The destination after the snapshot is upserted on the site code.
WITH sent AS (
    SELECT location_id AS id, company_id, site_code, location_name AS site_name, status, monthly_rent, updated_at
    FROM source_locations
    WHERE site_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_code ORDER BY updated_at DESC NULLS LAST, location_id DESC) = 1
)
SELECT * FROM sent
UNION ALL
SELECT * FROM dim_locations ANTI JOIN sent USING (site_code)
