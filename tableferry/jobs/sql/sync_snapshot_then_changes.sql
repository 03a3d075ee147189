-- The snapshot with every change applied from the first one committed since its read began.
WITH latest AS (
    SELECT * FROM location_changes
    WHERE NOT EXISTS (SELECT 1 FROM source_locations) OR lsn >= (
        SELECT min(lsn) FROM location_changes WHERE committed_at >= (SELECT min(_sdc_extracted_at) FROM source_locations)
    )
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY lsn DESC) = 1
)
SELECT location_id AS id, company_id, site_code, location_name AS site_name, status, monthly_rent, updated_at,
    capacity, tags, address
FROM (
    SELECT * FROM latest WHERE op <> 'delete'
    UNION ALL BY NAME
    SELECT * FROM source_locations ANTI JOIN latest USING (location_id)
)
