-- The locations on which source and destination disagree.
WITH compared AS (
    SELECT coalesce(location_id, id) AS id,
        CASE WHEN d.id IS NULL THEN 'missing' WHEN location_id IS NULL THEN 'extra' ELSE 'different' END AS finding,
        [name FOR name IN [
            if(s.company_id IS DISTINCT FROM d.company_id, 'company_id', NULL),
            if(s.site_code IS DISTINCT FROM d.site_code, 'site_code', NULL),
            if(s.location_name IS DISTINCT FROM d.site_name, 'site_name', NULL),
            if(s.status IS DISTINCT FROM d.status, 'status', NULL),
            if(s.monthly_rent IS DISTINCT FROM d.monthly_rent, 'monthly_rent', NULL),
            if(s.updated_at IS DISTINCT FROM d.updated_at, 'updated_at', NULL)
        ] IF name IS NOT NULL AND location_id = d.id] AS differing_columns
    FROM source_locations s FULL JOIN dim_locations d ON location_id = d.id
)
SELECT * FROM compared WHERE finding <> 'different' OR len(differing_columns) > 0
