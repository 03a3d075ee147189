-- The locations that break a limit of the stricter destination.
WITH checked AS (
    SELECT s.location_id, s.site_code, s.location_name, s.monthly_rent, s.parent_id, [reason FOR reason IN [
        if(s.site_code IS NULL, 'code_null', NULL),
        if(length(s.location_name) > 40, 'name_too_long', NULL),
        if(abs(s.monthly_rent) >= 99999.95, 'rent_overflow', NULL),
        if(s.parent_id IS NOT NULL AND p.location_id IS NULL, 'parent_unknown', NULL)
    ] IF reason IS NOT NULL] AS reasons
    FROM source_locations s LEFT JOIN source_locations p ON s.parent_id = p.location_id
)
SELECT * FROM checked WHERE len(reasons) > 0
