-- The locations after drops and simultaneous renames.
SELECT location_id, s.company_id AS parent_id, s.parent_id AS company_id, site_code AS location_name,
    s.location_name AS notes, status, capacity, monthly_rent, updated_at
FROM source_locations s
