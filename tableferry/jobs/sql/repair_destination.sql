-- Each id of either side, with what a repair does to it and the row that it leaves.
SELECT coalesce(s.location_id, d.id) AS id,
       CASE WHEN d.id IS NULL THEN 'inserted'
            WHEN s.location_id IS NULL THEN 'deleted'
            WHEN (s.company_id, s.site_code, s.location_name, s.status, s.monthly_rent, s.updated_at) IS DISTINCT FROM
                 (d.company_id, d.site_code, d.site_name, d.status, d.monthly_rent, d.updated_at) THEN 'updated'
            ELSE 'unchanged' END AS action,
       s.company_id, s.site_code, s.location_name AS site_name, s.status, s.monthly_rent, s.updated_at
FROM source_locations s FULL JOIN dim_locations d ON s.location_id = d.id
